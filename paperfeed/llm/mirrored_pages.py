"""Pages that republish another host's article, as a list of URLs to block.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperfeed.llm.url_filter import host_of

#: Rows of an article that very many pages copy are dealt over this many join partitions.
SALTS = 16


def article_of(html: Column) -> Column:
    """The markup of the first article element in lower case, or the whole page where it has none."""
    page = F.lower(html)
    start = F.locate("<article", page)
    return F.when(start > 0, F.substring_index(F.substr(page, start), "</article>", 1)).otherwise(page)


def mirrored_urls(
    pages: DataFrame, min_chars: int = 100, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``url`` of every page whose article another host published first, that is under a smaller id.

    Articles are equal when their markup is, upper and lower case aside; those of fewer than
    ``min_chars`` characters aren't compared. Copies on the first publisher's own host, with or
    without ``www.``, aren't listed. Pages without a host, an id or a text are left out.
    """
    article = article_of(F.col(html_col))
    seen = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        F.regexp_replace(host_of(F.col(url_col)), r"^www\.", "").alias("host"),
        F.when(F.length(article) >= min_chars, F.sha2(article, 256)).alias("digest"),
    ).where("id IS NOT NULL AND digest IS NOT NULL AND host != ''")
    firsts = (
        seen.groupBy("digest")
        .agg(F.min(F.struct("id", "host"))["host"].alias("first_host"), F.min("host").alias("a"), F.max("host").alias("b"))
        .where("a != b")
        .select("digest", "first_host", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = seen.withColumn("salt", F.pmod(F.xxhash64("url"), F.lit(SALTS)).cast("int"))
    return salted.join(firsts, ["digest", "salt"]).where("host != first_host").select("url")
