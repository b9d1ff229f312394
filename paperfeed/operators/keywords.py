"""Telling words of abstracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperfeed.operators.joins import broadcast_if_small
from paperfeed.sources.stores import stored


def paper_keywords(sentences: DataFrame, k: int = 10) -> DataFrame:
    """``arxiv_id, rank, word, uses, papers, score``: the ``k`` words that tell a paper from the others.

    A word is a run of letters, lower-cased. It scores its uses in the paper times the logarithm of
    all papers over those that use it, rounded to six decimals; ties go to the smaller word. Words of
    every paper score 0 and are left out. Repeated sentence rows count once.
    """
    words = F.regexp_extract_all("sentence", F.lit(r"\p{L}+"), 0)
    uses = stored(
        sentences.distinct()
        .select("arxiv_id", F.explode(words).alias("word"))
        .groupBy("arxiv_id", F.lower("word").alias("word"))
        .agg(F.count(F.lit(1)).alias("uses")),
        "keywords",
    )
    papers = uses.groupBy("word").agg(F.count(F.lit(1)).alias("papers"))
    total = uses.select(F.count_distinct("arxiv_id")).scalar()
    best = Window.partitionBy("arxiv_id").orderBy(F.desc("score"), "word")
    return (
        uses.join(broadcast_if_small(papers), "word")
        .withColumn("score", F.round(F.col("uses") * F.ln(total / F.col("papers")), 6))
        .where(F.col("score") > 0)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("arxiv_id", "rank", "word", "uses", "papers", "score")
    )
