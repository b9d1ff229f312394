"""Verdicts on URLs: host and path rules first, then a list of blocked URLs.

The list may be far larger than memory. A blocked Bloom filter of bounded size, small enough to
send to every task, sorts out almost all URLs that aren't listed. Only possible hits are shuffled
to an exact join with the list, which removes the filter's false positives.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperfeed.sources.stores import stored

#: Bits per listed URL; blocks of four words of 64 bits; the most blocks, about 3 MB in all. A list
#: beyond the size that this serves only lets more false positives through to the exact join.
BITS_PER_URL = 12
WORDS = 4
MAX_BLOCKS = 1 << 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that say where a visitor came from, not which page it is.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def host_of(url: Column) -> Column:
    """The host in lower case; empty for a null URL or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, fragment, tracking parameter or final slash; null without a host."""
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    page = F.concat(host, F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(host != "", F.when(F.size(kept) > 0, F.concat(page, F.lit("?"), F.array_join(kept, "&"))).otherwise(page))


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null."""
    found = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: len(r.text), reverse=True)
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule: string, verdict: string>")


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def _bits(url: Column) -> list[Column]:
    """One bit for each word of a URL's block, from six bits each of a second hash."""
    second = F.xxhash64(url, F.lit("bits"))
    one = F.lit(1).cast("long")
    return [
        F.call_function("shiftleft", one, F.shiftright(second, 6 * i).bitwiseAND(F.lit(63)).cast("int")) for i in range(WORDS)
    ]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """``block, w0 .. w3``: a row for each block of the filter that holds a URL of ``listed.url``."""
    bits = [b.alias(f"b{i}") for i, b in enumerate(_bits(F.col("url")))]
    return (
        listed.select(_block(F.col("url"), blocks).alias("block"), *bits)
        .groupBy("block")
        .agg(*[F.bit_or(f"b{i}").alias(f"w{i}") for i in range(WORDS)])
    )


def judge_urls(
    pages: DataFrame,
    listed: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every row of ``pages``.

    The longest rule that fits decides. Where none does, the URL is blocked if its canonical form
    is that of a URL in the first column of ``listed``, else allowed. A null URL and one without
    ``://`` have an empty host and path and are allowed. Repeated rows stay.
    """
    listed = stored(listed.select(canonical(listed[listed.columns[0]]).alias("url")).where("url IS NOT NULL").distinct(), "listed-urls")
    blocks = min(MAX_BLOCKS, max(1, math.ceil(listed.count() * BITS_PER_URL / (64 * WORDS))))

    url = F.col(url_col)
    parts = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("_url"))
    judged = parts.withColumn("_rule", rule_for(F.col("host"), F.col("path"), rules))
    # The filter has MAX_BLOCKS rows at most, so it may be sent to every task.
    seen = judged.withColumn("_block", F.when(F.col("_rule").isNull(), _block(F.col("_url"), blocks))).join(
        F.broadcast(bloom_filter(listed, blocks)), F.col("_block") == F.col("block"), "left"
    )
    possible = F.lit(True)
    for i, bit in enumerate(_bits(F.col("_url"))):
        possible &= F.col(f"w{i}").bitwiseAND(bit) != 0
    seen = seen.withColumn("_possible", F.coalesce(possible, F.lit(False)))
    blocked = listed.select(F.col("url").alias("_listed"))
    hits = seen.where("_possible").join(blocked, F.col("_url") == F.col("_listed"), "left")
    rest = seen.where("NOT _possible").withColumn("_listed", F.lit(None).cast("string"))
    verdict = F.when(F.col("_listed").isNotNull(), "block").otherwise("allow")
    return hits.unionByName(rest).select(
        id_col, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", verdict).alias("verdict")
    )
