"""Cleaning of the raw vote log: IDs, strict time parsing, the undated-vote sentinel and fill.

Votes from before tracking began have no time. They are placed at a *sentinel*: one calendar
year before the earliest vote time of the whole log, so that they sort first and never share a
session with a dated vote. The sentinel is a single scalar computed as a scalar subquery, which
Spark evaluates once and inlines; no join is needed to attach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperfeed.functions.ids import clean_paper_id, has_pdf_suffix
from paperfeed.functions.times import lenient_time, minus_one_year, strict_time, whole_second_text

NO_TIME_ERROR = "no vote has a time, so undated votes cannot be placed"


def parse_times(ratings: DataFrame) -> DataFrame:
    """Replace the raw ``time`` text by a strict ``timestamp_ntz``; malformed text fails the job."""
    return ratings.withColumn("time", strict_time(F.col("time")))


def sentinel_of(parsed: DataFrame) -> Column:
    """Scalar column: earliest parsed time over all rows minus one calendar year (null if none)."""
    return parsed.select(minus_one_year(F.min("time"))).scalar()


def time_sentinel(parsed: DataFrame) -> DataFrame:
    """One row holding the sentinel; fails the job when no row has a time."""
    return parsed.agg(
        F.coalesce(minus_one_year(F.min("time")), F.raise_error(F.lit(NO_TIME_ERROR)).cast("timestamp_ntz"))
        .alias("sentinel")
    )


def fill_missing_times(parsed: DataFrame) -> DataFrame:
    """Null times take the sentinel and are flagged ``undated``; no time is null afterwards."""
    sentinel = sentinel_of(parsed)
    filled = F.coalesce(
        F.col("time"), sentinel, F.raise_error(F.lit(NO_TIME_ERROR)).cast("timestamp_ntz")
    )
    return parsed.select(
        "seq", "arxiv_id", "user_id", "rating",
        filled.alias("time"),
        F.col("time").isNull().alias("undated"),
    )


def clean_and_fill(ratings: DataFrame) -> DataFrame:
    """Raw votes (IDs already cleaned by the reader) to filled votes."""
    return fill_missing_times(parse_times(ratings))


def cleaned_id_report(raw_ratings: DataFrame, raw_implicit: DataFrame) -> DataFrame:
    """Every log row whose ID the cleaning changes, as ``src, seq, before, after``.

    Both inputs carry the raw, uncleaned IDs. ``src`` is 0 for votes and 1 for implicit rows.
    """
    def changed(df: DataFrame, src: int) -> DataFrame:
        return df.where(has_pdf_suffix(F.col("arxiv_id"))).select(
            F.lit(src).alias("src"),
            "seq",
            F.col("arxiv_id").alias("before"),
            clean_paper_id(F.col("arxiv_id")).alias("after"),
        )

    return changed(raw_ratings, 0).unionByName(changed(raw_implicit, 1))


def time_quality_report(raw_ratings: DataFrame) -> DataFrame:
    """One row of time-quality counts, computed without failing on malformed text."""
    t = F.col("time")
    parsed = lenient_time(t)
    earliest = F.min(parsed)
    missing = F.count_if(parsed.isNull())
    return raw_ratings.agg(
        F.count_if(t.isNull()).alias("missing_at_input"),
        F.count_if(t.isNotNull() & ~whole_second_text(t)).alias("not_whole_seconds"),
        missing.alias("missing_after_parse"),
        F.when(earliest.isNull(), missing).otherwise(F.lit(0)).cast("long").alias("missing_after_fill"),
        F.when(missing > 0, minus_one_year(earliest)).otherwise(earliest).alias("min_after_fill"),
    )


def dataset_profile(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows, data columns (not counting ``seq``) and distinct non-null users of each log."""
    parts = [
        df.agg(
            F.lit(name).alias("dataset"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(len([c for c in df.columns if c != "seq"])).cast("int").alias("columns"),
            F.count_distinct("user_id").alias("users"),
        )
        for name, df in logs.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def preview_rows(log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows of smallest ``seq`` (file order), as ``seq, arxiv_id, user_id, rating, time``."""
    rating = F.col("rating").cast("int") if "rating" in log.columns else F.lit(None).cast("int")
    return (
        log.select("seq", "arxiv_id", "user_id", rating.alias("rating"), "time")
        .orderBy("seq")
        .limit(n)
    )


def lenient_times(log: DataFrame) -> DataFrame:
    """Parse times leniently and drop rows left without one."""
    return log.withColumn("time", lenient_time(F.col("time"))).where(F.col("time").isNotNull())
