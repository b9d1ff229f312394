"""Distinct active users over any range of days, from summaries that merge.

The logs are read once. Each day's users go into a HyperLogLog sketch of fixed size. Sketches of the same users
merge without counting anyone twice, so ranges may overlap: next to each day's own sketch lie those of the 2, 4,
8, ... days that end on it, and any range is covered by two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperfeed.functions.times import lenient_time
from paperfeed.operators.partitioning import spread
from paperfeed.sources.stores import stored

#: Logarithm of a sketch's size: the typical error is 0.4 %, and 3 % is seven times that.
SKETCH_BITS = 16
TRAILING_DAYS = (1, 7, 28, 365)


def store_summaries(ratings: DataFrame, implicit: DataFrame, max_days: int = max(TRAILING_DAYS)) -> DataFrame:
    """``last_day, span, users``: a stored sketch of the users active in the ``span`` days up to ``last_day``.

    Every day from the first to the last active one has a row for each power of two up to ``max_days``. Rows of
    either log without a user or a valid time drop.
    """
    active = (
        spread(ratings).select("user_id", "time")
        .unionByName(spread(implicit).select("user_id", "time"))
        .select("user_id", lenient_time(F.col("time")).cast("date").alias("last_day"))
        .where("user_id IS NOT NULL AND last_day IS NOT NULL")
    )
    daily = stored(active.groupBy("last_day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")), "active-days")
    days = daily.agg(F.min("last_day").alias("first"), F.max("last_day").alias("last")).where("first IS NOT NULL")
    days = days.select(F.explode(F.sequence("first", "last")).alias("last_day"))
    level = stored(days.join(daily, "last_day", "left"), "active-days")
    levels, span = level.withColumn("span", F.lit(1)), 1
    while span * 2 <= max_days:
        earlier = level.select(F.date_add("last_day", span).alias("last_day"), F.col("users").alias("before"))
        merged = F.coalesce(F.hll_union("users", "before"), "users", "before")
        level = stored(level.join(earlier, "last_day", "left").select("last_day", merged.alias("users")), "active-days")
        span *= 2
        levels = levels.unionByName(level.withColumn("span", F.lit(span)))
    return levels


def trailing_ranges(summaries: DataFrame, lengths: tuple[int, ...] = TRAILING_DAYS) -> DataFrame:
    """``last_day, days``: the ranges of the given lengths that end on each day with an active user."""
    days = summaries.where("span = 1 AND users IS NOT NULL").select("last_day")
    return days.withColumn("days", F.explode(F.array(*map(F.lit, lengths))))


def users_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``last_day, days, users``: estimated distinct active users in each range of ``last_day, days``.

    Only the summaries are read. Ranges may begin before the first active day or end after the last one. They may not be
    longer than twice the longest summary.
    """
    first, last = (summaries.select(f("last_day")).scalar() for f in (F.min, F.max))
    start = F.greatest(F.date_sub("last_day", F.col("days") - 1), first)
    inside = ranges.distinct().withColumns({"_start": start, "_end": F.least("last_day", last)})
    length = F.datediff("_end", "_start") + 1
    longest = summaries.select(F.max("span")).scalar()
    span = F.least(F.pow(F.lit(2), F.floor(F.log2(F.greatest(length, F.lit(1))))).cast("int"), longest)
    parts = inside.withColumn("span", span).withColumn("_part", F.explode(F.array(F.col("_end"), F.expr("date_add(_start, span - 1)"))))
    sketches = summaries.select(F.col("last_day").alias("_part"), "span", "users").where("users IS NOT NULL")
    merged = parts.where("_start <= _end").join(sketches, ["_part", "span"]).groupBy("last_day", "days").agg(F.hll_union_agg("users").alias("_users"))
    return inside.join(merged, ["last_day", "days"], "left").select(
        "last_day", "days", F.coalesce(F.hll_sketch_estimate("_users"), F.lit(0)).cast("long").alias("users")
    )
