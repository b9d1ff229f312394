"""Accounts whose votes show no human rhythm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperfeed.functions.times import MICROS_PER_SECOND, epoch_micros, lenient_time
from paperfeed.operators.partitioning import group_ranks, spread
from paperfeed.operators.sessions import sessionize
from paperfeed.sources.stores import stored

REST_HOURS = 6


def median_of(values: DataFrame, column: str, key: str) -> tuple[DataFrame, float | None]:
    """``values`` with their ``rank`` by falling ``column`` and then ``key``, and the exact median.

    Ranks come from range partitions, so no task holds all values. Of an even number the median is the mean of the middle two.
    """
    ranked = stored(group_ranks(values, [], [F.desc(column), F.col(key)], "rank"), "accounts")
    n = ranked.count()
    return ranked, ranked.where(F.col("rank").isin((n + 1) // 2, n // 2 + 1)).agg(F.avg(column)).first()[0]


def awake_hours(ratings: DataFrame, rest_hours: float = REST_HOURS) -> DataFrame:
    """``user_id, votes, awake_hours``: each user's longest time from first to last vote without ``rest_hours`` of rest.

    Votes without a user or a valid time drop. A user with a single vote, or only one after each rest, was awake for 0 hours.
    """
    dated = spread(ratings).select("seq", "user_id", lenient_time(F.col("time")).alias("time"), F.lit(False).alias("undated"))
    # A stretch ends at a step of exactly the limit too, so the limit is one microsecond less.
    limit = rest_hours * 3600 - 1 / MICROS_PER_SECOND
    us = epoch_micros(F.col("time"))
    stretches = sessionize(dated.where("time IS NOT NULL"), limit).groupBy("user_id", "session_id").agg(
        (F.max(us) - F.min(us)).alias("us"), F.count(F.lit(1)).alias("votes")
    )
    return stretches.groupBy("user_id").agg(
        F.sum("votes").alias("votes"), (F.max("us") / F.lit(3600.0 * MICROS_PER_SECOND)).alias("awake_hours")
    )


def automated_accounts(ratings: DataFrame, rest_hours: float = REST_HOURS) -> DataFrame:
    """``user_id, votes, awake_hours, score, rank``: how far each user's longest stretch lies from the usual one.

    ``score`` is the distance from the median in median distances, so a few accounts that never sleep don't
    shift the scale for all others. It is null if half of the users don't differ from the median.
    """
    users, middle = median_of(awake_hours(ratings, rest_hours), "awake_hours", "user_id")
    centre: Column = F.lit(middle).cast("double")
    _, usual = median_of(users.select("user_id", F.abs(F.col("awake_hours") - centre).alias("distance")), "distance", "user_id")
    score = (F.col("awake_hours") - centre) / F.nullif(F.lit(usual).cast("double"), F.lit(0.0))
    return users.select("user_id", "votes", "awake_hours", score.alias("score"), "rank")
