"""Distribution statistics of per-user upvote and downvote counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperfeed.functions.text import thousands, two_decimals

SIDES = (("up", "upvotes"), ("down", "downvotes"))
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _central_moments(c: str):
    # Spark's skewness and kurtosis are the population forms m3/m2^1.5 and m4/m2^2 - 3; both are
    # null when every value is equal (m2 = 0) and when there is no value.
    return F.skewness(c), F.kurtosis(c)


def vote_statistics(profiles: DataFrame) -> DataFrame:
    """Users, total, mean, exact median, skewness, kurtosis, min and max of both counts.

    One global aggregate computes both sides in a single pass; the exact median keeps a
    value-to-count map, which stays small because vote counts have few distinct values.
    """
    aggs = [F.count(F.lit(1)).alias("users")]
    for side, col in SIDES:
        skew, kurt = _central_moments(col)
        aggs += [
            F.struct(
                F.lit(side).alias("vote"),
                F.coalesce(F.sum(col), F.lit(0)).cast("long").alias("total"),
                F.avg(col).alias("mean"),
                F.median(col).cast("double").alias("median"),
                skew.alias("skewness"),
                kurt.alias("kurtosis"),
                F.min(col).cast("long").alias("min"),
                F.max(col).cast("long").alias("max"),
            ).alias(side)
        ]
    one = profiles.agg(*aggs)
    rows = one.select("users", F.explode(F.array(*[F.col(side) for side, _ in SIDES])).alias("s"))
    return rows.select(
        F.col("s.vote").alias("vote"),
        F.col("users").cast("long").alias("users"),
        "s.total", "s.mean", "s.median", "s.skewness", "s.kurtosis", "s.min", "s.max",
    )


def vote_statistics_report(stats: DataFrame) -> DataFrame:
    """The statistics as display text: thousands separators and two half-even decimals."""
    return stats.select(
        "vote",
        thousands(F.col("users")).alias("users_text"),
        thousands(F.col("total")).alias("total_text"),
        two_decimals(F.col("mean")).alias("mean_text"),
        two_decimals(F.col("median")).alias("median_text"),
        two_decimals(F.col("skewness")).alias("skewness_text"),
        two_decimals(F.col("kurtosis")).alias("kurtosis_text"),
        thousands(F.col("min")).alias("min_text"),
        thousands(F.col("max")).alias("max_text"),
    )


def approx_vote_count_quantiles(
    profiles: DataFrame, probabilities: Sequence[float] = QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of both counts from mergeable per-partition sketches.

    ``percentile_approx`` with accuracy ``a`` returns a value whose rank is within ``n / a``
    of the exact one.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [F.percentile_approx(col, probs, accuracy).alias(side) for side, col in SIDES]
    one = profiles.agg(*aggs)
    out = None
    for side, _ in SIDES:
        part = one.select(F.lit(side).alias("vote"), F.posexplode(F.col(side)).alias("i", "value")).select(
            "vote", F.element_at(probs, F.col("i") + 1).alias("p"), F.col("value").cast("long").alias("value")
        )
        out = part if out is None else out.unionByName(part)
    return out
