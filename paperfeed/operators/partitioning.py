"""Partitioning helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperfeed.settings import shared_dir


def spread(df: DataFrame) -> DataFrame:
    """Spread a small input over all cores before CPU-heavy per-row work.

    A scan yields roughly one partition per file block, so fewer partitions than the
    cluster's default parallelism means the input is small and an exchange costs little.
    Logs are hashed on their unique ``seq``: as deterministic on a retry as a round-robin
    exchange, without the local sort that makes round-robin deterministic. Large inputs are
    returned unchanged and keep their scan parallelism, and so is any input when the session
    cannot report partition counts (a remote Spark Connect session).
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except (PySparkNotImplementedError, AttributeError):
        return df
    if partitions >= cores:
        return df
    if "seq" in df.columns:
        return df.repartition(cores, "seq")
    return df.repartition(cores)


def group_ranks(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add the 1-based position of each row within its group in ``order``.

    A window partitioned by the group would put a whole group into one task. Instead the rows
    are range-partitioned on ``(groups, order)``, so each partition holds a contiguous run of
    the global order and a large group spreads over many partitions. Rows are numbered inside
    their partition after a local sort; one summary row per (group, partition) counts them, and
    a window over those summaries (one row per partition a group spans) gives every run its
    offset. ``order`` must end with a unique key, so that positions are deterministic.
    With no ``groups`` the result is a dense global numbering.

    The numbered rows are stored once in the shared checkpoint folder: the range bounds come
    from sampling, so the rows and their summary must read one copy rather than two
    recomputations that might split the order differently.
    """
    shared_dir(df.sparkSession)
    gcols = [F.col(g) for g in groups]
    keyed = (
        df.repartitionByRange(*gcols, *order)
        .sortWithinPartitions(*gcols, *order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_pos"), 33))
        .checkpoint()
    )
    runs = keyed.groupBy(*groups, "_part").agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*gcols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        keyed.join(runs, [*groups, "_part"])
        .withColumn(rank_col, F.col("_before") + F.col("_pos") - F.col("_first_pos") + 1)
        .drop("_pos", "_part", "_first_pos", "_n", "_before")
    )


def prior_totals(
    df: DataFrame,
    keys: Sequence[str],
    values: dict[str, Column],
    buckets: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add, per row, the sums of ``values`` over the earlier rows of the same key.

    ``values`` maps each output column to the numeric expression summed. Rows of one key are
    ordered by ``order``; ``buckets`` cut each key's rows into runs that are contiguous in that
    order (an hour of vote time, a block of positions). Sums of earlier rows inside a run come
    from a window over the run; the totals of all earlier runs come from a window over one
    summary row per run. No task holds more than one run of one key, however hot the key.
    """
    run = [*keys, *buckets]
    inner = Window.partitionBy(*run).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = df
    for name, expr in values.items():
        rows = rows.withColumn(f"_v_{name}", expr).withColumn(
            f"_in_{name}", F.coalesce(F.sum(f"_v_{name}").over(inner), F.lit(0))
        )
    summary = rows.groupBy(*run).agg(*[F.sum(f"_v_{name}").alias(f"_r_{name}") for name in values])
    outer = Window.partitionBy(*keys).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *[F.col(c).alias(f"_k_{c}") for c in run],
        *[F.coalesce(F.sum(f"_r_{name}").over(outer), F.lit(0)).alias(f"_b_{name}") for name in values],
    )
    # Every run has a summary row, so the left join equals an inner one; null-safe equality
    # keeps rows whose key parts are null, which form runs of their own.
    out = rows.join(summary, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in run], "left")
    return out.select(
        *df.columns,
        *[(F.col(f"_b_{name}") + F.col(f"_in_{name}")).alias(name) for name in values],
    )
