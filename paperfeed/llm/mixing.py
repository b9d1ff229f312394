"""Mix sources to target weights by Poisson replication.

Each source has a repetition rate: its share of the mix times the size of the mix, divided by its
rows. A document appears as often as a Poisson distribution with that mean says, drawn by inverting
the distribution at a hash of the document. No source has to be gathered or counted off, so a
source may hold any share of the rows. The copies are then dealt and ordered by a hash, which
shuffles the whole mix.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperfeed.operators.joins import broadcast_if_small


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... copies, until nothing is left to tell apart."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        total = state["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.array_append(state["steps"], total).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), start, add, lambda s: s["steps"])).otherwise(
        F.array(F.lit(1.0))
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    total_rows: int | None = None,
    flatten: float = 0.5,
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs``, repeated or left out to reach the target weights, in random order.

    ``weights`` gives each source's share of the mix (any positive scale); a source that isn't
    listed is left out, and a null source is one of its own. Without ``weights`` a source weighs
    its row count to the power ``flatten``, which lifts small sources. The mix has ``total_rows``
    rows on average, by default as many as ``docs``. All columns stay, and ``copy`` numbers a
    row's copies from 1, unless ``docs`` has a column of that name, which then stays instead. Rows
    that are equal in every column are repeated equally often.
    """
    counts = docs.groupBy(F.col(source_col).alias("_source")).agg(F.count(F.lit(1)).alias("_rows"))
    if weights is None:
        counts = counts.withColumn("_weight", F.pow(F.col("_rows").cast("double"), F.lit(flatten)))
    else:
        schema = f"_name {docs.schema[source_col].dataType.simpleString()}, _weight double"
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], schema)
        counts = counts.join(given, F.col("_source").eqNullSafe(F.col("_name")))
    numbered = [] if "copy" in map(str.lower, docs.columns) else ["copy"]
    size = counts.agg(F.sum("_weight"), F.sum("_rows")).first()
    if not size[0]:
        return docs.limit(0).select("*", *[F.lit(1).alias(c) for c in numbered])
    rate = F.lit(float(total_rows or size[1])) * F.col("_weight") / F.lit(float(size[0])) / F.col("_rows")
    steps = counts.select("_source", poisson_steps(rate).alias("_steps"))

    columns = [docs[c] for c in docs.columns]
    uniform = (F.shiftright(F.col("_hash"), 11) + F.lit(1 << 52)) / F.lit(float(1 << 53))
    copies = (
        docs.select(
            F.struct(*columns).alias("_row"),
            docs[source_col].alias("_from"),
            F.xxhash64(F.lit(seed), F.lit("copies"), *columns).alias("_hash"),
        )
        .join(broadcast_if_small(steps), F.col("_from").eqNullSafe(F.col("_source")))
        .withColumn("_copies", F.size(F.filter("_steps", lambda p: p <= uniform)))
        .where("_copies > 0")
        .select("_row", "_hash", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    )
    return (
        copies.repartition(F.xxhash64("_hash", "copy", F.lit("partition")))
        .sortWithinPartitions(F.xxhash64("_hash", "copy", F.lit("position")))
        .select("_row.*", *numbered)
    )
