"""Paper enrichment: stacking both logs, distinct papers, catalog categories and stored lookup answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperfeed.functions.fields import primary_code
from paperfeed.functions.ids import bare_paper_id


def union_interactions(ratings: DataFrame, implicit: DataFrame) -> DataFrame:
    """Votes (``src`` 0) and implicit rows (``src`` 1, rating 0) stacked by column name."""
    return ratings.select(F.lit(0).alias("src"), "seq", "arxiv_id", "user_id", "rating", "time").unionByName(
        implicit.select(F.lit(1).alias("src"), "seq", "arxiv_id", "user_id", F.lit(0).alias("rating"), "time")
    )


def distinct_papers(interactions: DataFrame) -> DataFrame:
    """Distinct non-null paper IDs with their earliest appearance ``(first_src, first_seq)``."""
    first = F.min(F.struct("src", "seq"))
    return (
        interactions.where(F.col("arxiv_id").isNotNull())
        .groupBy("arxiv_id")
        .agg(first.alias("f"))
        .select("arxiv_id", F.col("f.src").cast("int").alias("first_src"), F.col("f.seq").alias("first_seq"))
    )


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One catalog row per ID: the smallest non-null category text (binary order) and the listing count."""
    return catalog.groupBy("arxiv_id").agg(
        F.min("category").alias("categories"), F.count(F.lit(1)).alias("listings")
    )


def attach_categories(papers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join each paper with its catalog entry and keep the primary code as ``category``.

    The catalog is reduced to one row per ID first, so the join never multiplies rows. Both
    sides are keyed by ID with distinct keys; adaptive execution broadcasts the smaller side
    when its runtime size allows and otherwise keeps a sort-merge join.
    """
    entries = catalog_entries(catalog).select("arxiv_id", primary_code(F.col("categories")).alias("category"))
    return papers.join(entries, "arxiv_id", "left")


def paper_categories(ratings: DataFrame, implicit: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct paper of both logs with its first appearance and primary catalog code."""
    papers = distinct_papers(union_interactions(ratings, implicit))
    return attach_categories(papers, catalog).select("arxiv_id", "first_src", "first_seq", "category")


def pair_ids_categories(ids: DataFrame, categories: DataFrame) -> DataFrame:
    """Pair requested IDs with the service's answers by position; unequal position sets fail.

    A full outer join on ``pos`` finds positions present on one side only; the error is raised
    inside the returned values, so the check cannot be pruned away.
    """
    joined = ids.withColumn("_has_id", F.lit(True)).join(
        categories.withColumn("_has_cat", F.lit(True)), "pos", "full"
    )
    guard = F.when(
        F.col("_has_id").isNull() | F.col("_has_cat").isNull(),
        F.raise_error(F.concat(F.lit("position sets differ at pos "), F.col("pos").cast("string"))),
    )
    return joined.select(
        "pos",
        F.coalesce(guard.cast("string"), F.col("arxiv_id")).alias("arxiv_id"),
        "category",
    )


def missing_from_catalog(papers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Papers whose ID equals no catalog ID exactly (left anti join)."""
    return papers.join(catalog.select("arxiv_id").distinct(), "arxiv_id", "left_anti")


def misspelt_ids(missing: DataFrame, catalog: DataFrame) -> DataFrame:
    """``missing`` with ``catalog_id``: the catalog's ID that is the paper's bare ID, or null where the catalog has none."""
    known = catalog.select(F.col("arxiv_id").alias("catalog_id")).distinct()
    return missing.join(known, bare_paper_id(F.col("arxiv_id")) == F.col("catalog_id"), "left")


def merge_answers(papers: DataFrame, waiting: DataFrame, answers: DataFrame) -> DataFrame:
    """``arxiv_id, category, source``: the category table completed by a lookup service's answers.

    ``waiting`` holds the IDs that the catalog lacks; only they take an answer, of several the
    non-null one at the lowest ``pos``. ``source`` is ``catalog``, ``lookup`` or, without an answer,
    ``none``. Merging the same answers again gives the same table.
    """
    best = answers.where(F.col("category").isNotNull()).groupBy("arxiv_id").agg(F.min_by("category", "pos").alias("_answer"))
    waiting = waiting.select("arxiv_id").join(best, "arxiv_id", "left").withColumn("_waits", F.lit(True))
    return papers.join(waiting, "arxiv_id", "left").select(
        "arxiv_id",
        F.when(F.col("_waits"), F.col("_answer")).otherwise(F.col("category")).alias("category"),
        F.when(F.col("_waits").isNull(), "catalog").when(F.col("_answer").isNotNull(), "lookup").otherwise("none").alias("source"),
    )
