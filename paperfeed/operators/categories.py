"""Subject fields of papers and comparisons of field shares between collections.

A subject code maps to a main field through its archive (``cs`` of ``cs.LG``): the archive is
looked up exactly in the taxonomy table; unlisted, empty or null archives are ``Other``. The
taxonomy is a fixed table of a few dozen rows, broadcast after a size check.

Share tables aggregate to one row per field before anything else happens, so the ranking and
total windows below, which have no partition key, only ever see as many rows as there are
fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperfeed.functions.fields import archive_of, primary_code
from paperfeed.functions.text import thousands, two_decimals
from paperfeed.operators.enrichment import catalog_entries
from paperfeed.operators.joins import broadcast_if_small

OTHER = "Other"


def with_field(df: DataFrame, code: Column, archive_fields: DataFrame) -> DataFrame:
    """Add ``archive`` and ``field`` for the subject code ``code`` of each row."""
    taxonomy = broadcast_if_small(archive_fields.select("archive", "field"))
    return (
        df.withColumn("archive", archive_of(code))
        .join(taxonomy, "archive", "left")
        .withColumn("field", F.coalesce(F.col("field"), F.lit(OTHER)))
    )


def catalog_main_fields(catalog: DataFrame, archive_fields: DataFrame) -> DataFrame:
    """Archive and main field of every catalog row, duplicates kept."""
    rows = catalog.select("arxiv_id", F.col("category").alias("categories"))
    return with_field(rows, F.col("categories"), archive_fields).select("arxiv_id", "categories", "archive", "field")


def catalog_primary_categories(catalog: DataFrame, archive_fields: DataFrame) -> DataFrame:
    """One row per catalog paper: chosen category text, primary code, archive, field, listings."""
    entries = catalog_entries(catalog).withColumn("category", primary_code(F.col("categories")))
    return with_field(entries, F.col("categories"), archive_fields).select(
        "arxiv_id", "categories", "category", "archive", "field", "listings"
    )


def _ranked(n: str) -> Column:
    return F.row_number().over(Window.orderBy(F.desc(n), F.asc("category"))).cast("int")


def field_shares(items: DataFrame) -> DataFrame:
    """Count and share of items per ``field``, ranked by count, then field name."""
    counts = items.groupBy(F.col("field").alias("category")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        _ranked("n").alias("rank"), "category", "n", (F.col("n") / total).alias("share")
    )


def compare_field_shares(left: DataFrame, right: DataFrame) -> DataFrame:
    """Side-by-side percentages per field, following the left side's fields and order.

    Fields only on the right have no row but count in ``right_total``; a left field absent on
    the right gets null, not 0.
    """
    everywhere = Window.partitionBy()
    lc = left.groupBy(F.col("field").alias("category")).agg(F.count(F.lit(1)).alias("left_n"))
    lc = lc.withColumn("left_total", F.sum("left_n").over(everywhere))
    rc = right.groupBy(F.col("field").alias("category")).agg(F.count(F.lit(1)).alias("right_n"))
    rc = rc.withColumn("right_total", F.sum("right_n").over(everywhere))
    right_total = rc.select(F.max("right_total")).scalar()
    joined = lc.join(rc.drop("right_total"), "category", "left")
    right_pct = F.lit(100.0) * F.col("right_n") / right_total
    return joined.select(
        _ranked("left_n").alias("rank"),
        "category",
        "left_n",
        (F.lit(100.0) * F.col("left_n") / F.col("left_total")).alias("left_pct"),
        right_pct.alias("right_pct"),
        (-right_pct).alias("right_mirrored"),
        "left_total",
        F.coalesce(right_total, F.lit(0)).cast("long").alias("right_total"),
    )


def catalog_items(catalog: DataFrame, archive_fields: DataFrame) -> DataFrame:
    """One item per catalog row, duplicates kept, with its field."""
    return with_field(catalog.select("category"), F.col("category"), archive_fields)


def field_vote_shares(ratings: DataFrame, catalog: DataFrame, archive_fields: DataFrame) -> DataFrame:
    """Votes per main field of the voted paper, weighted by votes, with the upvote rate.

    Votes are first counted per paper (map-side, so hot papers add no skew) and only the
    per-paper counts are joined with the catalog.
    """
    per_paper = ratings.groupBy("arxiv_id").agg(
        F.count(F.lit(1)).alias("votes"), F.count_if(F.col("rating") == 1).alias("upvotes")
    )
    entries = catalog_entries(catalog).select("arxiv_id", primary_code(F.col("categories")).alias("category"))
    joined = per_paper.join(entries, "arxiv_id", "left")
    fields = with_field(joined, F.col("category"), archive_fields)
    counts = fields.groupBy(F.col("field").alias("category")).agg(
        F.sum("votes").alias("votes"), F.sum("upvotes").alias("upvotes")
    )
    total = F.sum("votes").over(Window.partitionBy())
    return counts.select(
        "category",
        "votes",
        "upvotes",
        (F.col("votes") / total).alias("share"),
        (F.col("upvotes") / F.col("votes")).alias("upvote_rate"),
    )


def comparison_labels(comparison: DataFrame) -> DataFrame:
    """Chart labels for a field comparison: percentages with two decimals, totals as ``N = 1,234``."""
    return comparison.select(
        "rank",
        "category",
        two_decimals(F.col("left_pct")).alias("left_label"),
        two_decimals(F.col("right_pct")).alias("right_label"),
        F.concat(F.lit("N = "), thousands(F.col("left_total"))).alias("left_title"),
        F.concat(F.lit("N = "), thousands(F.col("right_total"))).alias("right_title"),
    )
