"""Readers for the raw feedback logs.

Every reader binds columns by name and casts them to a fixed type, so a file with reordered
columns reads the same. Paper IDs are read as text, never as numbers: a numeric read would
turn ``2004.12900`` into ``2004.129``. Parquet and CSV are both accepted. Every CSV file is bound by
its own header, also where the files of one log list their columns in different orders.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperfeed.functions.ids import clean_paper_id
from paperfeed.operators.partitioning import group_ranks

# The three logs that the log loader accepts, by dataset name.
KNOWN_LOGS = ("rated_papers", "implicit_interactions", "abstract_sentences")


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` inside a data folder; its ending is the format."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def _placed(df: DataFrame) -> DataFrame:
    """Add what orders the rows of several files: by file name and position."""
    # Spark reads large files first, so a partition's number says nothing about the order of files.
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def _parts(spark: SparkSession, path: str, fmt: str) -> list[DataFrame]:
    """The files at ``path``, with one DataFrame for all files of equal columns.

    Spark gives all CSV files of one read the columns of the first one, so files are read by header.
    """
    if fmt == "parquet":
        return [spark.read.parquet(path)]
    if fmt != "csv":
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")
    reader = spark.read.options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    headers: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(map(unquote, reader.csv(path).inputFiles())):
        headers.setdefault(tuple(reader.csv(file).columns), []).append(file)
    return [reader.csv(files) for files in headers.values()] or [reader.csv(path)]


def _united(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _read_any(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return _united(_parts(spark, path, fmt))


def _read_log(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """A log with its arrival order ``seq``: its own, or numbers from 0 by file name and position.

    CSV can't tell an empty text from none, so both are null.
    """
    parts = _parts(spark, path, fmt)
    df = _united(parts)
    columns = df.columns
    if "seq" not in columns:
        df = group_ranks(_united([_placed(part) for part in parts]), [], [F.col("_file"), F.col("_block"), F.col("_row")], "seq")
        df = df.withColumn("seq", F.col("seq") - 1)
    if fmt == "csv":
        df = df.select("seq", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns if c != "seq"])
    return df


def read_ratings(spark: SparkSession, path: str, fmt: str = "parquet", clean: bool = True) -> DataFrame:
    """Vote log as ``seq, arxiv_id, user_id, rating, time`` with the time still text."""
    df = _read_log(spark, path, fmt)
    paper = F.col("arxiv_id").cast("string")
    return df.select(
        F.col("seq").cast("long").alias("seq"),
        (clean_paper_id(paper) if clean else paper).alias("arxiv_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("rating").cast("int").alias("rating"),
        F.col("time").cast("string").alias("time"),
    )


def read_implicit(spark: SparkSession, path: str, fmt: str = "parquet", clean: bool = True) -> DataFrame:
    """Implicit-interaction log as ``seq, arxiv_id, user_id, time``; times are never parsed here."""
    df = _read_log(spark, path, fmt)
    paper = F.col("arxiv_id").cast("string")
    return df.select(
        F.col("seq").cast("long").alias("seq"),
        (clean_paper_id(paper) if clean else paper).alias("arxiv_id"),
        F.col("user_id").cast("long").alias("user_id"),
        F.col("time").cast("string").alias("time"),
    )


def read_abstract_sentences(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Abstract sentences with whatever columns the file has; ``arxiv_id`` is cleaned when present.

    Text is kept byte for byte: CSV input is read with multi-line quoted fields and without
    trimming.
    """
    df = _read_any(spark, path, fmt)
    if "arxiv_id" in df.columns:
        df = df.withColumn("arxiv_id", clean_paper_id(F.col("arxiv_id")))
    return df


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Catalog as text, its two columns named ``arxiv_id`` and ``category`` by position."""
    df = _read_any(spark, path, fmt)
    first, second = df.columns[:2]
    return df.select(
        F.col(first).cast("string").alias("arxiv_id"),
        F.col(second).cast("string").alias("category"),
    )


def read_archive_fields(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Subject taxonomy: archive code to main field."""
    return _read_any(spark, path, fmt).select(
        F.col("archive").cast("string"), F.col("field").cast("string")
    )


def read_lookup_ids(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """IDs sent to a category lookup service, with their request positions."""
    return _read_any(spark, path, fmt).select(F.col("pos").cast("long"), F.col("arxiv_id").cast("string"))


def read_lookup_categories(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The lookup service's answers, aligned with the request list by position."""
    return _read_any(spark, path, fmt).select(F.col("pos").cast("long"), F.col("category").cast("string"))


def load_log(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Load one of the known logs by dataset name; any other name is rejected."""
    if name not in KNOWN_LOGS:
        raise ValueError(f"unknown dataset {name!r}; valid names are: {', '.join(KNOWN_LOGS)}")
    path = table_path(data_dir, name, fmt)
    if name == "rated_papers":
        return read_ratings(spark, path, fmt)
    if name == "implicit_interactions":
        return read_implicit(spark, path, fmt)
    return read_abstract_sentences(spark, path, fmt)
