"""Access to the raw tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperfeed.operators.cleaning import clean_and_fill
from paperfeed.operators.partitioning import spread
from paperfeed.sources import logs


class Tables:
    """The raw tables found in ``data_dir``, each read on demand with its fixed schema.

    ``fmt`` is ``parquet`` or ``csv``; a table is the file or folder ``<name>.<fmt>``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet") -> None:
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return logs.table_path(self.data_dir, name, self.fmt)

    def ratings(self, clean: bool = True) -> DataFrame:
        return logs.read_ratings(self.spark, self.path("rated_papers"), self.fmt, clean=clean)

    def implicit(self, clean: bool = True) -> DataFrame:
        return logs.read_implicit(self.spark, self.path("implicit_interactions"), self.fmt, clean=clean)

    def panel_votes(self) -> DataFrame:
        """Votes of the panel, with IDs as they were logged."""
        return logs.read_ratings(self.spark, self.path("panel_votes"), self.fmt, clean=False)

    def catalog(self) -> DataFrame:
        return logs.read_catalog(self.spark, self.path("paper_catalog"), self.fmt)

    def abstract_sentences(self) -> DataFrame:
        return logs.read_abstract_sentences(self.spark, self.path("abstract_sentences"), self.fmt)

    def field_abstracts(self) -> DataFrame:
        """Sentences of the abstracts that models learn from."""
        return logs.read_abstract_sentences(self.spark, self.path("field_abstracts"), self.fmt)

    def archive_fields(self) -> DataFrame:
        return logs.read_archive_fields(self.spark, self.path("archive_fields"), self.fmt)

    def lookup_ids(self) -> DataFrame:
        return logs.read_lookup_ids(self.spark, self.path("lookup_ids"), self.fmt)

    def lookup_categories(self) -> DataFrame:
        return logs.read_lookup_categories(self.spark, self.path("lookup_categories"), self.fmt)

    def filled_votes(self) -> DataFrame:
        """Votes with cleaned IDs, strictly parsed times and null times set to the sentinel."""
        return clean_and_fill(spread(self.ratings()))
