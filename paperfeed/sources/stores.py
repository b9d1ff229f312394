"""Stored tables: Parquet written once per run and read back, with a fallback location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paperfeed.settings import run_dir


#: For tables whose neighbouring rows repeat long texts, which only a wide window finds.
REPETITIVE = "zstd"


def write_table(df: DataFrame, path: str, sort_within: Sequence[str] = (), compression: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, in the session's usual compression unless one is given.

    ``sort_within`` orders rows inside each file, which tightens the Parquet min/max
    statistics so that equality filters on those columns skip most row groups.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode("overwrite").parquet(path, compression=compression)


def _missing(err: AnalysisException) -> bool:
    condition = err.getCondition() or ""
    return condition == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def load_with_fallback(spark: SparkSession, paths: Sequence[str], what: str = "table") -> DataFrame:
    """Read the first of ``paths`` that exists; raise ``FileNotFoundError`` when none does.

    Only a missing path moves on to the next candidate; any other read error propagates.
    """
    for path in paths:
        try:
            return spark.read.parquet(path)
        except AnalysisException as err:
            if not _missing(err):
                raise
    raise FileNotFoundError(f"no stored {what} found at any of: {', '.join(paths)}")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh table under the shared folder and return the stored copy.

    This computes ``df`` once and cuts its lineage. Iterative jobs prefer it to ``checkpoint()``,
    which runs the plan twice and carries the plan's constraints on from round to round.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
