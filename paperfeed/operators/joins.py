"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperfeed.settings import BROADCAST_ROW_LIMIT


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned unchanged, so the
    planner falls back to a shuffle join (and adaptive execution may still broadcast it when
    its runtime size turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
