"""Small hand-built vote logs with hand-derived expectations."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

# Twelve invented votes covering: a leap-day global minimum, a gap of exactly 3600 s and of
# 3600.000001 s, a fractional time, a '.pdf' suffix and a version suffix, undated votes tied
# in file order, a user with only undated votes, rating 0 and a vote after the as-of date.
GOLDEN_RATINGS = [
    (0, "2004.12900", 1, 1, "2024-02-29 10:00:00"),
    (1, "0704.0001.pdf", 1, -1, "2024-02-29 11:00:00"),
    (2, "2101.00003", 1, 1, "2024-02-29 11:59:59.5"),
    (3, "2004.12900", 1, 1, "2024-02-29 12:59:59.500001"),
    (4, "2101.00009", 2, 1, "2024-03-01 09:00:00"),
    (5, "hep-th/9901001", 2, 1, None),
    (6, "2101.00003", 2, 1, None),
    (7, "2101.00004v2", 2, -1, "2024-03-05 09:00:00"),
    (8, "2101.00003", 3, -1, None),
    (9, "2101.00005", 4, 0, "2025-04-30 12:00:00"),
    (10, "2101.00006", 4, 1, "2025-05-02 00:00:00"),
    (11, "2101.00005", 5, 0, "2024-06-01 00:00:00"),
]
RATINGS_SCHEMA = "seq long, arxiv_id string, user_id long, rating int, time string"


def frequent_voter(spark, votes):
    """One user who votes every other hour, so that each vote is a session of its own."""
    start = dt.datetime(2020, 1, 1)
    rows = [(i, f"p{i * 7919 % 100003:06d}", 1, 1, f"{start + dt.timedelta(hours=2 * i):%Y-%m-%d %H:%M:%S}") for i in range(votes)]
    return spark.createDataFrame(rows, RATINGS_SCHEMA)


def stored_bytes(path):
    return sum(file.stat().st_size for file in Path(path).rglob("*.parquet"))
