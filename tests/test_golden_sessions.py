"""Sessions, profiles, tenure and statistics on the hand-built golden log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paperfeed.functions.ids import clean_paper_id
from paperfeed.operators import cleaning, sessions, vote_stats
from tests.golden import GOLDEN_RATINGS, RATINGS_SCHEMA

T = dt.datetime


@pytest.fixture(scope="module")
def raw(spark):
    df = spark.createDataFrame(GOLDEN_RATINGS, RATINGS_SCHEMA)
    return df.withColumn("arxiv_id", clean_paper_id(F.col("arxiv_id")))


@pytest.fixture(scope="module")
def filled(raw):
    return cleaning.clean_and_fill(raw)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_sentinel_is_one_calendar_year_before_leap_day(raw):
    sentinel = cleaning.time_sentinel(cleaning.parse_times(raw)).first()["sentinel"]
    assert sentinel == T(2023, 2, 28, 10, 0)


def test_session_table(filled):
    got = rows(sessions.session_table(filled), "user_id", "session_id", "time", "positive_papers", "negative_papers", "history")
    s = T(2023, 2, 28, 10, 0)
    assert got == [
        (1, 1, T(2024, 2, 29, 10), "2004.12900 2101.00003", "0704.0001", None),
        (1, 2, T(2024, 2, 29, 12, 59, 59, 500001), "2004.12900", None, "2004.12900+1 0704.0001-1 2101.00003+1"),
        (2, 0, s, "hep-th/9901001 2101.00003", None, None),
        (2, 2, T(2024, 3, 1, 9), "2101.00009", None, "hep-th/9901001+1 2101.00003+1"),
        (2, 3, T(2024, 3, 5, 9), None, "2101.00004v2", "hep-th/9901001+1 2101.00003+1 2101.00009+1"),
        (3, 0, s, None, "2101.00003", None),
        (4, 1, T(2025, 4, 30, 12), None, None, None),
        (4, 2, T(2025, 5, 2), "2101.00006", None, "2101.00005-1"),
        (5, 1, T(2024, 6, 1), None, None, None),
    ]


def test_gaps_and_row_numbers(filled):
    got = {r.seq: (r.gap_seconds, r.session_id, r.row_no) for r in sessions.sessionize(filled).collect()}
    assert got[1] == (3600.0, 1, 2)
    assert got[3] == (3600.000001, 2, 4)
    assert got[6] == (0.0, 0, 2)
    assert got[4][1:] == (2, 3)


def test_small_buckets_give_the_same_sessions(filled):
    """Bucket width only changes how work is split, never the result."""
    base = rows(sessions.sessionize(filled), "seq", "gap_seconds", "session_id", "row_no")
    tiny = sessions.sessionize(filled, bucket_seconds=1, undated_chunk=1)
    assert rows(tiny, "seq", "gap_seconds", "session_id", "row_no") == base


def test_quality_reports(raw, filled):
    q = sessions.session_quality_report(filled).first()
    assert (q.users, q.null_gaps, q.undated_ratings, q.sessions, q.null_histories) == (5, 5, 3, 9, 5)
    t = cleaning.time_quality_report(raw).first()
    assert (t.missing_at_input, t.not_whole_seconds, t.missing_after_parse, t.missing_after_fill) == (3, 2, 3, 0)
    assert t.min_after_fill == T(2023, 2, 28, 10, 0)


def test_user_trace_uses_the_global_sentinel(filled):
    got = rows(sessions.user_trace(filled, 2), "seq", "time", "undated", "session_id", "row_no")
    assert got[0] == (4, T(2024, 3, 1, 9), False, 2, 3)
    assert (5, T(2023, 2, 28, 10), True, 0, 1) in got
    assert sessions.user_trace(filled, 99).isEmpty()


def test_constant_counts_have_null_shape_statistics(spark):
    profiles = spark.createDataFrame([(1, 2, 0), (2, 2, 0)], "user_id long, upvotes long, downvotes long")
    stats = {r.vote: r for r in vote_stats.vote_statistics(profiles).collect()}
    assert stats["up"].skewness is None and stats["up"].kurtosis is None
    assert stats["down"].median == 0.0


def test_report_text_formats(spark):
    stats = spark.createDataFrame(
        [("up", 2500000, 2500000, 0.125, 2.675, -0.2138, 1234567.891, 0, 3)],
        "vote string, users long, total long, mean double, median double, skewness double, kurtosis double, min long, max long",
    )
    r = vote_stats.vote_statistics_report(stats).first()
    assert (r.users_text, r.mean_text, r.median_text, r.skewness_text, r.kurtosis_text) == (
        "2,500,000", "0.12", "2.67", "-0.21", "1,234,567.89")


def test_session_count_by_gap_matches_separate_runs(filled):
    grid = sessions.session_count_by_gap(filled, (1800, 3600, 86400 * 400))
    got = {r.threshold_seconds: (r.sessions, r.votes) for r in grid.collect()}
    for t in (1800, 3600, 86400 * 400):
        single = sessions.sessionize(filled, t)
        expected = (single.select("user_id", "session_id").distinct().count(), single.count())
        assert got[t] == expected


def test_session_counts_of_odd_votes(spark):
    votes = [
        (0, "a", 1, 1, "2024-01-01 10:00:00"), (0, "a", 1, 1, "2024-01-01 10:00:00"), (1, None, 1, 0, "2024-01-01 10:59:00"),
        (2, "b", 1, 1, "2024-01-01 11:30:00"), (3, "b", 1, 1, None), (4, "c", 2, 1, None), (5, "c", None, 1, "2020-01-01 00:00:00"),
    ]
    counts = lambda df: sessions.session_count_by_gap(cleaning.clean_and_fill(df), (600, 3600, 86400 * 3000))
    log = spark.createDataFrame(votes, RATINGS_SCHEMA)
    got = rows(counts(log), "threshold_seconds", "sessions", "votes", "mean_size", "multi_hour")
    assert got == [(600, 5, 6, 1.2, 0), (3600, 3, 6, 2.0, 1), (86400 * 3000, 3, 6, 2.0, 1)]
    assert counts(log.limit(0)).isEmpty()


def test_session_counts_move_buckets_only(filled):
    """Votes are summed up in buckets before they move, and these move twice: to be completed, and to lie by user."""
    plan = sessions.session_count_by_gap(filled, (600, 3600))._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 2
