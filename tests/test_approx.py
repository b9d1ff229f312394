"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paperfeed.operators import activity, cleaning
from paperfeed.plans import queries
from paperfeed.plans.inputs import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, data_root, request):
    return Tables(spark, f"{data_root}/{request.param}")


def test_distinct_papers_within_three_percent(tables):
    r, i = tables.ratings(), tables.implicit()
    est = {x.scope: x.papers for x in activity.approx_distinct_papers(r, i).collect()}
    ids = lambda df: df.where(F.col("arxiv_id").isNotNull()).select("arxiv_id").distinct()
    exact = {"votes": ids(r).count(), "interactions": ids(i).count(), "all": ids(r).union(ids(i)).distinct().count()}
    for scope, n in exact.items():
        assert abs(est[scope] - n) <= 0.03 * n
    assert est["all"] >= 0.97 * max(est["votes"], est["interactions"])


def test_daily_active_users_within_five_percent(tables):
    est = {x.day: x.users for x in activity.approx_daily_active_users(tables.ratings(), tables.implicit()).collect()}
    both = cleaning.lenient_times(tables.ratings()).select("time", "user_id").union(
        cleaning.lenient_times(tables.implicit()).select("time", "user_id"))
    exact = {x.day: x.n for x in both.where(F.col("user_id").isNotNull())
             .groupBy(F.to_date("time").alias("day")).agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_papers_bounds(tables):
    rows = tables.implicit().where(F.col("arxiv_id").isNotNull())
    n = rows.count()
    counts = {x.arxiv_id: x.c for x in rows.groupBy("arxiv_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {x.arxiv_id: x.interactions for x in activity.approx_heavy_papers(tables.implicit()).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)
