"""Recommendations and the ranking helpers they rest on, checked against brute force."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from paperfeed.operators.partitioning import group_ranks, prior_totals
from paperfeed.plans import queries as q


def test_group_ranks_match_sorting(spark):
    rng = random.Random(3)
    # One hot group holding most rows, so it spans several range partitions.
    rows = [(0 if rng.random() < 0.7 else rng.randrange(1, 6), rng.randrange(20), f"p{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, score int, id string")
    got = group_ranks(df, ["g"], [F.desc("score"), F.asc("id")]).toPandas()
    assert len(got) == len(rows)
    exp = pd.DataFrame(rows, columns=["g", "score", "id"]).sort_values(["g", "score", "id"], ascending=[True, False, True])
    exp["rank"] = exp.groupby("g").cumcount() + 1
    merged = got.merge(exp, on=["g", "score", "id"], suffixes=("", "_exp"))
    assert len(merged) == len(rows)
    assert (merged["rank"] == merged["rank_exp"]).all()


def test_group_ranks_do_not_rely_on_exchange_reuse(spark):
    rows = [(i % 3, (i * 7919) % 1000, f"q{i:05d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, score int, id string").repartition(5)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = group_ranks(df, ["g"], [F.desc("score"), F.asc("id")]).toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    exp = pd.DataFrame(rows, columns=["g", "score", "id"]).sort_values(["g", "score", "id"], ascending=[True, False, True])
    exp["rank_exp"] = exp.groupby("g").cumcount() + 1
    merged = got.merge(exp, on=["g", "score", "id"])
    assert len(merged) == len(rows)
    assert (merged["rank"] == merged["rank_exp"]).all()


def test_group_ranks_without_groups_is_dense(spark):
    df = spark.createDataFrame([(f"x{i % 500:04d}",) for i in range(500)], "k string")
    got = sorted(r["rank"] for r in group_ranks(df, [], [F.col("k")]).collect())
    assert got == list(range(1, 501))


def test_prior_totals_match_running_sums(spark):
    rng = random.Random(5)
    rows = []
    for seq in range(2000):
        key = None if rng.random() < 0.05 else (1 if rng.random() < 0.5 else rng.randrange(2, 30))
        t = rng.randrange(0, 50)
        rows.append((key, t, seq, rng.choice([1, -1])))
    df = spark.createDataFrame(rows, "k int, t int, seq int, v int")
    got = prior_totals(
        df.withColumn("_b", F.floor(F.col("t") / 7)),
        keys=["k"],
        values={"up": (F.col("v") == 1).cast("long"), "total": F.col("v")},
        buckets=["_b"],
        order=["t", "seq"],
    ).toPandas()
    exp = pd.DataFrame(rows, columns=["k", "t", "seq", "v"]).sort_values(["t", "seq"])
    exp["kk"] = exp["k"].fillna(-999)
    exp["up_exp"] = exp.groupby("kk")["v"].transform(lambda s: (s == 1).cumsum().shift(fill_value=0))
    exp["total_exp"] = exp.groupby("kk")["v"].transform(lambda s: s.cumsum().shift(fill_value=0))
    merged = got.merge(exp[["seq", "up_exp", "total_exp"]], on="seq")
    assert len(merged) == len(rows)
    assert (merged["up"] == merged["up_exp"]).all()
    assert (merged["total"] == merged["total_exp"]).all()


def _brute_force(prefs: pd.DataFrame, groups: pd.DataFrame, k: int) -> pd.DataFrame:
    joined = prefs.merge(groups, on="user_id")
    scores = joined.groupby(["group", "arxiv_id"], as_index=False)["strength"].sum()
    scores = scores[scores["strength"] > 0].rename(columns={"strength": "score"})
    out = []
    for user, group in groups.itertuples(index=False):
        seen = set(prefs.loc[prefs["user_id"] == user, "arxiv_id"])
        pool = scores[(scores["group"] == group) & ~scores["arxiv_id"].isin(seen)]
        pool = pool.sort_values(["score", "arxiv_id"], ascending=[False, True]).head(k)
        for rank, row in enumerate(pool.itertuples(index=False), start=1):
            out.append((user, group, rank, row.arxiv_id, row.score))
    return pd.DataFrame(out, columns=["user_id", "group", "rank", "arxiv_id", "score"])

