"""Spreading small inputs across cores before per-row work."""

from __future__ import annotations

from paperfeed.operators.partitioning import spread


def test_spread_keeps_every_row_and_uses_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    logs = spark.createDataFrame([(i, f"p{i % 13}") for i in range(5000)], "seq long, arxiv_id string").coalesce(1)
    spread_logs = spread(logs)
    assert spread_logs.rdd.getNumPartitions() == cores
    sizes = spread_logs.rdd.glom().map(len).collect()
    assert sum(sizes) == 5000 and min(sizes) > 0
    assert sorted(r["seq"] for r in spread_logs.collect()) == list(range(5000))
    without_seq = spark.createDataFrame([(f"x{i}",) for i in range(100)], "k string").coalesce(1)
    assert spread(without_seq).rdd.getNumPartitions() == cores
    wide = logs.repartition(cores + 1)
    assert spread(wide) is wide
