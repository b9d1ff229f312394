"""Approximate nearest vectors by cosine: a neighbour graph built by NN-descent, searched greedily.

Equal vectors are one node. Nodes are dealt by hash into shards of about ``SHARD_ROWS``, so that a
graph's quality, and with it the recall, doesn't depend on the size of the table. Every node starts
with random links. Each turn joins the links with the graph to find the neighbours of neighbours,
in both directions, and keeps the nearest of them; turns end once links hardly get nearer. Between
tasks, candidates travel as positions in their shard, while the shard's vectors are sent once for
each block of nodes. Every vector is a row of its own until a task puts those of a shard together, so
stored tables can be read in any pieces. Each query then walks every shard's graph towards itself, and
the short result lists are merged in a tree. Tight clusters are islands in such a graph, so a walk may
start anywhere: every node is an entry or linked to one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperfeed.llm.exact_search import matrix, merge_top, usable
from paperfeed.sources.stores import stored

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
QUERY_ROWS = 4096  # queries that a task searches for in one shard
LINKS = 24  # nearest neighbours that a node keeps
BEAM = 96  # nearest nodes that a search keeps and goes on from
STEP = 8  # nodes that a search goes on from at once
LEAST_GAIN = 0.002  # growth of the mean similarity of links below which building ends


def _scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors times a power of two, which is exact and keeps squares finite, and their lengths."""
    vectors = vectors.astype(float)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])
    return vectors, np.sqrt((vectors**2).sum(axis=1))


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled, lengths = _scaled(vectors)
    return (scaled / lengths[:, None]).astype(np.float32)


def distinct_vectors(items: DataFrame, keep: int) -> DataFrame:
    """``id, vector, ids``: each vector once with its ``keep`` smallest ids, the first of them as ``id``."""
    return (
        items.select("id", "vector", F.expr("row_number() OVER (PARTITION BY vector ORDER BY id)").alias("_row"))
        .where(F.col("_row") <= keep)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .select(F.col("ids")[0].alias("id"), "vector", "ids")
    )


def _vectors(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    return matrix(rows.select(["id", "vector"]).to_struct_array().combine_chunks(), width)


def _nearest_found(width: int):
    """Keep the nearest of the positions found for each node of a block."""

    def nearest(found: pa.Table, shard: pa.Table) -> pa.Table:
        units = _units(_vectors(shard, width)[1])[np.argsort(shard["node"])]
        nodes, near, sums = found["node"].to_numpy(), [], []
        lists = found["found"].combine_chunks()
        values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        for node, others in zip(nodes, np.split(values, ends[:-1])):
            others = others[others != node]
            scores = units[others] @ units[node]
            if len(others) > LINKS:
                best = np.argpartition(-scores, LINKS)[:LINKS]
                others, scores = others[best], scores[best]
            near.append(others)
            sums.append(float(scores.sum()))
        keys = [pa.array(np.full(len(nodes), shard["shard"][0].as_py()), pa.int64()), pa.array(nodes, pa.int32())]
        return pa.table([*keys, pa.array(near, pa.list_(pa.int32())), pa.array(sums, pa.float64())], ["shard", "node", "near", "nearness"])

    return nearest


def _copies(name: str, count: Column) -> Column:
    """One row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))).alias(name)


def neighbour_graph(nodes: DataFrame, width: int) -> DataFrame:
    """``shard, node, near``: positions of each node's nearest others, for stored ``shard, size, node, id, vector``.

    ``node`` is the position in a shard of ``size`` nodes, from 0.
    """
    blocks = nodes.select("shard", "node", "id", "vector", _copies("block", F.ceil(F.col("size") / BLOCK_ROWS)))
    every = F.sequence(F.lit(0), F.col("size") - 1)
    drawn = F.transform(
        F.sequence(F.lit(1), F.lit(LINKS)), lambda i: F.pmod(F.xxhash64("shard", "node", i), F.col("size")).cast("int")
    )
    graph = nodes.select("shard", "node", F.when(F.col("size") <= LINKS + 1, every).otherwise(F.array_distinct(drawn)).alias("near"))
    graph, before = stored(graph, "graph"), None
    while True:
        links = graph.select("shard", "node", F.explode("near").alias("other"))
        both = links.unionByName(links.select("shard", F.col("other").alias("node"), F.col("node").alias("other")))
        found = (
            both.join(graph.select("shard", F.col("node").alias("other"), "near"), ["shard", "other"])
            .select("shard", "node", "near")
            .unionByName(graph.select("shard", "node", "near"))
            .groupBy("shard", "node")
            .agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("found"))
            .withColumn("block", F.floor(F.col("node") / BLOCK_ROWS).cast("int"))
        )
        graph = stored(
            found.groupBy("shard", "block")
            .cogroup(blocks.groupBy("shard", "block"))
            .applyInArrow(_nearest_found(width), "shard long, node int, near array<int>, nearness double"),
            "graph",
        )
        total = graph.agg(F.sum("nearness")).first()[0] or 0.0
        if before is not None and total - before <= LEAST_GAIN * abs(total):
            return graph.select("shard", "node", "near")
        before = total


def _entries(links: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Nodes such that every other node is linked to one of them, so no part of the graph lacks one."""
    near, entries = np.zeros(len(starts) - 1, bool), []
    for node in range(len(near)):
        if not near[node]:
            entries.append(node)
            near[links[starts[node] : starts[node + 1]]] = True
    return np.array(entries, np.int64)


def _walk(query: np.ndarray, units: np.ndarray, links: np.ndarray, starts: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Positions of the nodes nearest to a query that a greedy walk along the links from ``pool`` finds."""
    seen = np.zeros(len(units), bool)
    seen[pool] = True
    scores, fresh = units[pool] @ query, np.ones(len(pool), bool)
    while True:
        best = np.argsort(-scores, kind="stable")[:BEAM]
        pool, scores, fresh = pool[best], scores[best], fresh[best]
        step = np.flatnonzero(fresh)[:STEP]
        if not len(step):
            return pool
        fresh[step] = False
        around = np.unique(np.concatenate([links[starts[i] : starts[i + 1]] for i in pool[step]]))
        around = around[~seen[around]]
        seen[around] = True
        pool, scores = np.concatenate([pool, around]), np.concatenate([scores, units[around] @ query])
        fresh = np.concatenate([fresh, np.ones(len(around), bool)])


def _search_tile(width: int, keep: int):
    """Search one shard's graph for one block of queries."""
    hit = pa.struct([("order", pa.float64()), ("id", pa.int64()), ("score", pa.float64())])
    found = pa.schema([("query_id", pa.int64()), ("part", pa.int64()), ("top", pa.list_(hit))])

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not rows.num_rows or not queries.num_rows:
            return found.empty_table()
        rows = rows.take(np.argsort(rows["node"]))
        vectors, lengths = _scaled(_vectors(rows, width)[1])
        asked, asked_vectors = _vectors(queries, width)
        asked_vectors, asked_lengths = _scaled(asked_vectors)
        units = (vectors / lengths[:, None]).astype(np.float32)
        ids = rows["ids"].to_pylist()
        # The links in both directions, laid out by the node they start from.
        near = rows["near"].combine_chunks()
        a, b = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy()), near.flatten().to_numpy()
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.argsort(a, kind="stable")
        links, starts = b[order], np.searchsorted(a[order], np.arange(len(near) + 1))
        entries, own = _entries(links, starts), {i: p for p, i in enumerate(rows["id"].to_pylist())}
        tops = []
        for query, vector, length in zip(asked, asked_vectors, asked_lengths):
            first = np.union1d(entries, [own[query]]) if query in own else entries
            pool = _walk((vector / length).astype(np.float32), units, links, starts, first)
            scores = vectors[pool] @ vector / (lengths[pool] * length)
            hits = sorted((-s, i) for s, p in zip(scores.tolist(), pool) for i in ids[p])[:keep]
            tops.append([{"order": s, "id": i, "score": -s} for s, i in hits])
        part = pa.array(np.full(len(asked), rows["shard"][0].as_py()), pa.int64())
        return pa.table([pa.array(asked, pa.int64()), part, pa.array(tops, pa.list_(hit))], schema=found)

    return search


def nearest_vectors(
    rows: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, id_col, score``: ``k`` rows of largest cosine that were found for each query.

    Every row but the query's own is a candidate; ties go to the smaller id. Scores are exact, in
    double precision. Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows without an id. An id that is repeated counts once, with its smallest vector;
    shorter vectors are filled up with zeros. Copies of one vector are found together, however many
    there are.
    """
    items = (
        rows.where(usable(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), is_query.alias("query"), F.col(vector_col).alias("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
    )
    items = stored(items, "vectors")
    nodes = stored(distinct_vectors(items, k + 1), "vectors")
    count, width = nodes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    parts = max(1, math.ceil(count / SHARD_ROWS))
    shard = Window.partitionBy("shard")
    placed = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(parts))).select(
        "*", F.count(F.lit(1)).over(shard).cast("int").alias("size"), (F.row_number().over(shard.orderBy("id")) - 1).alias("node")
    )
    placed = stored(placed, "vectors")
    graph = neighbour_graph(placed, width)

    asked = stored(items.where("query").join(nodes.select("vector", F.col("id").alias("node_id")), "vector").select("id", "node_id"), "queries")
    queries = nodes.join(asked.select(F.col("node_id").alias("id")).distinct(), "id", "left_semi")
    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    queries = queries.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), _copies("shard", F.lit(parts)))
    queries = queries.withColumn("shard", F.col("shard").cast("long"))
    searched = placed.join(graph, ["shard", "node"]).select("shard", "node", "id", "vector", "ids", "near", _copies("block", F.lit(blocks)))
    hits = "query_id long, part long, top array<struct<order: double, id: long, score: double>>"
    found = searched.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(_search_tile(width, k + 1), hits)
    tops = merge_top(found, k + 1, parts)
    return (
        asked.join(tops.withColumnRenamed("query_id", "node_id"), "node_id")
        .select(F.col("id").alias("query_id"), F.slice(F.filter("top", lambda h: h["id"] != F.col("id")), 1, k).alias("top"))
        .select("query_id", F.posexplode("top").alias("rank", "_hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("_hit.id").alias(id_col), F.col("_hit.score").alias("score"))
    )
