"""Exact nearest rows by inner product: tiled matrix products and a merge tree of top lists.

Queries are cut into blocks and all rows into shards, each packed into one matrix of the smallest
integers that hold its numbers. Each tile, one block against one shard, is a matrix product in one
task that keeps only its best rows for each query. A block travels once for each shard and a shard
once for each block, so both are as large as a task can well hold. The short lists are merged in a
tree of bounded fan-in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperfeed.sources.stores import stored

#: Size of the matrix of a full shard or block, and the rows below which neither is cut further.
TILE_BYTES = 8_000_000
LEAST_ROWS = 4096
#: Shards that a table is cut into, if it has the rows, so that small tables are spread over tasks too.
SPREAD = 64
#: Scores that a task holds at once.
SLICE_SCORES = 8_000_000
FAN_IN = 64


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def quantise(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null for a component beyond a long."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).try_cast("long"))


def matrix(rows: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a list of ``struct<id, vector>``; short vectors are filled up with zeros."""
    ids, lists = np.asarray(rows.field("id")), rows.field("vector")
    sizes = np.asarray(lists.value_lengths(), np.int64)
    out = np.zeros((len(ids), width), np.asarray(lists.flatten()[:1]).dtype if len(lists.flatten()) else np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
    return ids, out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products: in floating point where it holds every sum, else as 64-bit integers."""
    reach = lambda x: max(int(x.max(initial=0)), -int(x.min(initial=0)))
    largest = reach(a) * reach(b) * a.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def best_columns(scores: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """For each row, in order, the columns of its ``k`` largest scores and of all that equal the last of them, perhaps with more."""
    columns = scores.shape[1]
    if columns <= k:
        yield from np.broadcast_to(np.arange(columns), scores.shape)
        return
    # The kth largest of the peaks of many parts is reached by k scores at least.
    parts = max(k, min(columns, 1024))
    peaks = scores[:, : columns // parts * parts].reshape(len(scores), -1, parts).max(axis=1)
    for row, least in zip(scores, np.partition(peaks, -k, axis=1)[:, -k]):
        yield np.flatnonzero(row >= least)


def packed(rows: DataFrame, groups: int, name: str, width: int, kind: np.dtype) -> DataFrame:
    """``name, ids, vectors``: rows of ``id, vector`` in ``groups`` matrices of about equal size, each in order of id."""

    def pack(group: pa.Table) -> pa.Table:
        ids, vectors = matrix(group.select(["id", "vector"]).to_struct_array().combine_chunks(), width)
        order = np.argsort(ids)
        return pa.table([group[name][:1], [ids[order].tobytes()], [vectors[order].astype(kind).tobytes()]], [name, "ids", "vectors"])

    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias(name), F.col("id").cast("long").alias("id"), "vector")
    return dealt.groupBy(name).applyInArrow(pack, f"{name} long, ids binary, vectors binary")


def merge_top(lists: DataFrame, k: int, groups: int) -> DataFrame:
    """Reduce ``query_id, part, top`` to one list per query; ``top`` holds ``struct<order, id, score>``."""
    while True:
        groups = math.ceil(groups / FAN_IN)
        lists = (
            lists.groupBy("query_id", F.pmod("part", F.lit(groups)).alias("part"))
            .agg(F.flatten(F.collect_list("top")).alias("top"))
            .withColumn("top", F.slice(F.array_sort("top"), 1, k))
        )
        if groups <= 1:
            return lists.select("query_id", "top")


def top_products(
    rows: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """``query_id, rank, id_col, score``: each query's ``k`` rows of largest inner product.

    Components are turned into ``floor(scale * x)`` first, and products are exact. Every row but
    the query's own is a candidate; ties go to the smaller id, and a query has fewer results only
    if there are fewer candidates. Vectors that are null or hold null or non-finite components take
    no part, nor do rows without an id. An id that is repeated counts once, with its smallest
    vector; shorter vectors are filled up with zeros.
    """
    items = (
        rows.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), is_query.alias("query"), quantise(F.col(vector_col), scale).alias("vector"))
        .where(F.forall("vector", lambda x: x.isNotNull()))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
    )
    items = stored(items, "vectors")
    count, asked, width, low, high = items.agg(
        F.count(F.lit(1)),
        F.count_if("query"),
        F.coalesce(F.max(F.size("vector")), F.lit(0)),
        F.coalesce(F.min(F.array_min("vector")), F.lit(0)),
        F.coalesce(F.max(F.array_max("vector")), F.lit(0)),
    ).first()
    kind = next(np.dtype(t) for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    full = max(1, TILE_BYTES // max(1, width * kind.itemsize))
    shards = max(1, math.ceil(count / min(full, max(LEAST_ROWS, math.ceil(count / SPREAD)))))
    blocks = max(1, math.ceil(asked / full))

    def best(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return top_type.empty_table()
        read = lambda side: (np.frombuffer(side["ids"][0].as_py(), np.int64), np.frombuffer(side["vectors"][0].as_py(), kind))
        (ids, vectors), (asked_ids, asked_vectors) = read(shard), read(block)
        vectors, asked_vectors = vectors.reshape(len(ids), width), asked_vectors.reshape(len(asked_ids), width)
        near, step = [], max(1, SLICE_SCORES // len(ids))
        for a in range(0, len(asked_ids), step):
            scores = products(asked_vectors[a : a + step], vectors)
            # One more than asked for, since a query may find itself.
            for query, row, found in zip(asked_ids[a : a + step], scores, best_columns(scores, k + 1)):
                found = found[ids[found] != query]
                found = found[np.argsort(-row[found], kind="stable")][:k]
                near.append([{"order": -int(row[j]), "id": int(ids[j]), "score": int(row[j])} for j in found])
        part = np.full(len(asked_ids), shard["shard"][0].as_py())
        return pa.table([pa.array(asked_ids), pa.array(part), pa.array(near, top_type.field("top").type)], schema=top_type)

    hit = pa.struct([("order", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
    top_type = pa.schema([("query_id", pa.int64()), ("part", pa.int64()), ("top", pa.list_(hit))])
    every = lambda n, name: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)
    lists = (
        packed(items, shards, "shard", width, kind).select("*", every(blocks, "block")).groupBy("shard", "block")
        .cogroup(packed(items.where("query"), blocks, "block", width, kind).select("*", every(shards, "shard")).groupBy("shard", "block"))
        .applyInArrow(best, "query_id long, part long, top array<struct<order: long, id: long, score: long>>")
    )
    return (
        merge_top(lists, k, shards)
        .select("query_id", F.posexplode("top").alias("rank", "_hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("_hit.id").alias(id_col), F.col("_hit.score").alias("score"))
    )
