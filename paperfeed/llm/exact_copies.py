"""Exact duplicates, found in a minimal perfect hash over the digests of texts seen before.

The digests of the history are dealt to shards of bounded size. Each shard numbers its digests from 0
without gaps: a digest that is alone on its position of a bit array takes it, the others go on to the next,
smaller array. The slot with that number holds the whole digest, the id that stands for the text and
how often it occurred. The hash gives a text never seen before some slot too, so a lookup compares all
bytes of the digest. Texts that the history lacks form groups of their own.

Equal texts are summed up before anything meets in a shard, so a text with millions of copies is one row.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperfeed.llm.near_duplicates import mix
from paperfeed.sources.stores import stored

DIGEST_BYTES = 32
SHARD_DIGESTS = 200_000
#: Groups with at least one row in so many are broadcast, so at most this many groups are.
LARGE_SHARE = 1000


def positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """A position below ``size`` for each digest, drawn anew for every level."""
    hashes = np.full(len(digests), np.uint64(level + 1))
    for i in range(digests.shape[1]):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + digests[:, i])
    return (hashes % np.uint64(size)).astype(np.int64)


def build_levels(digests: np.ndarray) -> list[np.ndarray]:
    """The bit arrays that number distinct digests from 0 without gaps."""
    levels, left = [], digests
    while len(left):
        at = positions(left, len(levels), 2 * len(left))
        alone = np.bincount(at, minlength=2 * len(left)) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def find_slots(digests: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The number of each digest; one that wasn't numbered gets any number, or -1."""
    slots, left, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, bits in enumerate(levels):
        at = positions(digests[left], level, len(bits))
        taken = bits[at]
        ranks = np.cumsum(bits)
        slots[left[taken]] = before + ranks[at[taken]] - 1
        left, before = left[~taken], before + int(ranks[-1])
    return slots


def _array(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, DIGEST_BYTES // 8)


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A to Z in lower case; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256))


def distinct_texts(digests: DataFrame) -> DataFrame:
    """``digest, winner, copies``: the largest id and the number of rows of each digest in ``id, digest``."""
    return digests.groupBy("digest").agg(F.max("id").alias("winner"), F.count(F.lit(1)).alias("copies"))


def build_index(texts: DataFrame, shards: int) -> DataFrame:
    """The perfect hash over the distinct texts of the history: one row per shard."""
    winner = texts.schema["winner"].dataType.simpleString()

    def build(rows: pa.Table) -> pa.Table:
        digests = rows.column("digest").to_pylist()
        levels = build_levels(_array(digests))
        order = pa.array(np.argsort(find_slots(_array(digests), levels)))
        slots = rows.take(order)
        return pa.table(
            {
                "shard": rows.column("shard").slice(0, 1),
                "sizes": pa.array([[len(bits) for bits in levels]], pa.list_(pa.int32())),
                "levels": pa.array([np.packbits(np.concatenate(levels)).tobytes()]),
                "digests": pa.array([b"".join(slots.column("digest").to_pylist())]),
                "winners": pa.array([slots.column("winner").to_pylist()], pa.list_(rows.schema.field("winner").type)),
                "copies": pa.array([slots.column("copies").to_pylist()], pa.list_(pa.int64())),
            }
        )

    schema = f"shard long, sizes array<int>, levels binary, digests binary, winners array<{winner}>, copies array<long>"
    return texts.select(_shard(shards), "digest", "winner", "copies").groupBy("shard").applyInArrow(build, schema)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("long").alias("shard")


def merge_arrivals(index: DataFrame, arrivals: DataFrame, shards: int) -> DataFrame:
    """``digest, keep_id, group_size`` of every text in the index or among the distinct ``arrivals``."""
    winner = arrivals.schema["winner"].dataType.simpleString()

    def merge(known: pa.Table, rows: pa.Table) -> pa.Table:
        new = np.arange(rows.num_rows)
        digests, winners, copies = rows.column("digest").to_pylist(), rows.column("winner"), rows.column("copies")
        parts = []
        if known.num_rows:
            shard = {c: known.column(c)[0] for c in known.column_names}
            bits = np.unpackbits(np.frombuffer(shard["levels"].as_py(), np.uint8)).astype(bool)
            slots = np.frombuffer(shard["digests"].as_py(), np.uint64).reshape(-1, DIGEST_BYTES // 8)
            levels = np.split(bits, np.cumsum(shard["sizes"].as_py()))[:-1]
            wanted = _array(digests)
            at = find_slots(wanted, levels)
            seen = (at >= 0) & (slots[at] == wanted).all(1)
            arrival = np.full(len(slots), -1)
            arrival[at[seen]] = np.flatnonzero(seen)
            arrival = pa.array(arrival, mask=arrival < 0)
            stored_digests = pa.array([row.tobytes() for row in slots], pa.binary())
            parts.append([stored_digests, shard["winners"].values, shard["copies"].values, winners.take(arrival), copies.take(arrival)])
            new = np.flatnonzero(~seen)
        chosen = rows.take(pa.array(new))
        none = lambda kind: pa.nulls(len(new), kind)
        parts.append([chosen.column("digest"), none(winners.type), none(pa.int64()), chosen.column("winner"), chosen.column("copies")])
        names = ["digest", "old_winner", "old_copies", "new_winner", "new_copies"]
        return pa.concat_tables([pa.table(p, names=names) for p in parts])

    schema = f"digest binary, old_winner {winner}, old_copies long, new_winner {winner}, new_copies long"
    merged = index.groupBy("shard").cogroup(arrivals.select(_shard(shards), "digest", "winner", "copies").groupBy("shard"))
    return merged.applyInArrow(merge, schema).select(
        "digest",
        F.greatest("old_winner", "new_winner").alias("keep_id"),
        (F.coalesce("old_copies", F.lit(0)) + F.coalesce("new_copies", F.lit(0))).alias("group_size"),
    )


def exact_copies(docs: DataFrame, history: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, keep_id, group_size, kept, digest``: for every row, which of the equal texts stays.

    Texts are equal if they are identical once A to Z are in lower case; null and empty texts are
    equal. Of equal texts the one with the largest id stays. ``history`` tells the rows that build the
    index; the others are looked up in it. The result is the same wherever that line is drawn. Rows
    without an id are copies like others, but stay only if no equal text has an id. Rows that repeat the id
    that stays, stay as well. One row per input row; other columns are left out.
    """
    keep = lambda df: stored(df, "exact-copies")
    marked = F.coalesce(history, F.lit(False))
    digests = keep(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"), marked.alias("old")))
    old = keep(distinct_texts(digests.where("old")))
    shards = max(1, math.ceil(old.count() / SHARD_DIGESTS))
    groups = keep(merge_arrivals(keep(build_index(old, shards)), distinct_texts(digests.where("NOT old")), shards))

    # Rows of a large group would all meet in one task of a join, so those few groups go to every task.
    large = F.col("group_size") * LARGE_SHARE >= F.lit(digests.count())
    named = digests.join(F.broadcast(groups.where(large)), "digest", "left")
    found = named.where("group_size IS NOT NULL").unionByName(
        named.where("group_size IS NULL").select("id", "digest", "old").join(groups.where(~large), "digest")
    )
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
