"""Near-duplicate documents by DartMinHash signatures and banded joining.

A text is a set of word shingles, each weighted by how often the text holds it. Hashed darts are thrown at the plane of weight and rank
above every shingle; the darts that land below the shingle's weight and below a rank chosen for the
text's total weight are the text's own, and the earliest of them on each coordinate forms the
signature. The number of darts depends on the signature's length, not on the text's. Two texts
agree on a coordinate with a probability equal to their weighted Jaccard similarity.

Equal texts are collapsed first, so a group of copies costs one row from then on. Texts whose
signatures agree on a whole band meet in a bucket; buckets with the same members count once. A bucket
compares its members with two of them, never all pairs. Members still apart then are joined on their
rarest shingles, one of which any two similar texts share. Where many texts hold a shingle, few of them are
joined with the rest at first, then more and more: whoever has been linked to a family by then is not
compared with all of it. Each comparison is exact.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperfeed.operators.graph import connected_components
from paperfeed.operators.joins import broadcast_if_small
from paperfeed.sources.stores import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5
WORD = re.compile(r"\w+")
SLICE_CHARS = 2_000_000
MEMO_WORDS = 200_000
#: Rows of one shingle that a task joins; a more common shingle is dealt to several tasks.
SHINGLE_ROWS = 500
#: Holders of one shingle that all others are joined with in the first turn, and their growth by turn.
FIRST_HOLDERS, MORE_HOLDERS = 100, 8
EMPTY = np.uint64(2**64 - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = h = int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "little")
        return h


def shingles(text: str, hashes: _WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all runs of five lower-cased words, and how often each occurs; a shorter text is one run."""
    words = np.fromiter(map(hashes.__getitem__, WORD.findall(text.lower())), np.uint64)
    if not len(words):
        return words, np.zeros(0)
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs + words[i : len(words) - size + 1 + i] + np.uint64(i + 1))
    distinct, counts = np.unique(runs, return_counts=True)
    return distinct, counts.astype(float)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, sets: int, k: int) -> np.ndarray:
    """``k`` coordinates for each of ``sets`` weighted sets; ``owners`` says whose each element is.

    Weights are cut into layers 0 to 1, 1 to 2, 2 to 4 and so on. In each layer the darts of an
    element arrive in order of rank, as a Poisson process seeded by the element alone. A set takes
    darts up to a rank that gives it enough to reach every coordinate, and doubles that rank in the
    rare case that one is missed. A set without elements keeps ``EMPTY`` coordinates.
    """
    out = np.full((sets, k), EMPTY)
    totals = np.bincount(owners, weights, sets)
    reach = (k * math.log(k) + 2 * k) / np.maximum(totals, 1e-300)
    open_sets = totals > 0
    while open_sets.any():
        chosen = np.flatnonzero(open_sets[owners] & (weights > 0))
        low, high, layer = 0.0, 1.0, 0
        while len(chosen):
            at, rank = chosen, np.zeros(len(chosen))
            seeds, dart = mix(elements[at] + np.uint64(0x632BE59BD9B4E019 * (layer + 1) % 2**64)), 0
            while len(at):
                dart += 1
                drawn = mix(seeds + np.uint64(dart * 0x9E3779B97F4A7C15 % 2**64))
                rank = rank - np.log1p(-(drawn >> np.uint64(11)).astype(float) / 2**53) / (high - low)
                near = rank < reach[owners[at]]
                at, rank, seeds, drawn = at[near], rank[near], seeds[near], mix(drawn[near])
                height = low + (high - low) * (drawn >> np.uint64(11)).astype(float) / 2**53
                hit = height < weights[at]
                name = mix(drawn[hit] + np.uint64(1))
                value = (rank[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (name >> np.uint64(32))
                np.minimum.at(out, (owners[at[hit]], (name % np.uint64(k)).astype(np.int64)), value)
            low, high, layer = high, high * 2, layer + 1
            chosen = chosen[weights[chosen] > low]
        open_sets &= (out == EMPTY).any(1)
        reach = reach * 2
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature; bands never share a key."""
    grouped = signatures.reshape(len(signatures), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), grouped.shape[:2])
    for i in range(BAND_ROWS):
        keys = mix(keys + grouped[:, :, i] * np.uint64(0x9E3779B97F4A7C15))
    return keys.view(np.int64)


def _slices(texts: list[str]) -> Iterator[list[int]]:
    part, total = [], 0
    for i, text in enumerate(texts):
        part.append(i)
        total += len(text)
        if total >= SLICE_CHARS:
            yield part
            part, total = [], 0
    if part:
        yield part


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, digest, bands``: a digest of each whole text and its signature's band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in _slices(texts):
                sets, weights = zip(*(shingles(texts[i], hashes) for i in part))
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                signatures = dart_signatures(
                    np.concatenate(sets), np.concatenate(weights), np.repeat(np.arange(len(sets)), sizes), len(sets), BANDS * BAND_ROWS
                )
                keys = band_keys(signatures)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part[0], len(part)),
                        pa.array([hashlib.blake2b(texts[i].encode(), digest_size=16).digest() for i in part], pa.binary()),
                        pa.array([row if size else row[:0] for row, size in zip(keys, sizes)], pa.list_(pa.int64())),
                    ],
                    names=["id", "digest", "bands"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id, shingles``: the shingles of every row of ``id, text``, as 32-bit hashes.

    A shingle's second, third, ... occurrence has a hash of its own. What two such sets share is then what
    the weighted ones share.
    """

    def numbered(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
        times = counts.astype(np.int64)
        occurrence = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return mix(np.repeat(elements, times) + occurrence.astype(np.uint64)).astype(np.uint32).view(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            sets = [numbered(*shingles(t.as_py() or "", hashes)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int32()))], names=["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, shingles array<int>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The rows of ``a, b`` whose shingle sets have a Jaccard similarity of at least ``least``."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"_{name}"))
    common = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(common >= F.lit(least) * (F.size("_a") + F.size("_b") - common))
        .select("a", "b")
    )


def rare_fronts(sets: DataFrame, least: float) -> DataFrame:
    """``id, size, left, shingle``: the shingles of ``id, shingles`` one of which any two sets that are similar enough share.

    Shingles are ordered from rare to common. The first one that two sets share has the rest of what
    they share behind it, so in similar sets it stands near the front of both. What a family of texts
    has in common stands further back, unless its texts are similar themselves.
    """
    entries = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        entries.join(counts, "shingle")
        .groupBy("id", "size")
        .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("ordered"))
        .select("id", "size", F.size("ordered").alias("_shared"), F.posexplode("ordered").alias("_at", "_entry"))
        .select("id", "size", (F.col("_shared") - F.col("_at")).alias("left"), F.col("_entry.shingle").alias("shingle"))
        .where(F.col("left") >= F.lit(least) * F.col("size") - 1e-6)
    )


def rare_pairs(fronts: DataFrame, least: float, holders: int) -> tuple[DataFrame, bool]:
    """``a, b``: pairs of ``id, label, size, left, shingle`` that differ in label and may be similar enough; and whether these are all.

    Of the sets that hold a shingle, about ``holders`` are joined with all others.
    """
    # Members of a shingle's largest group are never joined with each other.
    largest = stored(
        fronts.groupBy("shingle", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("shingle")
        .agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count(F.lit(1)).alias("labels"), F.sum("n").alias("rows"))
        .where("labels > 1")
        .select("shingle", "largest", "rows", F.ceil(F.least("rows", F.lit(holders)) / SHINGLE_ROWS).alias("tasks")),
        "near-duplicates",
    )
    front = stored(fronts.join(largest, "shingle").withColumn("other", F.col("label") != F.col("largest")).drop("largest"), "near-duplicates")
    chosen = front.where(F.pmod(F.xxhash64("id", "shingle"), F.col("rows")) < holders)
    # The smaller of two similar sets has the shingle even nearer to its front.
    share = least / (1 + least)
    small = lambda side: side.where(F.col("left") >= F.lit(2 * share) * F.col("size") - 1e-6)

    def joined(x: DataFrame, y: DataFrame) -> DataFrame:
        x = x.withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
        y = y.withColumn("task", F.pmod(F.xxhash64("id"), F.col("tasks")))
        x, y = (side.select("shingle", "task", *[F.col(c).alias(f"{c}_{n}") for c in ("id", "label", "size", "left")]) for side, n in ((x, "x"), (y, "y")))
        enough = F.least("left_x", "left_y") >= F.lit(share) * (F.col("size_x") + F.col("size_y")) - 1e-6
        return (
            x.join(y, ["shingle", "task"])
            .where((F.col("label_x") != F.col("label_y")) & (F.col("size_x") <= F.col("size_y")) & enough)
            .select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b"))
        )

    pairs = joined(small(front.where("other")), chosen).unionByName(joined(small(front.where("NOT other")), chosen.where("other")))
    return pairs.distinct(), largest.where(F.col("rows") > holders).isEmpty()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """``id_col, text_id, group_id``: for every row, the smallest id with the same text and of its group.

    Texts are linked if they share at least ``min_similarity`` of their runs of five words, repeated
    ones as often as they occur, ignoring case and punctuation; groups are what links connect. Texts of fewer words are
    one run. Null and empty texts are equal to each other, and a text without words is linked to
    equal texts only. Rows without an id are left out; a repeated id yields a row each time.
    """
    keep = lambda df: stored(df, "near-duplicates")
    docs = docs.where(F.col(id_col).isNotNull())
    sketched = keep(sketch(docs, id_col, text_col))
    texts = keep(sketched.groupBy("digest").agg(F.min("id").alias("text_id"), F.first("bands").alias("bands")))

    entries = texts.select(F.col("text_id").alias("id"), F.explode("bands").alias("key"))
    members_hash = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"hash_{i}") for i in range(2)]
    buckets = entries.groupBy("key").agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("n"), *members_hash).where("n > 1")
    buckets = buckets.groupBy("head", "n", "hash_0", "hash_1").agg(F.min("key").alias("key"))
    members = keep(entries.join(buckets.select("key", "head"), "key"))

    compared = keep(members.select("id").distinct())
    to_compare = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(broadcast_if_small(compared), "id")
    sets = keep(shingle_sets(to_compare).dropDuplicates(["id"]))

    def compare(members: DataFrame) -> DataFrame:
        ends = members.where("id <> head").select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b"))
        return keep(similar_pairs(ends.distinct(), sets, min_similarity))

    # Members unlike their bucket's head are compared with one of their own.
    links = compare(members)
    unlike = members.where("id <> head").withColumns({"a": F.least("id", "head"), "b": F.greatest("id", "head")}).join(links, ["a", "b"], "left_anti")
    second = unlike.groupBy("key").agg(F.min_by("id", F.xxhash64("id", "key")).alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = links.unionByName(compare(unlike.select("key", "id").join(second.select("key", "head"), "key")))
    found = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("label"))
    labels = keep(compared.join(found, "id", "left").select("id", F.coalesce("label", "id").alias("label")))

    # A bucket of two has compared all it has.
    named = members.join(labels, "id")
    apart = named.groupBy("key").agg(F.min("label").alias("lo"), F.max("label").alias("hi"), F.count(F.lit(1)).alias("n"))
    apart = keep(members.join(apart.where("lo < hi AND n > 2").select("key"), "key").select("id").distinct())
    if not apart.isEmpty():
        fronts, holders, all_joined = keep(rare_fronts(sets.join(apart, "id"), min_similarity)), FIRST_HOLDERS, False
        while not all_joined:
            pairs, all_joined = rare_pairs(fronts.join(labels, "id"), min_similarity, holders)
            found, holders = keep(similar_pairs(pairs, sets, min_similarity)), holders * MORE_HOLDERS
            if not found.isEmpty():
                label = lambda end: labels.select(F.col("id").alias(end), F.col("label").alias(f"label_{end}"))
                joined = connected_components(found.join(label("a"), "a").join(label("b"), "b").select("label_a", "label_b"))
                joined = joined.select(F.col("node").alias("label"), "component")
                labels = keep(labels.join(joined, "label", "left").select("id", F.coalesce("component", "label").alias("label")))

    groups = texts.select("digest", "text_id").join(labels.withColumnRenamed("id", "text_id"), "text_id", "left")
    groups = keep(groups.select("digest", "text_id", F.coalesce("label", "text_id").alias("group_id")))
    return sketched.select("digest", F.col("id").alias(id_col)).join(groups, "digest").select(id_col, "text_id", "group_id")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row of each group of equal and similar texts, with all its columns.

    Rows are told apart by a number of their own, so null and repeated ids change nothing.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "near-duplicates")
    repeats = near_duplicate_groups(numbered, "_row", text_col).where("_row <> group_id").select("_row")
    return numbered.join(repeats, "_row", "left_anti").drop("_row")
