"""Remove passages that an earlier document holds already, by sorting suffixes of the texts.

Two equal strings of 50 bytes have the same smallest hash among the 16-byte strings inside them.
That hash is the key by which windows of 50 bytes are dealt, so equal windows meet in one task:

1. Chunks of documents send the keys of their windows, four bytes each, to buckets.
2. Buckets answer which keys occur in more than one document. Most text ends here.
3. Chunks send the text around the remaining windows to the keys' buckets. Of equal texts in one
   chunk only that with the smallest id travels, since the others are repeats already. A passage
   that a large share of all documents holds thus reaches its bucket once for each chunk.
4. Buckets sort the suffixes that start there and find equal windows among neighbours.
5. Chunks cut the windows that a document with a smaller id holds.

The sort compares eight bytes at a time and goes on only with suffixes that are still equal, so its
time hardly depends on how many texts share a key. Whole texts are told apart by hashes first and
compared byte by byte; should a hash have failed, the bucket is compared again with other hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperfeed.llm.bpe import spans
from paperfeed.llm.near_duplicates import mix

WINDOW = 50
GRAM = 16
CHUNK_BYTES = 4_000_000
#: Longest run of neighbouring windows that travel together, which bounds the text sent for one key.
MAX_RUN = 64
#: Text that is worked on at once, little enough for a processor's cache.
CACHED_BYTES = 1 << 15
NO_ID = 2**63 - 1


def window_keys(data: np.ndarray) -> np.ndarray:
    """The smallest hash of a 16-byte string inside each window of 50 bytes."""
    words = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,))
    low = mix(words[:-8] + mix(words[8:] + np.uint64(GRAM)))
    width, target = 1, WINDOW - GRAM + 1
    while width < target:
        step = min(width, target - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


class Chunk:
    """The documents of one chunk as one row of bytes, in an order that depends on them alone."""

    def __init__(self, rows: pa.Table) -> None:
        ids = [NO_ID if i is None else i for i in rows.column("id").to_pylist()]
        texts = [(t or "").encode() for t in rows.column("text").to_pylist()]
        order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.texts = [texts[i] for i in order]
        self.sizes = np.fromiter(map(len, self.texts), np.int64, len(order))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Key, document, first window and number of windows of runs of neighbouring windows with one key."""
        ends = self.starts + np.maximum(self.sizes - WINDOW + 1, 0)
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for begin in range(0, len(self.data) - WINDOW + 1, CACHED_BYTES):
            data = self.data[begin : begin + CACHED_BYTES + WINDOW - 1]
            held = slice(np.searchsorted(ends, begin, "right"), np.searchsorted(self.starts, begin + CACHED_BYTES))
            first = np.maximum(self.starts[held], begin) - begin
            at = spans(first, np.maximum(np.minimum(ends[held] - begin, len(data) - WINDOW + 1) - first, 0))
            if not len(at):
                continue
            keys = window_keys(data)[at]
            breaks = np.ones(len(at), bool)
            breaks[1:] = (keys[1:] != keys[:-1]) | (at[1:] != at[:-1] + 1)
            first = np.flatnonzero(breaks)
            sizes = np.diff(np.append(first, len(at)))
            parts = -(-sizes // MAX_RUN)
            first = np.repeat(first, parts) + MAX_RUN * spans(np.zeros(len(parts), np.int64), parts)
            found.append((keys[first], at[first] + begin, np.diff(np.append(first, len(at)))))
        keys, at, counts = map(np.concatenate, zip(*found))
        return keys, np.searchsorted(self.starts, at, "right") - 1, at, counts


def distinct_keys(keys: np.ndarray, ids: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order of bucket, their buckets, whether several ids hold them, and where each key went."""
    # The smallest of many hashes is rarely large, so keys are spread evenly again before they are cut into ranges.
    keys = keys * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, np.int64)
    place = np.empty(len(keys), np.int64)
    place[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
    if not len(keys):
        return ordered, first, first.astype(bool), place
    several = np.minimum.reduceat(ids[order], first) < np.maximum.reduceat(ids[order], first)
    distinct = ordered[first]
    return distinct, ((distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64), several, place


def by_bucket(buckets: np.ndarray) -> list[tuple[int, slice]]:
    """The slices of an array sorted by bucket."""
    first = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])) if len(buckets) else []
    return [(int(buckets[a]), slice(a, b)) for a, b in zip(first, [*first[1:], len(buckets)])]


def table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data``, which give the hash of any range at once."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        inverse = pow(base, -1, 2**64)
        power = lambda x: np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(data), x, np.uint64))])
        self.data, self.up = data, power(base)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power(inverse)[:-1])])

    def of(self, start: np.ndarray, size) -> np.ndarray:
        return (self.sums[start + size] - self.sums[start]) * self.up[start]


def sort_windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``at`` by their first 50 bytes, and which places in it start a new string.

    Eight bytes are compared at a time, and only suffixes that still equal a neighbour are sorted on.
    """
    words = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    word = words[at].astype(np.uint64)
    order = np.argsort(word)
    new = np.append(True, np.diff(word[order]) != 0)
    for offset in (*range(8, WINDOW - 8, 8), WINDOW - 8):
        open_slots = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(open_slots):
            break
        word = words[at[order[open_slots]] + offset].astype(np.uint64)
        step = np.lexsort((word, np.cumsum(new[open_slots])))
        order[open_slots], word = order[open_slots[step]], word[step]
        new[open_slots[1:]] |= word[1:] != word[:-1]
    return order, new


def known_repeats(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Which of the texts are also listed under a smaller id."""
    least: dict[bytes, int] = {}
    for text, i in zip(texts, ids.tolist()):
        least[text] = min(i, least.get(text, i))
    return np.fromiter((least[text] for text in texts), np.int64, len(texts)) < ids


class HashFailure(Exception):
    """Two different strings had the same hash."""


def first_holders(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, data: np.ndarray, base: int) -> np.ndarray:
    """For every window of every run, one after another, the smallest id that holds the same string."""
    hashes = PrefixHashes(data, base)
    sizes = counts + WINDOW - 1
    text = hashes.of(starts, sizes)
    order = np.lexsort((ids, sizes, text, keys))
    differs = lambda x: np.append(True, x[order][1:] != x[order][:-1])
    new_key = differs(keys)
    new_text = new_key | differs(text) | differs(sizes)
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new_text) - 1
    model = order[new_text]  # of equal texts, the one with the smallest id
    if not np.array_equal(data[spans(starts, sizes)], data[spans(starts[model[kind]], sizes)]):
        raise HashFailure
    model_first = np.cumsum(counts[model]) - counts[model]
    holders = np.repeat(ids[model], counts[model])

    # Only a key with several different texts can hold windows that are equal in part of them.
    key_no = np.cumsum(new_key)[new_text]
    chosen = np.flatnonzero(np.bincount(key_no)[key_no] > 1)
    at = spans(starts[model[chosen]], counts[model[chosen]])
    window = spans(model_first[chosen], counts[model[chosen]])
    if len(at):
        order, new = sort_windows(data, at)
        first, window = np.flatnonzero(new), window[order]
        holders[window] = np.repeat(np.minimum.reduceat(holders[window], first), np.diff(np.append(first, len(at))))
    return holders[spans(model_first[kind], counts)]


def first_holders_by_key(keys: np.ndarray, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, base: int) -> np.ndarray:
    """``first_holders`` of runs whose texts follow one another in ``data``, for a few keys at a time."""
    sizes = counts + WINDOW - 1
    starts, windows = np.cumsum(sizes) - sizes, np.cumsum(counts) - counts
    order = np.argsort(keys, kind="stable")
    # A part ends with the key that fills it.
    ends = np.flatnonzero(np.append(keys[order][1:] != keys[order][:-1], True)) + 1
    filled = np.cumsum(sizes[order])[ends - 1] // (8 * CACHED_BYTES)
    ends = ends[np.append(filled[1:] != filled[:-1], True)]
    holders = np.empty(counts.sum(), np.int64)
    for begin, end in zip([0, *ends[:-1]], ends):
        run = order[begin:end]
        size = sizes[run]
        found = first_holders(keys[run], ids[run], np.cumsum(size) - size, counts[run], data[spans(starts[run], size)], base)
        holders[spans(windows[run], counts[run])] = found
    return holders


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, removed, kept``: each text without what a smaller id holds already.

    A byte goes if a string of 50 bytes that covers it also starts in a document with a smaller
    id; strings are judged on the texts as they came and never cross documents. ``removed`` lists
    the cut ranges as ``struct<start, end>`` in bytes of UTF-8, ``kept`` is the rest in binary. Null
    texts count as empty, rows that repeat an id don't remove each other's text, and a null id
    counts as the largest. One row per input row; other columns are left out.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    parts = max(1, math.ceil(total / CHUNK_BYTES))
    texts = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).alias("chunk"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    texts = texts.groupBy("chunk")

    asked_type = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("several", pa.binary())])
    answer_type = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("shared", pa.binary())])
    run_columns = {"keys": np.uint64, "ids": np.int64, "docs": np.int32, "at": np.int64, "counts": np.int32, "text": np.uint8}
    range_columns = {"docs": np.int32, "starts": np.int64, "ends": np.int64}
    runs_type = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), *[(c, pa.binary()) for c in run_columns]])
    ranges_type = pa.schema([("chunk", pa.int64()), *[(c, pa.binary()) for c in range_columns]])

    def ask(rows: pa.Table) -> pa.Table:
        chunk = Chunk(rows)
        keys, docs_, _, _ = chunk.runs()
        distinct, buckets, several, _ = distinct_keys(keys, chunk.ids[docs_], parts)
        short, number = distinct.astype(np.uint32), rows.column("chunk")[0].as_py()
        return table(asked_type, [(b, number, short[s].tobytes(), np.packbits(several[s]).tobytes()) for b, s in by_bucket(buckets)])

    def answer(rows: pa.Table) -> pa.Table:
        lists = [np.frombuffer(k, np.uint32) for k in rows.column("keys").to_pylist()]
        several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(k)) for s, k in zip(rows.column("several").to_pylist(), lists)]
        _, place, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        shared = (times + np.bincount(place, np.concatenate(several)))[place] > 1
        ends = np.cumsum([len(k) for k in lists])
        return table(
            answer_type,
            [
                (c, b, np.packbits(shared[e - len(k) : e]).tobytes())
                for c, b, k, e in zip(rows.column("chunk").to_pylist(), rows.column("bucket").to_pylist(), lists, ends)
            ],
        )

    def send(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows:
            return runs_type.empty_table()
        chunk = Chunk(rows)
        keys, docs_, at, counts = chunk.runs()
        _, buckets, _, place = distinct_keys(keys, chunk.ids[docs_], parts)
        told = dict(zip(answers.column("bucket").to_pylist(), answers.column("shared").to_pylist()))
        shared = np.concatenate(
            [np.unpackbits(np.frombuffer(told[b], np.uint8), count=s.stop - s.start) for b, s in by_bucket(buckets)]
        )
        chosen = np.flatnonzero(shared[place])
        chosen = chosen[np.argsort(buckets[place[chosen]], kind="stable")]
        out, number = [], rows.column("chunk")[0].as_py()

        several = np.flatnonzero(np.bincount(place)[place[chosen]] > 1) if len(chosen) else chosen
        data, first = chunk.data.tobytes(), at[chosen[several]]
        last = first + counts[chosen[several]] + WINDOW - 1
        repeat = np.zeros(len(chosen), bool)
        repeat[several] = known_repeats([data[a:b] for a, b in zip(first.tolist(), last.tolist())], chunk.ids[docs_[chosen[several]]])
        if repeat.any():
            run = chosen[repeat]
            columns = {"docs": docs_[run], "at": at[run] - chunk.starts[docs_[run]], "counts": counts[run]}
            out.append((number, number, *[columns.get(c, run[:0]).astype(t).tobytes() for c, t in run_columns.items()]))
        chosen = chosen[~repeat]
        for bucket, part in by_bucket(buckets[place[chosen]]):
            run = chosen[part]
            columns = {
                "keys": keys[run],
                "ids": chunk.ids[docs_[run]],
                "docs": docs_[run],
                "at": at[run] - chunk.starts[docs_[run]],
                "counts": counts[run],
                "text": chunk.data[spans(at[run], counts[run] + WINDOW - 1)],
            }
            out.append((bucket, number, *[columns[c].astype(t).tobytes() for c, t in run_columns.items()]))
        return table(runs_type, out)

    def compare(rows: pa.Table) -> pa.Table:
        compared = pc.greater(pc.binary_length(rows.column("text")), 0)
        known = []  # runs that came without their text are repeats as a whole
        for row in rows.filter(pc.invert(compared)).to_pylist():
            docs_, at, counts = (np.frombuffer(row[c], run_columns[c]) for c in ("docs", "at", "counts"))
            known.append((row["chunk"], docs_.tobytes(), at.tobytes(), (at + counts + WINDOW - 1).tobytes()))
        rows = rows.filter(compared)
        if not rows.num_rows:
            return table(ranges_type, known)
        keys, ids, docs_, at, counts, data = (joined(rows.column(c), t) for c, t in run_columns.items())
        counts = counts.astype(np.int64)
        base = 0x2545F4914F6CDD1D
        while True:
            try:
                holders = first_holders_by_key(keys, ids, counts, data, base)
                break
            except HashFailure:
                base = (base * 6364136223846793005 + 2) % 2**64 | 1
        window = np.flatnonzero(holders < np.repeat(ids, counts))
        run = np.repeat(np.arange(len(counts)), counts)[window]
        breaks = np.append(True, (run[1:] != run[:-1]) | (window[1:] != window[:-1] + 1)) if len(window) else np.zeros(0, bool)
        first = np.flatnonzero(breaks)
        last = np.append(first[1:], len(window))[: len(first)] - 1
        offset = window - (np.cumsum(counts) - counts)[run]
        ranges = {"docs": docs_[run[first]], "starts": at[run[first]] + offset[first], "ends": at[run[first]] + offset[last] + WINDOW}
        chunks = np.repeat(rows.column("chunk").to_numpy(), [len(k) // 8 for k in rows.column("keys").to_pylist()])[run[first]]
        return table(
            ranges_type, known + [(c, *[ranges[n][s].astype(t).tobytes() for n, t in range_columns.items()]) for c, s in by_bucket(chunks)]
        )

    removed_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    cut_type = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("removed", removed_type), ("kept", pa.binary())])

    def cut(rows: pa.Table, ranges: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return cut_type.empty_table()
        chunk = Chunk(rows)
        docs_, starts, ends = (joined(ranges.column(c), t) for c, t in range_columns.items())
        order = np.lexsort((starts, docs_))
        found: dict[int, list[dict]] = {}
        for doc, start, end in zip(docs_[order].tolist(), starts[order].tolist(), ends[order].tolist()):
            gone = found.setdefault(doc, [])
            if gone and start <= gone[-1]["end"]:
                gone[-1]["end"] = max(end, gone[-1]["end"])
            else:
                gone.append({"start": start, "end": end})
        out = []
        for i, text in enumerate(chunk.texts):
            gone = found.get(i, [])
            borders = [0, *[x for g in gone for x in (g["start"], g["end"])], len(text)]
            kept = b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2]))
            out.append((None if chunk.ids[i] == NO_ID else int(chunk.ids[i]), len(text), gone, kept))
        return table(cut_type, out)

    sql = lambda schema: ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in schema)
    answers = texts.applyInArrow(ask, sql(asked_type)).groupBy("bucket").applyInArrow(answer, sql(answer_type))
    runs = texts.cogroup(answers.groupBy("chunk")).applyInArrow(send, sql(runs_type))
    ranges = runs.groupBy("bucket").applyInArrow(compare, sql(ranges_type))
    kept = texts.cogroup(ranges.groupBy("chunk")).applyInArrow(
        cut, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return kept.select(F.col("id").cast(id_type).alias(id_col), "n_bytes", "removed", "kept")
