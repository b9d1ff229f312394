"""Byte-level BPE encoding and decoding of whole text columns.

Texts are cut into pieces by the vocabulary's split pattern and every distinct piece is encoded
once per batch. Pieces of similar length share a padded matrix of token ids. In each round every
row merges its leftmost pair of lowest rank; ranks come from a hash table over token pairs, and
rows without a pair left are compacted away. All steps are numpy operations on whole matrices.

Memory is bounded: texts are handled in slices of a few million characters, and the memo of
encoded pieces is emptied when it is full.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How the vocabulary's texts are cut into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS = 2_000_000
MEMO_PIECES = 200_000
#: Pieces above this many bytes are merged one by one: a matrix row costs its length squared.
LONG_PIECE = 256
NO_PAIR = np.int32(2**31 - 1)
FREE = np.uint64(2**64 - 1)


class PairTable:
    """Rank of each mergeable pair of tokens: an open-addressing hash table in numpy arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        bits = max(4, int(4 * len(ranks)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), np.uint64((1 << bits) - 1)
        self.keys, self.ranks = np.full(1 << bits, FREE), np.full(1 << bits, NO_PAIR)
        keys = self._key(left, right)
        slots, rest = self._slot(keys), np.arange(len(keys))
        while len(rest):
            at = slots[rest]
            free = self.keys[at] == FREE
            self.keys[at[free]] = keys[rest[free]]  # of several claims on a slot the last one stays
            won = self.keys[at] == keys[rest]
            self.ranks[at[won]] = ranks[rest[won]]
            rest = rest[~won]
            slots[rest] = (slots[rest] + np.uint64(1)) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of every pair, ``NO_PAIR`` where the two tokens don't merge."""
        keys = self._key(left, right)
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NO_PAIR)
        rest = np.flatnonzero((found != keys) & (found != FREE))
        while len(rest):
            slots[rest] = (slots[rest] + np.uint64(1)) & self.mask
            found = self.keys[slots[rest]]
            hit = found == keys[rest]
            out[rest[hit]] = self.ranks[slots[rest[hit]]]
            rest = rest[~hit & (found != FREE)]
        return out


class Vocabulary:
    """Token bytes by id, and the merges between them."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = dict(sorted((i, t) for t, i in ranks.items()))
        size = max(tokens) + 1
        self.token_len = np.zeros(size, np.int64)
        self.token_len[list(tokens)] = [len(t) for t in tokens.values()]
        self.token_start = np.cumsum(self.token_len) - self.token_len
        self.token_bytes = np.frombuffer(b"".join(tokens.values()), np.uint8)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self.pairs = PairTable(left, right, merged)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a row, and the number of ids of each piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        counts = np.zeros(len(pieces), np.int64)
        encoded: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        width = 4
        while width <= LONG_PIECE:
            rows = np.flatnonzero((sizes <= width) & (sizes > (width // 2 if width > 4 else 0)))
            if len(rows):
                columns = np.arange(width)
                inside = columns < sizes[rows, None]
                matrix = np.zeros((len(rows), width), np.int32)
                matrix[inside] = data[(starts[rows, None] + columns)[inside]]
                merged, n = self._merge(matrix, sizes[rows])
                counts[rows] = n
                encoded.append((rows, n, merged[columns < n[:, None]]))
            width *= 2
        for row in np.flatnonzero(sizes > LONG_PIECE):
            ids = self._merge_long(data[starts[row] : starts[row] + sizes[row]])
            counts[row] = len(ids)
            encoded.append((np.array([row]), counts[[row]], ids))
        out, first = np.zeros(counts.sum(), np.int32), np.cumsum(counts) - counts
        for rows, n, ids in encoded:
            out[spans(first[rows], n)] = ids
        return out, counts

    def _merge(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        result, result_sizes = ids.copy(), sizes.copy()
        rows, width = np.arange(len(ids)), ids.shape[1]
        ranks = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), width - 1)
        ranks[np.arange(width - 1) >= sizes[:, None] - 1] = NO_PAIR
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NO_PAIR
            if done.any():
                result[rows[done], :width] = ids[done]
                result_sizes[rows[done]] = sizes[done]
                keep = ~done
                rows, at, best = rows[keep], at[keep], best[keep]
                ids, ranks, sizes = ids[keep], ranks[keep], sizes[keep]
                if not len(rows):
                    break
            every = np.arange(len(rows))
            ids[every, at] = best
            sizes = sizes - 1
            width = int(sizes.max())
            # Close the gap that the merged pair's right half leaves.
            columns = np.arange(width)
            moved = columns + (columns > at[:, None])
            ids = np.take_along_axis(ids, moved, 1)
            if width == 1:
                ranks = np.full((len(rows), 1), NO_PAIR)
                continue
            ranks = np.take_along_axis(np.pad(ranks, ((0, 0), (0, 1)), constant_values=NO_PAIR), moved[:, :-1], 1)
            right = at < sizes - 1
            ranks[every[right], at[right]] = self.pairs.find(ids[every[right], at[right]], ids[every[right], at[right] + 1])
            last = ~right & (at < width - 1)
            ranks[every[last], at[last]] = NO_PAIR
            left = at > 0
            ranks[every[left], at[left] - 1] = self.pairs.find(ids[every[left], at[left] - 1], ids[every[left], at[left]])
        return result, result_sizes

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The same merges in the same order for one long piece, kept in a heap."""
        n = len(ids)
        found = self.pairs.find(ids[:-1], ids[1:])
        heap = [(int(found[i]), int(i), int(ids[i]), int(ids[i + 1])) for i in np.flatnonzero(found != NO_PAIR)]
        heapq.heapify(heap)
        token, after, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if token[i] != a or j >= n or token[j] != b:
                continue  # one of the two has been merged meanwhile
            token[i], token[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n:
                    r = int(self.pairs.find(np.array([token[x]]), np.array([token[y]]))[0])
                    if r != NO_PAIR:
                        heapq.heappush(heap, (r, x, token[x], token[y]))
        return np.array([t for t in token if t >= 0], np.int32)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and the number of bytes of each id."""
        sizes = self.token_len[ids]
        return self.token_bytes[spans(self.token_start[ids], sizes)], sizes


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of consecutive runs: ``starts[i]``, ``starts[i] + 1``, ... for each run."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Encoder:
    """Encodes texts, remembering the ids of pieces seen before."""

    def __init__(self, vocabulary: Vocabulary, pattern: str) -> None:
        self.vocabulary, self.pattern = vocabulary, regex.compile(pattern)
        self.forget()

    def forget(self) -> None:
        self.codes = _Codes()
        self.ids = np.zeros(0, np.int32)
        self.starts = self.counts = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of ids of each text."""
        if len(self.codes) > MEMO_PIECES:
            self.forget()
        code_of = self.codes.__getitem__
        pieces = [np.fromiter(map(code_of, self._split(text)), np.int64) for text in texts]
        if self.codes.new:
            ids, counts = self.vocabulary.encode_pieces([p.encode() for p in self.codes.new])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts = np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids])
            self.codes.new.clear()
        per_text = np.array([self.counts[p].sum() for p in pieces], np.int64)
        flat = np.concatenate(pieces) if pieces else np.zeros(0, np.int64)
        return self.ids[spans(self.starts[flat], self.counts[flat])], per_text

    def _split(self, text: str) -> Iterator[str]:
        if len(text) <= SLICE_CHARS:
            return self.pattern.findall(text)
        return (m.group() for m in self.pattern.finditer(text))


class _Codes(dict):
    """Numbers pieces in order of first appearance and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = code = len(self)
        return code


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; by default ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """The vocabulary of a rank file: lines of a base64 token and its rank. Kept per Python process."""
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())})


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(vocabulary(rank_file), pattern)


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs that hold about ``most`` units each, or a single larger row."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield first, i
            first, total = i, 0
        total += size
    if len(sizes):
        yield first, len(sizes)


def encode_texts(
    docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``id_col, ids``: the token ids of every whole text, one row per input row.

    No special tokens are added or recognised. A null or empty text has an empty list of ids;
    repeated rows, null ids and empty tables pass through, and further columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file, pattern)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in _slices(np.fromiter(map(len, texts), np.int64, len(texts)), SLICE_CHARS):
                ids, counts = encoder.encode(texts[a:b])
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                    names=[id_col, "ids"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: bytes, id_col: str = "doc_id") -> DataFrame:
    """``id_col, ids, decoded``: the bytes that each list of token ids stands for.

    Token borders need not fall between characters, so the result is binary. A null list stays
    null in ``ids`` and decodes to no bytes.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(rank_file)
        for batch in batches:
            lists = batch.column(1)
            counts = np.asarray(lists.value_lengths().fill_null(0), np.int64)
            for a, b in _slices(counts, SLICE_CHARS):
                part = lists.slice(a, b - a)
                data, sizes = words.decode(np.asarray(part.flatten(), np.int64))
                per_id = np.concatenate([[0], np.cumsum(sizes)])
                ends = per_id[np.concatenate([[0], np.cumsum(counts[a:b])])].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), part, decoded], names=[id_col, "ids", "decoded"]
                )

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(decode, f"`{id_col}` {kind}, ids array<int>, decoded binary")
