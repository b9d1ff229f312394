"""Periodic runs of words: stretches in which a text says the same thing at least four times on end.

A run is a stretch of words with smallest period ``q``, at least ``max(6, 4 * q)`` words long, that
no neighbouring word extends. Every word of a run occurs at least four times in it. A word that is
rarer than that within its segment of the text therefore splits the segment, and the parts are
counted again until nothing splits any more. Ordinary prose leaves next to nothing.

The words left are scanned by lag. Lags are taken in ranges that grow by half. For each range the scan
looks at windows a little longer than two periods and finds where each window occurs next. Inside a run
that distance is the run's period, so a run shows as neighbouring windows with one distance. The
work grows with n log n, also for a text of a million words that repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

REPEATS = 4
MIN_WORDS = 6
SLICE_BYTES = 4_000_000
#: Texts made to split one word at a time go to the scan after this many turns; it finds the same runs.
MAX_TURNS = 64


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def starts_of(*columns: np.ndarray) -> np.ndarray:
    """Where a new stretch begins: the first row and each that differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def splitting(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Positions left once too rare words have split the texts and their parts to the end."""
    at, segment, stable = np.arange(len(words)), texts, []
    kinds = int(words.max(initial=0)) + 1
    for _ in range(MAX_TURNS):
        if not len(at):
            break
        _, place, times = np.unique(segment * kinds + words[at], return_inverse=True, return_counts=True)
        frequent = times[place] >= REPEATS
        splits = np.zeros(int(segment.max()) + 1, bool)
        splits[segment[~frequent]] = True
        stable.append(at[~splits[segment]])
        open_words = frequent & splits[segment]
        at, segment = at[open_words], segment[open_words]
        first = starts_of(at - np.arange(len(at)), segment)
        sizes = np.diff(np.append(first, len(at)))
        segment = np.repeat(np.arange(len(first)), sizes)
        long_enough = np.repeat(sizes >= MIN_WORDS, sizes)
        at, segment = at[long_enough], segment[long_enough]
    return np.sort(np.concatenate([at, *stable]))


def lag_scan(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in ``words``."""
    found, n = [(np.zeros(0, np.int64),) * 3], len(words)
    low, width, ranks = 1, 1, np.unique(words, return_inverse=True)[1]
    while REPEATS * low <= n:
        high = low * 3 // 2
        window = 2 * high
        while 2 * width <= window:  # number the windows of 1, 2, 4, ... words by their content
            ranks = np.unique(ranks[:-width] * n + ranks[width:], return_inverse=True)[1]
            width *= 2
        content = ranks[: n - window + 1] * n + ranks[window - width :][: n - window + 1]
        order = np.argsort(content, kind="stable")
        again = np.zeros(len(content), np.int64)
        again[order[:-1]] = np.where(content[order[1:]] == content[order[:-1]], np.diff(order), 0)
        at = np.flatnonzero((again >= low) & (again <= high))
        period = again[at]
        first = starts_of(at - np.arange(len(at)), period)
        length = np.diff(np.append(first, len(at))) - 1 + window + period[first]
        kept = length >= np.maximum(MIN_WORDS, REPEATS * period[first])
        found.append((at[first][kept], length[kept], period[first][kept]))
        low = high + 1
    return tuple(np.concatenate(c) for c in zip(*found))


def find_runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and then period. ``texts`` says whose each word is."""
    at = splitting(words, texts)
    if not len(at):
        return at, at, at
    first = starts_of(at - np.arange(len(at)), texts[at])
    # A word that occurs nowhere else stands before each segment, so no run crosses a border.
    number = np.arange(len(first))
    place = np.arange(len(at)) + np.repeat(number, np.diff(np.append(first, len(at)))) + 1
    spaced = np.empty(len(at) + len(first), np.int64)
    source = np.full(len(spaced), -1)
    spaced[first + number] = words.max() + 1 + number
    spaced[place], source[place] = words[at], at
    start, length, period = lag_scan(spaced)
    start = source[start]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, runs, collapsed``: the periodic runs of every text, and the text without them.

    Words are what white space of ASCII separates, compared byte by byte. ``runs`` lists
    ``struct<start, length, period>`` in words from 0, by start and then period; runs may overlap.
    ``collapsed`` joins by one space the words that no run holds beyond its first period. A null or
    empty text has no words and collapses to an empty text. One row per input row, with its id as it
    came, null or repeated; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, size, first = [], 0, 0
            for i, text in enumerate(batch.column(1), 1):
                part.append((text.as_py() or "").encode())
                size += len(part[-1])
                if size >= SLICE_BYTES or i == batch.num_rows:
                    yield collapse(batch.column(0).slice(first, len(part)), part)
                    part, size, first = [], 0, i

    def collapse(ids: pa.Array, part: list[bytes]) -> pa.RecordBatch:
        split = [text.split() for text in part]
        sizes = np.array([len(words) for words in split])
        ends = np.cumsum(sizes)
        numbers = _Numbers()
        words = np.fromiter((numbers[w] for text in split for w in text), np.int64, ends[-1])
        start, length, period = find_runs(words, np.repeat(np.arange(len(part)), sizes))
        change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
        kept = np.cumsum(change)[:-1] == 0
        owner = np.searchsorted(ends, start, "right")
        runs = pa.StructArray.from_arrays(
            [pa.array(c) for c in (start - (ends - sizes)[owner], length, period)], ["start", "length", "period"]
        )
        borders = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
        texts = [
            text if k.all() else [w for w, stays in zip(text, k) if stays]
            for text, k in zip(split, np.split(kept, ends[:-1]))
        ]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes), pa.ListArray.from_arrays(pa.array(borders), runs), pa.array([b" ".join(t).decode() for t in texts], pa.string())],
            names=["id", "n_words", "runs", "collapsed"],
        )

    kind = docs.schema[id_col].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_words long, runs {runs}, collapsed string")
