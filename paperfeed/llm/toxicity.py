"""Toxicity scores from an FTRL-proximal logistic regression over hashed word n-grams.

A text is the set of its words, word pairs and pairs with one word skipped between them, each
hashed to one of a fixed number of coordinates. FTRL-proximal gives every coordinate its own
learning rate and an L1 penalty that keeps the weights of uninformative coordinates at exactly
zero. What is left is a short list of weights, bounded by the number of coordinates, that travels
to every scoring task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
MEMO_WORDS = 200_000


@dataclass(frozen=True)
class Settings:
    """Model size, penalties and the bound on the training sample."""

    coordinates: int = 1 << 20
    #: At most this many labelled texts are learned from, chosen by a hash of their ids.
    max_training_rows: int = 16_000
    passes: int = 3
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 1.0


@dataclass(frozen=True)
class Model:
    """Sparse weights. Without training rows it is empty and scores every text 0."""

    coordinates: int
    bias: float = float("-inf")
    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        h = 0xCBF29CE484222325
        for b in word.encode():  # FNV-1a: the same in every Python process
            h = ((h ^ b) * 0x100000001B3) & 0xFFFFFFFFFFFFFFFF
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = h
        return h


def features(text: str | None, coordinates: int, hashes: _WordHashes) -> np.ndarray:
    """Coordinates of the text's words, neighbouring pairs and one-word skips, repeats included."""
    words = np.fromiter(map(hashes.__getitem__, WORD.findall((text or "").lower())), np.uint64)
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    all_hashes = np.concatenate([words, mixed[:-1] + words[1:], (mixed[:-2] ^ np.uint64(0x5851F42D)) + words[2:]])
    all_hashes = (all_hashes ^ (all_hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (all_hashes >> np.uint64(33)).astype(np.int64) % coordinates


def ftrl(rows: list[np.ndarray], labels: np.ndarray, settings: Settings) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, coordinates and weights learned from ``rows`` (distinct coordinates of each text)."""
    s = settings
    z, n = np.zeros(s.coordinates + 1), np.zeros(s.coordinates + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == s.coordinates, 0.0, s.l1)  # the bias is not penalised
        over = np.maximum(np.abs(z[at]) - penalty, 0)
        return -np.sign(z[at]) * over / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)

    for _ in range(s.passes):
        for row, label in zip(rows, labels):
            at = np.append(row, s.coordinates)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            square = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + square) - np.sqrt(n[at])) / s.alpha * w
            n[at] += square
    w = weights(np.arange(s.coordinates + 1))
    kept = np.flatnonzero(w[:-1])
    return float(w[-1]), kept, w[kept]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    settings: Settings = Settings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1.

    Rows with a null id or label are ignored and a repeated id counts once. The training sample is
    bounded by ``max_training_rows``; it is learned in one task in the order of a hash of the ids,
    so the model depends on the rows alone.
    """
    marked = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(label_col).cast("int").alias("_label"))
        .withColumn("_order", F.xxhash64(F.lit("training order"), "_id"))
    )
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    sample = marked.orderBy("_order", "_id").limit(settings.max_training_rows)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ys, hashes = [], [], _WordHashes()
        for batch in batches:
            rows += [np.unique(features(t.as_py(), settings.coordinates, hashes)).astype(np.int32) for t in batch.column(0)]
            ys += batch.column(1).to_pylist()
        if rows:
            bias, at, w = ftrl(rows, np.array(ys, float), settings)
            yield pa.RecordBatch.from_arrays([pa.array([-1, *at.tolist()]), pa.array([bias, *w.tolist()])], names=["at", "w"])

    learned = (
        texts.join(sample, "_id")
        .select("_text", "_label", "_order")
        .repartition(1)
        .sortWithinPartitions("_order", "_text")
        .select("_text", "_label")
        .mapInArrow(train, "at long, w double")
        .toPandas()
    )
    if learned.empty:
        return Model(settings.coordinates)
    weights = learned[learned["at"] >= 0]
    bias = float(learned.loc[learned["at"] < 0, "w"].iloc[0])
    return Model(settings.coordinates, bias, weights["at"].to_numpy(), weights["w"].to_numpy())


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score``: how likely each whole text is toxic, from 0 to 1, one row per input row.

    A null or empty text gets the score of the model's bias alone. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = _WordHashes(), np.zeros(model.coordinates, np.float32)
        table[model.features] = model.weights
        for batch in batches:
            sums = np.empty(len(batch))
            for i, text in enumerate(batch.column(1)):
                at = features(text.as_py(), model.coordinates, hashes)
                sums[i] = table[np.unique(at[table[at] != 0])].sum()
            with np.errstate(over="ignore"):
                scores = 1 / (1 + np.exp(-(sums + model.bias)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")
