"""Phrases whose words stand together far more often than their parts do.

Phrases are counted in two steps. Chunks of texts first tell buckets how often they hold each phrase, a few
bytes each; buckets answer which are frequent enough over all texts. Only those are then written out and
summed up. Should two phrases share a hash, a rare one may come along and drop out at the sum.

The counts are kept as two streams: in prefix order a phrase follows the phrase without its last word, in
suffix order the one without its first word. Merge joins run through both streams side by side, one length
of phrase after the other. That gives every phrase the counts of all its first and last words, and every
phrase the count of the most frequent phrase that is one word longer.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperfeed.llm.near_duplicates import mix
from paperfeed.llm.repeated_passages import by_bucket, table
from paperfeed.sources.stores import stored

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
#: A phrase goes if a longer one that holds it occurs at least this often per hundred of its own occurrences.
COVERED_PERCENT = 80
UNKNOWN_LANG = "und"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
CHUNK_BYTES = 8_000_000


class _Numbers(dict):
    """Numbers for the words of one language; numbers are shared by all languages, 0 ends a piece."""

    def __init__(self, lang: str, names: list[tuple[str, bytes]]) -> None:
        super().__init__({b".": 0})
        self.lang, self.names = lang, names

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append((self.lang, word))
        return number


class Chunk:
    """The words of some texts as numbers, and the distinct phrases among them.

    ``sizes`` holds for each length of phrase where one example of every distinct phrase starts, how
    often it occurs and its hash.
    """

    def __init__(self, rows: pa.Table, max_words: int) -> None:
        names, numbers, texts = [("", b"")], {}, [np.zeros(1, np.int64)]
        ends = bytes.maketrans(PIECE_ENDS, b"." * len(PIECE_ENDS))
        for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text")):
            known = numbers.setdefault(lang, _Numbers(lang, names))
            words = (text.as_py() or "").encode().lower().translate(ends).replace(b".", b" . ").split()
            texts.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            texts.append(np.zeros(1, np.int64))
        self.names, self.words = names, np.concatenate([*texts, np.zeros(max_words, np.int64)])
        word_hashes = np.fromiter((xxhash.xxh3_64_intdigest(f"{lang} ".encode() + word) for lang, word in names), np.uint64, len(names))

        # Every phrase is one that is a word shorter, and its last word.
        at, number, hashes, self.sizes = np.flatnonzero(self.words), None, word_hashes, []
        for size in range(1, max_words + 1):
            if size > 1:
                goes_on = self.words[at + size - 1] > 0
                at, number = at[goes_on], number[goes_on]
            last = self.words[at + size - 1]
            shorter = number
            number, distinct = pd.factorize(last if size == 1 else shorter * len(names) + last)
            times, example = np.bincount(number, minlength=len(distinct)), np.empty(len(distinct), np.int64)
            example[number] = np.arange(len(at))
            if size == 1:
                hashes = word_hashes[last[example]]
            else:
                hashes = mix(hashes[shorter[example]] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[last[example]])
            self.sizes.append((at[example], times, hashes))

    def keys(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of all phrases by bucket, their buckets and counts, and where each phrase went.

        The order follows from the texts alone, not from that in which they came.
        """
        distinct, place = np.unique(np.concatenate([h for _, _, h in self.sizes]), return_inverse=True)
        times = np.bincount(place, np.concatenate([t for _, t, _ in self.sizes]), len(distinct)).astype(np.int64)
        bucket = (distinct % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        moved = np.empty(len(order), np.int64)
        moved[order] = np.arange(len(order))
        return distinct[order], bucket[order], times[order], moved[place]

    def phrases(self, frequent: np.ndarray) -> pa.Table:
        """``lang, phrase, size, n`` of the frequent phrases; the empty phrase counts all words of a language."""
        langs = pa.array([lang for lang, _ in self.names])
        texts = pa.array([word for _, word in self.names], pa.binary()).cast(pa.string())
        at, times, _ = self.sizes[0]
        total = pa.table({"lang": langs.take(pa.array(self.words[at])), "n": times}).group_by("lang").aggregate([("n", "sum")])
        out = [(total["lang"].combine_chunks(), pa.array([""] * total.num_rows, pa.string()), 0, total["n_sum"].to_numpy())]
        ends = np.cumsum([len(times) for _, times, _ in self.sizes])
        for size, ((at, times, _), chosen) in enumerate(zip(self.sizes, np.split(frequent, ends[:-1])), 1):
            start = at[chosen]
            words = [texts.take(pa.array(self.words[start + i])) for i in range(size)]
            out.append((langs.take(pa.array(self.words[start])), pc.binary_join_element_wise(*words, " "), size, times[chosen]))
        return pa.concat_tables(
            pa.table({"lang": lang, "phrase": phrase, "size": np.full(len(n), size, np.int32), "n": n.astype(np.int64)})
            for lang, phrase, size, n in out
        )


def packed(ascending: np.ndarray) -> bytes:
    """Sorted 32-bit numbers as steps, all low bytes first, so that the high ones compress to nothing."""
    return np.diff(ascending, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.uint32)


def phrase_counts(docs: DataFrame, id_col: str, text_col: str, lang_col: str, min_count: int, max_words: int) -> DataFrame:
    """``lang, phrase, size, f``: all phrases that occur ``min_count`` times; size 0 counts all words of a language."""
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    chunks = buckets = max(1, math.ceil(total / CHUNK_BYTES))
    texts = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(chunks)).alias("chunk"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"),
        F.col(text_col).alias("text"),
    ).groupBy("chunk")
    asked = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("times", pa.binary())])
    small = np.min_scalar_type(min_count)
    answered = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("frequent", pa.binary())])

    def ask(rows: pa.Table) -> pa.Table:
        keys, bucket, times, _ = Chunk(rows, max_words).keys(buckets)
        short, enough = (keys >> np.uint64(32)).astype(np.uint32), np.minimum(times, min_count).astype(small)
        chunk = rows.column("chunk")[0].as_py()
        return table(asked, [(b, chunk, packed(short[part]), enough[part].tobytes()) for b, part in by_bucket(bucket)])

    def answer(rows: pa.Table) -> pa.Table:
        keys = [unpacked(k) for k in rows.column("keys").to_pylist()]
        times = np.frombuffer(b"".join(rows.column("times").to_pylist()), small)
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        frequent = (np.bincount(place, times) >= min_count)[place]
        ends = np.cumsum([len(k) for k in keys])
        parts = [np.packbits(part).tobytes() for part in np.split(frequent, ends[:-1])]
        return table(answered, list(zip(rows.column("chunk").to_pylist(), rows.column("bucket").to_pylist(), parts)))

    def count(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(rows, max_words)
        _, bucket, _, place = chunk.keys(buckets)
        told = dict(zip(answers.column("bucket").to_pylist(), answers.column("frequent").to_pylist()))
        frequent = [np.unpackbits(np.frombuffer(told[b], np.uint8), count=part.stop - part.start) for b, part in by_bucket(bucket)]
        return chunk.phrases(np.concatenate([np.zeros(0, np.uint8), *frequent]).astype(bool)[place])

    answers = texts.applyInArrow(ask, "bucket long, chunk long, keys binary, times binary")
    answers = answers.groupBy("bucket").applyInArrow(answer, "chunk long, bucket long, frequent binary")
    counted = texts.cogroup(answers.groupBy("chunk")).applyInArrow(count, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f")).where((F.col("f") >= min_count) | (F.col("size") == 0))


def part_counts(counts: DataFrame, max_words: int) -> DataFrame:
    """Phrases of two words and more with ``first`` and ``last``: how often their first and last 1, 2, ... words occur."""
    shorter = counts.where("size = 1").select("lang", "phrase", "f", *[F.array().cast("array<long>").alias(c) for c in ("first", "last")])
    found = []
    for size in range(2, max_words + 1):
        streams = counts.where(F.col("size") == size).select("lang", "phrase", "size", "f", "without_last", "without_first")
        for part, lost in (("first", "without_last"), ("last", "without_first")):
            known = shorter.select("lang", F.col("phrase").alias(lost), F.concat(part, F.array("f")).alias(part))
            streams = streams.hint("merge").join(known, ["lang", lost])
        shorter = stored(streams.select("lang", "phrase", "size", "f", "first", "last"), "collocations")
        found.append(shorter)
    out = found[0]
    for longer in found[1:]:
        out = out.unionByName(longer)
    return out


def collocations(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language by their score.

    Words are in lower case (A to Z only) and end at spaces and tabs; no phrase crosses one of
    ``. , ; : ! ?`` or a line break. ``a`` counts the phrase, ``n`` all words of the language. Cut in two, a
    phrase scores ``2000000 * a / (l + r)``, where ``l`` and ``r`` count the parts: a million if they never occur apart. The
    cut with the lowest score counts, of equal ones the first. A phrase goes if a longer one that holds
    it occurs nearly as often. A null language is ``und``; null and empty texts have no words, and every
    repeated row counts. Other columns are left out.
    """
    if max_words < 2:
        raise ValueError("a phrase has two words at least")
    counts = stored(phrase_counts(docs, id_col, text_col, lang_col, min_count, max_words), "collocations")
    cut = lambda at: F.when(F.col("size") > 1, F.expr(f"substring_index(phrase, ' ', {at})"))
    streams = counts.withColumns({"without_last": cut("size - 1"), "without_first": cut("1 - size")})
    longer = None
    for lost in ("without_last", "without_first"):
        held = streams.where("size > 2").select("lang", F.col(lost).alias("phrase"), F.col("f").alias("longer"))
        longer = held if longer is None else longer.unionByName(held)
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))

    # Counts in decimals: the products may be too large for 64 bits.
    score = "2000000BD * CAST(f AS DECIMAL(20)) div (CAST(first[k - 1] AS DECIMAL(20)) + CAST(last[size - k - 1] AS DECIMAL(20)))"
    cuts = f"transform(sequence(1, size - 1), k -> struct({score} AS score, k AS k, first[k - 1] AS l, last[size - k - 1] AS r))"
    covered = f"100BD * CAST(longer AS DECIMAL(20)) >= {COVERED_PERCENT}BD * CAST(f AS DECIMAL(20))"
    scored = (
        part_counts(streams, max_words)
        .hint("merge")
        .join(longer, ["lang", "phrase"], "left")
        .where(f"NOT coalesce({covered}, false)")
        .select("lang", "phrase", F.col("f").alias("a"), F.array_min(F.expr(cuts)).alias("cut"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
