"""What abstracts tell about papers: topics, main fields, and how users will vote on new papers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperfeed.functions.ids import clean_paper_id
from paperfeed.operators.joins import broadcast_if_small
from paperfeed.operators.partitioning import group_ranks
from paperfeed.operators.tastes import predict_votes
from paperfeed.sources.stores import stored

TOPICS = 10
HELD_OUT_EVERY = 5
#: Words of fewer papers, or of a larger share of them, tell no topics apart.
MIN_PAPERS, MAX_SHARE = 3, 0.3
MAX_WORDS = 1 << 16
#: Uses that every word is given in every field and topic beforehand, and words that every topic is given in a paper.
PRIOR_USES, PRIOR_WORDS = 0.1, 5.0
#: Turns in which topics are learned, and passes over each paper in a turn.
TURNS, PASSES = 40, 5
#: Papers whose words are worked on at once, few enough for a processor's cache.
CACHED_PAPERS = 1000


def abstract_words(sentences: DataFrame) -> DataFrame:
    """``arxiv_id, words, held_out``: all words of each abstract in lower case, and whether no topic may be learned from it.

    Words are runs of letters; papers without any are left out, and repeated sentence rows count once.
    Every fifth paper in order of ID is held out.
    """
    words = F.transform(F.regexp_extract_all("sentence", F.lit(r"\p{L}+"), 0), F.lower)
    papers = (
        sentences.where("arxiv_id IS NOT NULL").distinct().select("arxiv_id", words.alias("words"))
        .groupBy("arxiv_id").agg(F.flatten(F.collect_list("words")).alias("words")).where(F.size("words") > 0)
    )
    placed = group_ranks(stored(papers, "abstracts"), [], [F.col("arxiv_id")], "place")
    return stored(placed.select("arxiv_id", "words", (F.col("place") % HELD_OUT_EVERY == 0).alias("held_out")), "abstracts")


# Topics --------------------------------------------------------------------------------------

def _word_counts(papers: DataFrame, counter: CountVectorizerModel, *keep: str) -> DataFrame:
    """The columns in ``keep``, and ``indices, values``: which words of the counter a paper has, and how often each."""
    return counter.transform(papers).select(*keep, F.unwrap_udt("features").alias("counts")).select(*keep, "counts.indices", "counts.values")


def _mixtures(batch: pa.RecordBatch, chances: np.ndarray, passes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every paper's parts of the topics, the numbers of all papers' words, and how much of each word's uses the topics explain.

    ``chances`` holds each word's chance in every topic. Each pass shares out the words by the topics' parts so far.
    """
    sizes, words = np.asarray(batch["indices"].value_lengths(), np.int64), np.asarray(batch["indices"].flatten())
    filled = sizes > 0
    parts, mixed = np.full((len(sizes), chances.shape[1]), 1 / chances.shape[1]), sizes[filled]
    if not len(mixed):
        return parts, words, np.zeros((0, chances.shape[1]))
    uses, likely = np.asarray(batch["values"].flatten(), np.float32), chances.astype(np.float32)[words]
    found, starts = parts[filled].astype(np.float32), np.cumsum(mixed) - mixed
    for _ in range(passes):
        explained = np.repeat(found, mixed, axis=0) * likely
        explained *= (uses / (explained @ np.ones(explained.shape[1], np.float32)))[:, None]
        found = np.add.reduceat(explained, starts) + np.float32(PRIOR_WORDS)
        found /= found.sum(axis=1, keepdims=True)
    parts[filled] = found
    return parts, words, explained


def learn_topics(papers: DataFrame, path: str, topics: int = TOPICS, leading_words: int = 20) -> None:
    """Learn topics from the papers that aren't held out, of which there must be one.

    Stores the words that count at ``path/counter``, their chances in every topic as ``word, chances`` at
    ``path/topics`` and each topic's leading words as ``topic, rank, word, weight`` at ``path/words``. Where no
    word is neither too rare nor too common, all words count.

    Topics are learned by expectation maximisation. Every turn reads all papers, and each task sums up what its
    papers say about the words, so only one row per word and task is shuffled.
    """
    spark, learned = papers.sparkSession, papers.where("NOT held_out")
    telling = F.count(F.lit(1)).between(MIN_PAPERS, int(MAX_SHARE * learned.count()))
    spread_of = learned.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(telling.alias("telling"))
    bounds = {} if spread_of.where("telling").isEmpty() else {"minDF": MIN_PAPERS, "maxDF": MAX_SHARE}
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=MAX_WORDS, **bounds).fit(learned)
    counter.write().save(f"{path}/counter")
    counts, vocabulary = stored(_word_counts(learned, counter), "abstracts"), counter.vocabulary
    chances = np.random.default_rng(1).uniform(0.5, 1.5, (len(vocabulary), topics))
    chances /= chances.sum(axis=0)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(chances.shape)
        for batch in batches:
            for start in range(0, batch.num_rows, CACHED_PAPERS):
                _, words, explained = _mixtures(batch.slice(start, CACHED_PAPERS), chances, PASSES)
                for topic in range(topics):
                    total[:, topic] += np.bincount(words, explained[:, topic], len(total))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["word", *names])

    names = [f"in_{topic}" for topic in range(topics)]
    for _ in range(TURNS):
        sums = counts.mapInArrow(explain, ", ".join(["word long", *(f"{n} double" for n in names)]))
        # One row per word, of which there are at most MAX_WORDS.
        sums = sums.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
        chances = np.full(chances.shape, PRIOR_USES)
        chances[sums["word"].to_numpy()] += np.stack([sums[n].to_numpy() for n in names], axis=1)
        chances /= chances.sum(axis=0)

    spark.createDataFrame(list(zip(vocabulary, chances.tolist())), "word string, chances array<double>").write.parquet(f"{path}/topics")
    leading = [
        (topic + 1, rank, vocabulary[word], float(chances[word, topic]))
        for topic in range(topics)
        for rank, word in enumerate(np.argsort(-chances[:, topic], kind="stable")[:leading_words].tolist(), 1)
    ]
    spark.createDataFrame(leading, "topic int, rank int, word string, weight double").write.parquet(f"{path}/words")


def main_topics(papers: DataFrame, path: str) -> DataFrame:
    """``arxiv_id, held_out, topic, share``: the strongest topic of every paper, from 1, and its part of the abstract.

    To a paper that has none of the words that count, all topics are equally strong.
    """
    counter = CountVectorizerModel.load(f"{path}/counter")
    learned = {row.word: row.chances for row in papers.sparkSession.read.parquet(f"{path}/topics").collect()}
    chances = np.array([learned[word] for word in counter.vocabulary])

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, _, _ = _mixtures(batch, chances, 4 * PASSES)
            best = [pa.array(parts.argmax(axis=1) + 1, pa.int32()), pa.array(np.clip(parts.max(axis=1), 1 / parts.shape[1], 1))]
            yield pa.RecordBatch.from_arrays([batch["arxiv_id"], batch["held_out"], *best], ["arxiv_id", "held_out", "topic", "share"])

    return _word_counts(papers, counter, "arxiv_id", "held_out").mapInArrow(strongest, "arxiv_id string, held_out boolean, topic int, share double")


# Fields --------------------------------------------------------------------------------------

def word_uses(papers: DataFrame) -> DataFrame:
    """``length, word, uses`` in place of ``words``: one row for each different word of a paper.

    Words are counted inside their row, so a task holds those of one paper at a time.
    """
    keep = [c for c in papers.columns if c != "words"]
    new = lambda at: (at == 0) | (F.get("words", at) != F.get("words", at - 1))
    uses = lambda at, n: F.coalesce(F.get("firsts", n + 1), F.size("words")) - at
    return (
        papers.where(F.size("words") > 0).withColumn("words", F.sort_array("words"))
        .withColumn("firsts", F.filter(F.sequence(F.lit(0), F.size("words") - 1), new))
        .select(
            *keep, F.size("words").alias("length"),
            F.inline(F.transform("firsts", lambda at, n: F.struct(F.get("words", at).alias("word"), uses(at, n).cast("long").alias("uses")))),
        )
    )


def predict_fields(papers: DataFrame, known: DataFrame) -> DataFrame:
    """``arxiv_id, known_field, predicted_field`` of every paper; ``known`` has ``arxiv_id, field``, one row per ID.

    The field is the one whose papers make the abstract's words likeliest. A paper's own words are taken
    out of its known field's counts first, so its own entry never speaks for itself. Without any
    known field there is no prediction.
    """
    labelled = papers.select("arxiv_id", "words").join(known.select("arxiv_id", "field"), "arxiv_id", "left")
    uses = stored(word_uses(labelled), "fields")
    # There are as many fields as the archives have, about ten.
    sizes = labelled.where("field IS NOT NULL").groupBy("field").agg(F.count(F.lit(1)), F.sum(F.size("words"))).orderBy("field").collect()
    if not sizes:
        return labelled.select("arxiv_id", F.col("field").alias("known_field"), F.lit(None).cast("string").alias("predicted_field"))
    own = lambda name, amount: F.when(F.col("field") == name, amount).otherwise(0)
    counts = uses.groupBy("word").agg(*[F.sum(own(name, F.col("uses"))).alias(f"in_{i}") for i, (name, _, _) in enumerate(sizes)])
    smoothing = PRIOR_USES * counts.count()
    likely = [
        F.sum(F.col("uses") * F.ln(F.col(f"in_{i}") - own(name, F.col("uses")) + PRIOR_USES)).alias(f"in_{i}")
        for i, (name, _, _) in enumerate(sizes)
    ]
    scored = uses.join(broadcast_if_small(counts), "word").groupBy("arxiv_id", "field", "length").agg(*likely)
    score = [
        F.struct(
            (
                F.col(f"in_{i}")
                - F.col("length") * F.ln(words - own(name, F.col("length")) + F.lit(smoothing))
                + F.ln(n - own(name, F.lit(1)) + F.lit(PRIOR_USES))
            ).alias("score"),
            F.lit(name).alias("name"),
        )
        for i, (name, n, words) in enumerate(sizes)
    ]
    return scored.select("arxiv_id", F.col("field").alias("known_field"), F.array_max(F.array(*score))["name"].alias("predicted_field"))


# New papers ----------------------------------------------------------------------------------

def new_paper_scores(votes: DataFrame, topics: DataFrame) -> DataFrame:
    """``seq, arxiv_id, user_id, score`` of every vote on a held-out paper: the expected chance of an upvote.

    ``votes`` has IDs as they were logged, ``topics`` is what ``main_topics`` returns. The score follows from how
    the user votes on other papers of the same topic, backed by all their votes and everybody's.
    Votes on held-out papers are never learned from. Votes alike in all but ``seq`` count once.
    """
    usable = (
        votes.groupBy("arxiv_id", "user_id", "rating", "time").agg(F.min("seq").alias("seq"))
        .where("arxiv_id IS NOT NULL AND user_id IS NOT NULL AND rating IN (1, -1)")
        .withColumn("arxiv_id", clean_paper_id(F.col("arxiv_id")))
    )
    placed = usable.join(topics, "arxiv_id", "left").select(
        "seq", "arxiv_id", "user_id",
        (F.col("rating") == 1).cast("int").alias("up"),
        F.coalesce("topic", F.lit(0)).alias("topic"),
        (~F.coalesce("held_out", F.lit(False))).alias("train"),
    )
    scored = predict_votes(stored(placed, "new-papers"), levels=([], ["user_id"], ["user_id", "topic"]))
    return scored.select("seq", "arxiv_id", "user_id", F.coalesce("score", F.lit(0.5)).alias("score"))
