"""Reports on small made-up logs, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from paperfeed.operators import activity, enrichment, keywords, sessions
from paperfeed.plans import queries

VOTES = "seq long, arxiv_id string, user_id long, rating int, time string"
OPENS = "seq long, arxiv_id string, user_id long, time string"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_retention_fills_months_without_activity(spark):
    votes = spark.createDataFrame(
        [(0, "a", 1, 1, "2023-12-31 23:59:59"), (1, "a", 1, 1, "2023-12-31 23:59:59"), (2, "b", 2, -1, "2023-12-01 00:00:00"),
         (3, "b", 3, 1, "2024-02-10 00:00:00.5"), (4, "b", None, 1, "2025-01-01 00:00:00"), (5, "c", 4, 1, None)], VOTES)
    opens = spark.createDataFrame([(0, "a", 1, "2024-02-01 00:00:00"), (1, None, 2, "no time")], OPENS)
    assert sorted(rows(activity.monthly_retention(votes, opens))) == [
        ("2023-12", 0, 2, 2, 1.0), ("2023-12", 1, 2, 0, 0.0), ("2023-12", 2, 2, 1, 0.5), ("2024-02", 0, 1, 1, 1.0)]
    assert rows(activity.monthly_retention(votes.limit(0), opens.limit(0))) == []


def test_reads_before_votes_counts_the_same_instant_and_nothing_later(spark):
    votes = spark.createDataFrame(
        [(0, "a", 1, 1, "2024-01-01 10:00:00"), (1, "a", 1, 1, "2024-01-01 10:00:00"), (2, "a", 1, -1, "2024-01-01 12:00:00.25"),
         (3, "av1", 1, 1, "2024-01-02 00:00:00"), (4, None, 1, 1, "2024-01-02 00:00:00"), (5, "a", 2, 1, None)], VOTES)
    opens = spark.createDataFrame(
        [(0, "a", 1, "2024-01-01 10:00:00"), (1, "a", 1, "2024-01-01 10:00:00"), (2, "a", 1, "2024-01-01 12:00:00"),
         (3, "a", 1, "2024-01-01 13:00:00"), (4, "a", 2, "2023-01-01 00:00:00")], OPENS)
    got = {r.seq: (r.reads, r.last_read, r.seconds_since_read) for r in activity.reads_before_votes(votes, opens).collect()}
    ten, twelve = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 12)
    assert got == {0: (2, ten, 0.0), 1: (2, ten, 0.0), 2: (3, twelve, 0.25), 3: (0, None, None)}


def test_keywords_score_words_by_how_few_papers_use_them(spark):
    sentences = spark.createDataFrame(
        [("p", 1, "The Graph, the graph2graph!"), ("p", 1, "The Graph, the graph2graph!"), ("q", 1, "the été"), ("q", 2, None), ("r", 1, "12")],
        "arxiv_id string, sentence_no int, sentence string")
    got = rows(keywords.paper_keywords(sentences).orderBy("arxiv_id", "rank"))
    assert got == [("p", 1, "graph", 3, 1, 2.079442), ("q", 1, "été", 1, 1, 0.693147)]


def test_answers_complete_only_uncatalogued_papers(spark):
    papers = spark.createDataFrame([("a", "cs.LG"), ("b", None), ("c", None), ("d", None)], "arxiv_id string, category string")
    waiting = spark.createDataFrame([("c",), ("d",)], "arxiv_id string")
    answers = spark.createDataFrame(
        [(0, "c", None), (2, "c", "math.CO"), (1, "c", "math.AG"), (3, "b", "stat.ML"), (4, "z", "cs.AI")], "pos long, arxiv_id string, category string")
    assert sorted(rows(enrichment.merge_answers(papers, waiting, answers))) == [
        ("a", "cs.LG", "catalog"), ("b", None, "catalog"), ("c", "math.AG", "lookup"), ("d", None, "none")]
