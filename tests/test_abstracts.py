"""Models of abstracts on planted topics, and misspelt paper IDs. All rows are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paperfeed.operators import abstracts, enrichment

LETTERS = "abcdefghijklmnopqrstuvwxyz"
VOCABULARY = {t: [f"{name}{a}{b}" for a in "xyz" for b in LETTERS[:10]] for t, name in enumerate(("alpha", "beta", "gamma"))}


def sentences_of(rnd, topic):
    return [" ".join(rnd.choices(VOCABULARY[topic], k=12) + ["the", "of"]) + "." for _ in range(3)]


@pytest.fixture(scope="module")
def papers(spark):
    rnd = random.Random(1)
    rows = [(f"p{i:03d}", n, s) for i in range(150) for n, s in enumerate(sentences_of(rnd, i % 3))]
    rows += [rows[0], ("q1", 0, None), ("q2", 0, " 12 "), ("q3", 0, "Unseen")]
    return abstracts.abstract_words(spark.createDataFrame(rows, "arxiv_id string, sentence_no int, sentence string"))


@pytest.fixture(scope="module")
def topics(spark, papers, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("topics"))
    abstracts.learn_topics(papers, path, topics=3)
    words = spark.read.parquet(f"{path}/words").where("rank <= 10").collect()
    return words, abstracts.main_topics(papers, path)


def test_planted_topics_are_found_in_held_out_papers(papers, topics):
    words, found = topics
    rows = {r.arxiv_id: r for r in found.collect()}
    assert len(rows) == 151 and sum(r.held_out for r in rows.values()) == 30 and rows["p004"].held_out
    assert rows["q3"].share == pytest.approx(1 / 3) and all(1 / 3 <= r.share <= 1 for r in rows.values())
    names = {t: {r.topic for i, r in rows.items() if i[0] == "p" and int(i[1:]) % 3 == t} for t in range(3)}
    assert sorted(t for ts in names.values() for t in ts) == [1, 2, 3]
    for t, (topic,) in names.items():
        assert {r.word for r in words if r.topic == topic} <= set(VOCABULARY[t])


def test_topics_do_not_depend_on_how_papers_are_dealt(spark, papers, tmp_path, monkeypatch):
    # The same papers forty times over give the same topics, whatever tasks they are in.
    monkeypatch.setattr(abstracts, "TURNS", 10)
    copies = papers.crossJoin(spark.range(40)).withColumn("arxiv_id", F.concat_ws("/", "arxiv_id", "id")).drop("id").repartition(7)
    abstracts.learn_topics(copies, str(tmp_path), topics=3)
    tops = {r.arxiv_id: r.topic for r in abstracts.main_topics(papers, str(tmp_path)).collect()}
    groups = {(int(i[1:]) % 3, topic) for i, topic in tops.items() if i[0] == "p"}
    assert len(groups) == len({topic for _, topic in groups}) == 3


def test_words_are_counted_inside_their_paper(spark, capsys):
    rows = spark.createDataFrame([("p", ["b", "a", "b"]), ("q", ["b"]), ("r", [])], "arxiv_id string, words array<string>")
    uses = abstracts.word_uses(rows)
    assert sorted(map(tuple, uses.collect())) == [("p", 3, "a", 1), ("p", 3, "b", 2), ("q", 1, "b", 1)]
    uses.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_fields_equal_brute_force_without_a_papers_own_entry(spark, papers):
    # p000 has a wrong entry, p001 none.
    fields = {f"p{i:03d}": f"field {i % 3}" for i in range(2, 150)} | {"p000": "field 2"}
    known = spark.createDataFrame(list(fields.items()), "arxiv_id string, field string")
    got = {r.arxiv_id: (r.known_field, r.predicted_field) for r in abstracts.predict_fields(papers, known).collect()}
    texts = {r.arxiv_id: r.words for r in papers.collect()}
    size = len({w for ws in texts.values() for w in ws})
    for i, words in texts.items():
        def likelihood(field):
            others = [texts[p] for p, f in fields.items() if f == field and p != i]
            uses = Counter(w for ws in others for w in ws)
            prior = abstracts.PRIOR_USES
            return math.log(len(others) + prior) + sum(math.log((uses[w] + prior) / (uses.total() + prior * size)) for w in words)
        assert got[i] == (fields.get(i), max(sorted(set(fields.values())), key=likelihood)) or i == "q3"
    assert got["p000"] == ("field 2", "field 0") and got["p001"] == (None, "field 1")
    assert {r.predicted_field for r in abstracts.predict_fields(papers, known.limit(0)).collect()} == {None}


def test_new_papers_are_scored_by_other_papers_of_their_topic(spark, topics):
    # User u likes only topic u; user 9 votes on held-out papers alone.
    held_out = [i for i in range(150) if i % 5 == 4]
    votes = [(f"p{i:03d}.pdf", u, 1 if i % 3 == u else -1, None) for u in range(3) for i in range(0, 150)]
    votes += [("p004", 9, 1, None), ("p004", 9, 1, None), ("p004", None, 1, None), ("p004", 1, 0, None), (None, 1, 1, None)]
    rows = [(seq, *v) for seq, v in enumerate(votes)]
    table = spark.createDataFrame(rows, "seq long, arxiv_id string, user_id long, rating int, time string")
    got = abstracts.new_paper_scores(table, topics[1]).collect()
    assert len(got) == 3 * len(held_out) + 1 and {r.seq for r in got if r.user_id == 9} == {450}
    liked = [r.score for r in got if r.user_id == int(r.arxiv_id[1:]) % 3]
    assert min(liked) > max(r.score for r in got if r.user_id not in (9, int(r.arxiv_id[1:]) % 3))
    flipped = table.withColumn("rating", F.when(F.substring("arxiv_id", 2, 3).cast("int") % 5 == 4, -F.col("rating")).otherwise(F.col("rating")))
    assert {(r.seq, r.score) for r in abstracts.new_paper_scores(flipped, topics[1]).collect()} == {(r.seq, r.score) for r in got}


def test_misspelt_ids_find_their_paper(spark):
    expected = {
        "2310.04501v3.pdf": "2310.04501",
        " \t2310.04501.PDF\n": "2310.04501",
        "2310.04501.pdfV12 .Pdf v1": "2310.04501",
        "2310.0450": None,
        "2310.04501v": None,
        "02310.04501": None,
        "v2": None,
        "": None,
    }
    missing = spark.createDataFrame([(i, 1) for i in expected], "arxiv_id string, votes int")
    catalog = spark.createDataFrame([("2310.04501", "a"), ("2310.04501", "b"), ("2310.0450.1", None)], "arxiv_id string, category string")
    got = enrichment.misspelt_ids(missing, catalog).collect()
    assert len(got) == len(expected) and {r.arxiv_id: r.catalog_id for r in got} == expected
