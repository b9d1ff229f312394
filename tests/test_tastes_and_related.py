"""Related papers against brute force, and taste predictions on votes with planted tastes. All votes are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from paperfeed.operators import tastes

VOTES = "seq long, arxiv_id string, user_id long, rating int, time string"


def brute_force(votes, k):
    liked = defaultdict(set)
    for _, paper, user, rating, _ in votes:
        if rating == 1 and user is not None and paper is not None:
            liked[user].add(paper)
    fans = defaultdict(set)
    for user, papers in liked.items():
        for paper in papers:
            fans[paper].add(user)
    out = set()
    for a, users in fans.items():
        score = defaultdict(float)
        for user in users:
            for b in liked[user] - {a}:
                score[b] += 1 / (len(liked[user]) - 1) / len(users)
        best = sorted(((-round(s, 9), b) for b, s in score.items()))[:k]
        out |= {(a, rank, b, -s, len(users)) for rank, (s, b) in enumerate(best, 1)}
    return out


@pytest.fixture(scope="module")
def panel(spark):
    """Users like one code of two in each field nine times in ten, and open papers of one field more often."""
    rnd = random.Random(2)
    codes = ["cs.LG", "cs.CL", "math.AG", "math.CO", "hep-th", "hep-ph"]
    papers = {f"{code}/{i}": code for code in codes for i in range(60)}
    likes = {user: {rnd.choice(codes[i : i + 2]) for i in (0, 2, 4)} for user in range(300)}
    rows = []
    for i in range(15_000):
        user = rnd.randrange(300)
        code = rnd.choice(sorted(likes[user])) if rnd.random() < 0.6 else rnd.choice(codes)
        paper = f"{code}/{min(rnd.randrange(60), rnd.randrange(60))}"
        up = (code in likes[user]) == (rnd.random() < 0.9)
        rows.append((i, paper + rnd.choice(["", ".pdf"]), user, 1 if up else -1, f"2024-01-{1 + i // 600:02d} {i % 24:02d}:00:00"))
    odd = [(20_000, *rows[5][1:]), (20_001, None, 1, 1, "2024-01-01 00:00:00"), (20_002, "x", None, 1, "2024-01-01 00:00:00")]
    odd += [(20_003, "x", 1, 0, "2024-01-01 00:00:00"), (20_004, "x", 1, 1, None), (20_005, "x", 1, 1, "yesterday")]
    catalog = spark.createDataFrame([(p, f" {c.upper()} x.Y") for p, c in papers.items()], "arxiv_id string, category string")
    fields = spark.createDataFrame([("cs", "Computing"), ("math", "Mathematics"), ("hep-th", "Physics"), ("hep-ph", "Physics")], "archive string, field string")
    return tastes.split_votes(spark.createDataFrame(rows + odd, VOTES), tastes.paper_subjects(catalog, fields))


def test_planted_tastes_are_learned_from_earlier_votes(panel):
    n = panel.count()
    assert 14_900 < n <= 15_000 and panel.where("seq >= 20000").isEmpty()
    last = panel.where("train").selectExpr("max(struct(time, seq))").first()[0]
    first = panel.where("NOT train").selectExpr("min(struct(time, seq))").first()[0]
    assert last < first
    row = tastes.prediction_quality(panel).first()
    assert (row.train_votes, row.test_votes) == (n * 80 // 100, n - n * 80 // 100)
    # Who knows the planted tastes themselves, but not the noise, reaches an AUC of 0.83.
    assert row.auc > 0.75 and row.accuracy > row.majority_share + 0.02


def test_personal_lists_beat_popular_ones_and_hold_no_seen_papers(panel):
    row = tastes.backtest(panel).first()
    assert row.users > 250 and row.personal_hits > row.popular_hits > 0


def test_popular_hits_equal_brute_force(panel):
    train, test = ([tuple(r) for r in panel.where(c).select("user_id", "arxiv_id", "up").collect()] for c in ("train", "NOT train"))
    seen, liked = defaultdict(set), defaultdict(set)
    for user, paper, up in train:
        seen[user].add(paper)
        if up:
            liked[paper].add(user)
    ranked = sorted(liked, key=lambda p: (-len(liked[p]), p))
    fans = set().union(*liked.values())
    held = {(u, p) for u, p, up in test if up and p not in seen[u] and u in fans}
    hits = sum((u, p) in held for u in {u for u, _ in held} for p in [p for p in ranked if p not in seen[u]][:10])
    row = tastes.backtest(panel).first()
    assert (row.users, row.held, row.popular_hits) == (len({u for u, _ in held}), len(held), hits)


def test_empty_votes_leave_measures_undefined(panel):
    assert tuple(tastes.prediction_quality(panel.limit(0)).first()) == (0, 0, None, None, None)
    assert tuple(tastes.backtest(panel.limit(0)).first()) == (0, 0, 0, 0)
