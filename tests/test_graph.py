"""Co-vote components against a brute-force union-find."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paperfeed.operators.graph import co_vote_components, connected_components, upvote_edges
from paperfeed.plans.inputs import Tables


def brute_force(edges: list[tuple[int, str]]) -> dict[int, tuple[int, int, int]]:
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, paper in edges:
        a, b = find(("u", user)), find(("p", paper))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        users = [n[1] for n in nodes if n[0] == "u"]
        papers = [n for n in nodes if n[0] == "p"]
        for u in users:
            out[u] = (min(users), len(users), len(papers))
    return out


def check(df, ratings):
    edges = [(r.user_id, r.arxiv_id) for r in upvote_edges(ratings).collect()]
    expected = brute_force(edges)
    got = {r.user_id: (r.component, r.users_in_component, r.papers_in_component) for r in df.collect()}
    assert got == expected


def test_small_graph_with_chain_and_odd_rows(spark):
    rows = [
        (1, "a", 1), (2, "a", 1),          # 1 and 2 share paper a
        (2, "b", 1), (3, "b", 1),          # 3 joins through b
        (3, "b", 1),                        # repeated vote adds nothing
        (4, "c", -1), (5, "c", 1),         # a downvote is no edge: 4 has no upvote at all
        (6, None, 1), (None, "d", 1),      # null paper and null user are no nodes
        (7, "e", 1), (8, "f", 1), (9, "f", 1), (9, "g", 1), (10, "g", 1), (11, "g", 1),
        (12, "h", 1), (13, "h", 1), (13, "i", 1), (14, "i", 1), (14, "j", 1), (15, "j", 1),
    ]
    ratings = spark.createDataFrame(rows, "user_id long, arxiv_id string, rating int")
    result = co_vote_components(ratings)
    check(result, ratings)
    got = {r.user_id: r.component for r in result.collect()}
    assert got[3] == 1 and got[15] == 12 and 4 not in got and 6 not in got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_union_find_on_tables(spark, data_root, folder):
    ratings = Tables(spark, f"{data_root}/{folder}").ratings()
    check(co_vote_components(ratings), ratings)
    assert co_vote_components(ratings).where(F.col("component") > F.col("user_id")).isEmpty()


def test_long_chain_with_small_ids_at_both_ends(spark):
    """1,000 users in a row, low IDs at the ends and high IDs in the middle, are one component."""
    n = 1000
    ids = [2 * i if i < n // 2 else 2 * (n - i) - 1 for i in range(n)]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    rounds = []
    got = connected_components(edges, on_round=rounds.append).collect()
    assert len(got) == n and {r.component for r in got} == {min(ids)}
    assert len(rounds) < 30


def test_components_of_odd_edges(spark):
    edges = spark.createDataFrame([(5, 5), (None, 1), (7, 8), (8, 7), (8, 9), (8, 9)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(5, 5), (7, 7), (8, 7), (9, 7)}
    assert connected_components(edges.limit(0)).count() == 0
