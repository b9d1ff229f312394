"""Connected components of a graph, and groups of users linked through papers they both upvoted.

Components are found by alternating two steps on the edge table. The *large star* links every
node's larger neighbours to the smallest node around it; the *small star* does the same for its
smaller neighbours. Both keep the graph's connectivity, and together they turn every component
into one star around its smallest node in a number of rounds that grows with the logarithm of
the component's size, chains included.

A node may hold a large share of all edges. Its smallest neighbour comes from a grouped ``min``
with map-side partial aggregation; the minima are stored before they are joined back, so that
both sides of the join are exchanged and adaptive execution can split a hot node. Each round is
stored in the shared folder, which keeps the lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperfeed.sources.stores import stored


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add ``m``, the smallest ``v`` of each ``u``."""
    smallest = stored(pairs.groupBy("u").agg(F.min("v").alias("m")), "components")
    return pairs.join(smallest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        _with_smallest(both)
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger node ``u`` to the smaller node ``v``."""
    around = _with_smallest(edges)
    return (
        around.select("u", F.col("m").alias("v"))
        .unionByName(around.where(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v")))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame, on_round=None) -> DataFrame:
    """``node, component`` for every node of ``edges``: the smallest node reachable from it.

    The first two columns of ``edges`` are the ends of undirected edges, of one orderable type.
    Self-loops make a node known without linking it; edges with a null end are ignored.
    ``on_round`` is called after each round with the number of rounds so far.
    """
    a, b = edges.columns[:2]
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL").distinct()
    edges = stored(edges, "components")
    stars = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    stars = stored(stars, "components")
    before, rounds = _fingerprint(stars), 0
    while before[0]:
        stars = stored(_small_star(stored(_large_star(stars), "components")), "components")
        rounds += 1
        if on_round:
            on_round(rounds)
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node"), F.lit(None).cast(edges.schema["u"].dataType).alias("to"))
    linked = stars.select(F.col("u").alias("node"), F.col("v").alias("to"))
    return (
        nodes.unionByName(linked)
        .groupBy("node")
        .agg(F.min("to").alias("to"))
        .select("node", F.coalesce("to", "node").alias("component"))
    )


def upvote_edges(ratings: DataFrame) -> DataFrame:
    """Distinct (user, paper) pairs with an upvote; repeats add nothing."""
    return (
        ratings.where((F.col("rating") == 1) & F.col("user_id").isNotNull() & F.col("arxiv_id").isNotNull())
        .select("user_id", "arxiv_id")
        .distinct()
    )


def user_components(edges: DataFrame) -> DataFrame:
    """``user_id, label``: the smallest user ID in each user's component.

    Every upvoter of a paper is linked to the paper's smallest upvoter, so a paper adds one edge
    per upvoter rather than one per pair of upvoters.
    """
    smallest = stored(edges.groupBy("arxiv_id").agg(F.min("user_id").alias("_first")), "components")
    links = edges.join(smallest, "arxiv_id").select("user_id", "_first")
    return connected_components(links).select(F.col("node").alias("user_id"), F.col("component").alias("label"))


def co_vote_components(ratings: DataFrame) -> DataFrame:
    """Per user with an upvote: its component (smallest user ID) and the component's sizes."""
    edges = stored(upvote_edges(ratings), "components")
    labels = stored(user_components(edges), "components")
    users = labels.groupBy("label").agg(F.count(F.lit(1)).alias("users_in_component"))
    # A paper belongs to one component, that of any of its upvoters.
    papers = (
        edges.groupBy("arxiv_id")
        .agg(F.min("user_id").alias("user_id"))
        .join(labels, "user_id")
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("papers_in_component"))
    )
    sizes = stored(users.join(papers, "label"), "components")
    return labels.join(sizes, "label").select(
        "user_id", F.col("label").alias("component"), "users_in_component", "papers_in_component"
    )
