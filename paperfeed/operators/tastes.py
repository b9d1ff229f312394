"""Tastes of voters by subject: predict their votes and recommend papers, and measure both on later votes.

A voter's taste is how they voted on a paper's subject code so far, backed by how they voted on its main
field, backed by all their votes, backed by everybody's. Each level counts as much as a few votes of the
level below, so a code that someone voted on once says little and one they voted on often decides.

Everything is learned from the first 80 % of the votes and measured on the rest. Counts per user and subject
hold at most one row per user and code; no step pairs users with papers they have nothing to do with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperfeed.functions.fields import primary_code
from paperfeed.functions.ids import clean_paper_id
from paperfeed.functions.times import lenient_time
from paperfeed.operators.categories import with_field
from paperfeed.operators.enrichment import catalog_entries
from paperfeed.operators.partitioning import group_ranks, spread
from paperfeed.sources.stores import stored

TRAIN_PERCENT = 80
#: Votes that the next wider level counts for, when votes are predicted and when papers are recommended.
BACKING_VOTES = 10
BACKING_LIKES = 20
LIST_PAPERS = 10
LEVELS = ([], ["user_id"], ["user_id", "field"], ["user_id", "code"])


def paper_subjects(catalog: DataFrame, archive_fields: DataFrame) -> DataFrame:
    """``arxiv_id, field, code``: main field and primary subject code, in lower case, of every catalog paper."""
    code = F.coalesce(F.lower(primary_code(F.trim("categories"))), F.lit(""))
    return with_field(catalog_entries(catalog).withColumn("code", code), F.col("code"), archive_fields).select("arxiv_id", "field", "code")


def split_votes(ratings: DataFrame, subjects: DataFrame) -> DataFrame:
    """Usable votes with their paper's subject; ``train`` marks the first 80 % in order of time and ``seq``.

    ``ratings`` has IDs as they were logged and times as text. Rows alike in all but ``seq`` count once. Rows without a
    user, an ID, a rating of 1 or -1 or a valid time drop. Papers that the catalog lacks share an empty subject.
    """
    votes = (
        spread(ratings)
        .groupBy("arxiv_id", "user_id", "rating", "time")
        .agg(F.min("seq").alias("seq"))
        .select("seq", clean_paper_id(F.col("arxiv_id")).alias("arxiv_id"), "user_id", "rating", lenient_time(F.col("time")).alias("time"))
        .where("arxiv_id IS NOT NULL AND user_id IS NOT NULL AND rating IN (1, -1) AND time IS NOT NULL")
    )
    placed = stored(group_ranks(votes, [], [F.col("time"), F.col("seq")], "place"), "tastes")
    train = F.col("place") <= F.lit(placed.count() * TRAIN_PERCENT // 100)
    known = placed.withColumn("train", train).join(subjects, "arxiv_id", "left").fillna("", ["field", "code"])
    return stored(known.withColumn("up", (F.col("rating") == 1).cast("int")), "tastes")


def backed_share(share: Column, part: Column, all_: Column, backing: float) -> Column:
    """``part / all_`` as if ``backing`` more cases had come with the given ``share``."""
    part, all_ = (F.coalesce(c, F.lit(0)) for c in (part, all_))
    return (part + F.lit(backing) * share) / (all_ + F.lit(backing))


def predict_votes(votes: DataFrame, levels: Sequence[list[str]] = LEVELS) -> DataFrame:
    """The test votes of ``split_votes`` with ``score``, the expected chance of an upvote.

    ``levels`` names the columns that each level of taste is counted by, the widest first.
    """
    train, scored = votes.where("train"), votes.where("NOT train").withColumn("score", F.lit(0.5))
    for level, keys in enumerate(levels):
        counts = train.groupBy(*keys).agg(F.sum("up").alias("_up"), F.count(F.lit(1)).alias("_n"))
        if keys:
            scored = scored.join(counts, keys, "left")
        else:
            scored = scored.withColumns({c: counts.select(c).scalar() for c in ("_up", "_n")})
        backing = BACKING_VOTES if level else 1
        scored = scored.withColumn("score", backed_share(F.col("score"), F.col("_up"), F.col("_n"), backing)).drop("_up", "_n")
    return scored


def prediction_quality(votes: DataFrame) -> DataFrame:
    """``train_votes, test_votes, majority_share, accuracy, auc`` of ``predict_votes`` in one row.

    ``auc`` is the chance that an upvoted test vote scores above a downvoted one, ties counting half. What
    the test votes leave undefined is null.
    """
    scored = stored(predict_votes(votes), "tastes")
    right = (F.col("score") >= 0.5) == (F.col("up") == 1)
    share = F.avg("up")
    row = scored.agg(
        F.count(F.lit(1)).alias("test_votes"), F.greatest(share, 1 - share).alias("majority_share"), F.avg(right.cast("int")).alias("accuracy")
    )
    auc = None
    if scored.select("up").distinct().count() == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
        auc = evaluator.evaluate(scored.select("score", F.col("up").cast("double").alias("label")))
    trained = F.lit(votes.where("train").count()).cast("long")
    return row.select(trained.alias("train_votes"), "test_votes", "majority_share", "accuracy", F.lit(auc).cast("double").alias("auc"))


def best_unseen(wishes: DataFrame, charts: DataFrame, seen: DataFrame, k: int = LIST_PAPERS) -> DataFrame:
    """``user_id, arxiv_id``: each user's ``k`` best papers that they haven't seen.

    ``charts`` ranks papers: ``chart, place, arxiv_id, share``, places from 1 and shares falling. ``wishes`` says how much each
    ``user_id`` wants each ``chart``, as ``weight``; a paper scores weight times share, ties go to the smaller ID. Of a chart, a
    user's best ``k`` unseen papers stand within its first ``k`` places and as many more as they have seen.
    """
    passed = seen.join(charts.select("arxiv_id", "chart"), "arxiv_id").groupBy("user_id", "chart").agg(F.count(F.lit(1)).alias("passed"))
    last = (F.coalesce("passed", F.lit(0)) + k).cast("long")
    places = wishes.join(passed, ["user_id", "chart"], "left").withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), last)))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "arxiv_id")
    return (
        places.join(charts, ["chart", "place"])
        .join(seen, ["user_id", "arxiv_id"], "left_anti")
        .withColumn("score", F.col("weight") * F.col("share"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("user_id", "arxiv_id")
    )


def personal_wishes(likes: DataFrame) -> DataFrame:
    """``user_id, chart, weight``: how likely each user's next upvote falls on each code of the fields they like."""
    count = lambda *keys: likes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_".join(("n", *keys))))
    total = F.lit(likes.count())
    codes = count("field", "code").join(count("field"), "field")
    liked = count("user_id", "field").join(codes, "field").join(count("user_id"), "user_id").join(count("user_id", "field", "code"), ["user_id", "field", "code"], "left")
    field = backed_share(F.col("n_field") / total, F.col("n_user_id_field"), F.col("n_user_id"), BACKING_LIKES)
    code = backed_share(field * F.col("n_field_code") / F.col("n_field"), F.col("n_user_id_field_code"), F.col("n_user_id"), BACKING_LIKES)
    return liked.select("user_id", F.concat_ws("/", "field", "code").alias("chart"), code.alias("weight"))


def backtest(votes: DataFrame) -> DataFrame:
    """``users, held, popular_hits, personal_hits``: recommendations from training votes against later upvotes.

    A user's held papers are those they upvoted in the test votes and never voted on before. Users with at least one, and a
    training upvote, get two lists: the papers with the most upvoters, and those that fit the subjects they like.
    """
    train = votes.where("train")
    seen = stored(train.select("user_id", "arxiv_id").distinct(), "tastes")
    likes = stored(train.where("up = 1").select("user_id", "arxiv_id", "field", "code").distinct(), "tastes")
    held = votes.where("NOT train AND up = 1").select("user_id", "arxiv_id").distinct()
    held = held.join(seen, ["user_id", "arxiv_id"], "left_anti").join(likes.select("user_id").distinct(), "user_id", "left_semi")
    held = stored(held, "tastes")
    users = held.select("user_id").distinct()

    fans = likes.groupBy("field", "code", "arxiv_id").agg(F.count(F.lit(1)).alias("fans"))
    charts = {
        "popular_hits": (F.lit("all"), users.withColumns({"chart": F.lit("all"), "weight": F.lit(1.0)})),
        "personal_hits": (F.concat_ws("/", "field", "code"), personal_wishes(likes).join(users, "user_id", "left_semi")),
    }
    hits = []
    for name, (chart, wishes) in charts.items():
        ranked = group_ranks(fans.withColumn("chart", chart), ["chart"], [F.desc("fans"), F.col("arxiv_id")], "place")
        sizes = ranked.groupBy("chart").agg(F.sum("fans").alias("all_fans"))
        shares = stored(ranked.join(sizes, "chart").select("chart", "place", "arxiv_id", (F.col("fans") / F.col("all_fans")).alias("share")), "tastes")
        hits.append(best_unseen(wishes, shares, seen).join(held, ["user_id", "arxiv_id"]).agg(F.count(F.lit(1)).alias(name)))
    evaluated = held.agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("held"))
    return evaluated.select("users", "held", *[h.scalar().alias(name) for name, h in zip(charts, hits)])
