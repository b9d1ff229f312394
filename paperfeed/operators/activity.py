"""Activity reports over the logs: per-paper counts, daily and monthly activity, repeats.

Every report aggregates before it joins or shuffles wide rows: counts are summed map-side
(partial aggregation), so a hot paper or a hot user costs one partial row per task, not one
row per vote, in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperfeed.functions.times import MICROS_PER_SECOND, lenient_time, micros_between, month_text
from paperfeed.operators.cleaning import lenient_times


def paper_vote_counts(ratings: DataFrame, implicit: DataFrame) -> DataFrame:
    """Upvotes, downvotes, distinct voters and implicit interactions per cleaned paper ID."""
    votes = (
        ratings.where(F.col("arxiv_id").isNotNull())
        .groupBy("arxiv_id")
        .agg(
            F.count_if(F.col("rating") == 1).alias("upvotes"),
            F.count_if(F.col("rating") == -1).alias("downvotes"),
            F.count_distinct("user_id").alias("voters"),
        )
    )
    reads = implicit.where(F.col("arxiv_id").isNotNull()).groupBy("arxiv_id").agg(F.count(F.lit(1)).alias("interactions"))
    zero = F.lit(0).cast("long")
    return votes.join(reads, "arxiv_id", "full").select(
        "arxiv_id",
        F.coalesce("upvotes", zero).alias("upvotes"),
        F.coalesce("downvotes", zero).alias("downvotes"),
        F.coalesce("voters", zero).alias("voters"),
        F.coalesce("interactions", zero).alias("interactions"),
    )


def top_voted_papers(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` papers with the highest net votes; ties by more upvotes, then ID.

    The limit is the feature here. Spark runs it as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition.
    """
    counts = (
        ratings.where(F.col("arxiv_id").isNotNull())
        .groupBy("arxiv_id")
        .agg(F.count_if(F.col("rating") == 1).alias("upvotes"), F.count_if(F.col("rating") == -1).alias("downvotes"))
        .withColumn("net", F.col("upvotes") - F.col("downvotes"))
    )
    top = counts.orderBy(F.desc("net"), F.desc("upvotes"), F.asc("arxiv_id")).limit(k)
    # At most k rows remain, so the ranking window over them runs in a single small task.
    w = Window.orderBy(F.desc("net"), F.desc("upvotes"), F.asc("arxiv_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "arxiv_id", "net", "upvotes", "downvotes")


def changed_votes(filled: DataFrame) -> DataFrame:
    """User and paper pairs voted both up and down, with the rating of the last vote."""
    return (
        filled.where(F.col("user_id").isNotNull() & F.col("arxiv_id").isNotNull())
        .groupBy("user_id", "arxiv_id")
        .agg(
            F.count_if(F.col("rating") == 1).alias("upvotes"),
            F.count_if(F.col("rating") == -1).alias("downvotes"),
            F.max_by("rating", F.struct("time", "seq")).alias("last_rating"),
        )
        .where((F.col("upvotes") > 0) & (F.col("downvotes") > 0))
    )


def repeated_votes(raw_ratings: DataFrame) -> DataFrame:
    """Vote contents submitted more than once, with the number of copies and the seq range."""
    return (
        raw_ratings.groupBy("arxiv_id", "user_id", "rating", "time")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where(F.col("copies") > 1)
    )


def daily_vote_counts(ratings: DataFrame) -> DataFrame:
    """Votes, upvotes, downvotes and distinct voters per calendar day of vote time."""
    t = lenient_time(F.col("time"))
    return (
        ratings.select(F.to_date(t).alias("day"), "rating", "user_id")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.count_if(F.col("rating") == 1).alias("upvotes"),
            F.count_if(F.col("rating") == -1).alias("downvotes"),
            F.count_distinct("user_id").alias("voters"),
        )
    )


def monthly_active_users(ratings: DataFrame, implicit: DataFrame) -> DataFrame:
    """Distinct voters, readers and active users, and row counts, per calendar month."""
    def monthly(df: DataFrame, src: int) -> DataFrame:
        t = lenient_time(F.col("time"))
        return (
            df.select(month_text(t).alias("month"), "user_id")
            .where(F.col("month").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("month", "user_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("src", F.lit(src))
        )

    # One row per (month, user, log) after map-side counting; the second grouping then sees
    # each active user at most twice per month.
    per_user = monthly(ratings, 0).unionByName(monthly(implicit, 1))
    return per_user.groupBy("month").agg(
        F.count_if(F.col("src") == 0).alias("voters"),
        F.count_if(F.col("src") == 1).alias("readers"),
        F.count_distinct("user_id").alias("active"),
        F.coalesce(F.sum(F.when(F.col("src") == 0, F.col("n"))), F.lit(0)).cast("long").alias("votes"),
        F.coalesce(F.sum(F.when(F.col("src") == 1, F.col("n"))), F.lit(0)).cast("long").alias("interactions"),
    )


def approx_distinct_papers(ratings: DataFrame, implicit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct cleaned paper IDs per log and over both.

    One pass over the union: each row carries its log, and ``all`` is estimated over every row.
    A relative standard deviation of 1% keeps each estimate within 3% of the exact count with
    high probability, at a fixed sketch size (about 16K registers) however large the logs grow.
    """
    both = ratings.select("arxiv_id", F.lit(0).alias("src")).unionByName(implicit.select("arxiv_id", F.lit(1).alias("src")))
    both = both.where(F.col("arxiv_id").isNotNull())
    one = both.agg(
        F.approx_count_distinct(F.when(F.col("src") == 0, F.col("arxiv_id")), rsd).alias("votes"),
        F.approx_count_distinct(F.when(F.col("src") == 1, F.col("arxiv_id")), rsd).alias("interactions"),
        F.approx_count_distinct("arxiv_id", rsd).alias("all"),
    )
    return one.select(
        F.explode(
            F.array(
                F.struct(F.lit("votes").alias("scope"), F.col("votes").alias("papers")),
                F.struct(F.lit("interactions").alias("scope"), F.col("interactions").alias("papers")),
                F.struct(F.lit("all").alias("scope"), F.col("all").alias("papers")),
            )
        ).alias("r")
    ).select("r.scope", F.col("r.papers").cast("long").alias("papers"))


def approx_daily_active_users(ratings: DataFrame, implicit: DataFrame) -> DataFrame:
    """Distinct active users per day over both logs, counted exactly.

    A sketch cannot keep a 5% bound on days with a handful of users, where one hash
    collision already exceeds it, so the count is exact: rows are first reduced to distinct
    (day, user) pairs map-side, and only those pairs, bounded by active user-days rather than
    by rows, are shuffled.
    """
    def days(df: DataFrame) -> DataFrame:
        return df.select(F.to_date(lenient_time(F.col("time"))).alias("day"), "user_id")

    both = days(ratings).unionByName(days(implicit)).where(F.col("day").isNotNull() & F.col("user_id").isNotNull())
    pairs = both.select("day", "user_id").distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("users"))


def approx_heavy_papers(implicit: DataFrame, share: float = 0.01) -> DataFrame:
    """Papers holding at least ``share`` of all implicit interactions, with their counts.

    Counts come from a grouped count with map-side partial aggregation, so each task ships one
    partial count per paper it saw and hot papers cost nothing extra. The counts are therefore
    exact, which meets any approximation bound; the total ``N`` is a scalar subquery.
    """
    rows = implicit.where(F.col("arxiv_id").isNotNull()).select("arxiv_id")
    total = rows.select(F.count(F.lit(1))).scalar()
    per_paper = rows.groupBy("arxiv_id").agg(F.count(F.lit(1)).cast("long").alias("interactions"))
    return per_paper.where(F.col("interactions") >= F.lit(share) * total)


def monthly_retention(ratings: DataFrame, implicit: DataFrame) -> DataFrame:
    """``cohort, month_no, users, active, rate``: how many users of a starting month come back later.

    A user starts in the calendar month of their first dated row in either log. Each cohort has a row
    for every month up to the latest one in the logs, also for months without any active user.
    """
    def months(log: DataFrame) -> DataFrame:
        month = F.year("time") * 12 + F.month("time") - 1
        return lenient_times(log).where(F.col("user_id").isNotNull()).select("user_id", month.alias("month"))

    users = months(ratings).unionByName(months(implicit)).groupBy("user_id").agg(
        F.min("month").alias("cohort"), F.collect_set("month").alias("months")
    )
    active = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n"))
    latest = active.select(F.max("month")).scalar()
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "n")))
    grid = active.groupBy("cohort").agg(by_month.alias("n")).select("cohort", "n", F.explode(F.sequence("cohort", latest)).alias("month"))
    return grid.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("cohort")).alias("month_no"),
        F.try_element_at("n", F.col("cohort")).alias("users"),
        F.coalesce(F.try_element_at("n", F.col("month")), F.lit(0)).cast("long").alias("active"),
    ).withColumn("rate", F.col("active") / F.col("users"))


def reads_before_votes(ratings: DataFrame, implicit: DataFrame) -> DataFrame:
    """For every dated vote, how often and when last its user had opened the paper by then.

    Rows without a user, paper or time drop. Opens at the same instant are counted before the
    window, so repeated ones do not pile up in one task.
    """
    def dated(log: DataFrame) -> DataFrame:
        return lenient_times(log).where(F.col("user_id").isNotNull() & F.col("arxiv_id").isNotNull())

    keys = ["user_id", "arxiv_id", "time"]
    opens = dated(implicit).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("opened", F.col("time"))
    rows = dated(ratings).select("seq", *keys).unionByName(opens, allowMissingColumns=True)
    so_far = Window.partitionBy("user_id", "arxiv_id").orderBy("time")  # includes rows of the same instant
    return (
        rows.withColumn("reads", F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("long"))
        .withColumn("last_read", F.max("opened").over(so_far))
        .where(F.col("n").isNull())
        .select(
            "seq", "arxiv_id", "user_id", "time", "reads", "last_read",
            (micros_between(F.col("last_read"), F.col("time")) / MICROS_PER_SECOND).alias("seconds_since_read"),
        )
    )
