"""One function per report, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. Jobs that store tables write them
under a fresh folder in the shared folder (``spark.checkpoint.dir``) and return what they
read back. Optional keyword parameters carry each report's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperfeed import settings
from paperfeed.operators import (
    abstracts, accounts, active_ranges, activity, categories, cleaning, enrichment, graph, keywords, sessions, tastes,
     vote_stats,
)
from paperfeed.plans.inputs import Tables
from paperfeed.sources.logs import load_log


# Ingestion -------------------------------------------------------------------------------

def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vote log bound by name, IDs kept as text and cleaned of one trailing ``.pdf``."""
    return load_log(spark, data_dir, "rated_papers")


def ingest_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw implicit-interaction log, IDs cleaned, times left as text."""
    return load_log(spark, data_dir, "implicit_interactions")


def ingest_abstract_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstract sentences with every column by name; the ID column is cleaned."""
    return load_log(spark, data_dir, "abstract_sentences")


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog as text, columns named ``arxiv_id`` and ``category`` by position."""
    return Tables(spark, data_dir).catalog()


def union_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs stacked; implicit rows are rated 0 and tagged ``src`` 1."""
    t = Tables(spark, data_dir)
    return enrichment.union_interactions(t.ratings(), t.implicit())


def cleaned_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of either log whose paper ID loses a trailing ``.pdf``, before and after."""
    t = Tables(spark, data_dir)
    return cleaning.cleaned_id_report(t.ratings(clean=False), t.implicit(clean=False))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, data columns and distinct users of each raw log."""
    t = Tables(spark, data_dir)
    return cleaning.dataset_profile({"rated_papers": t.ratings(), "implicit_interactions": t.implicit()})


def preview_rows(spark: SparkSession, data_dir: str, dataset: str = "rated_papers") -> DataFrame:
    """First five rows of a log in file order, after ID cleaning."""
    t = Tables(spark, data_dir)
    if dataset == "rated_papers":
        return cleaning.preview_rows(t.ratings())
    if dataset == "implicit_interactions":
        return cleaning.preview_rows(t.implicit())
    raise ValueError(f"unknown dataset {dataset!r}; use 'rated_papers' or 'implicit_interactions'")


# Times -----------------------------------------------------------------------------------

def parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed vote times; malformed text fails the job."""
    return cleaning.parse_times(Tables(spark, data_dir).ratings()).select("seq", "time")


def time_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stand-in time for undated votes."""
    return cleaning.time_sentinel(cleaning.parse_times(Tables(spark, data_dir).ratings()))


def fill_missing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes with null times replaced by the sentinel and flagged ``undated``."""
    return Tables(spark, data_dir).filled_votes()


def time_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of missing and differently formatted vote times."""
    return cleaning.time_quality_report(Tables(spark, data_dir).ratings())


# Sessions --------------------------------------------------------------------------------

def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the same user's previous vote."""
    return sessions.event_gaps(Tables(spark, data_dir).filled_votes())


def assign_sessions(spark: SparkSession, data_dir: str, threshold: float = settings.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Session number of every vote."""
    sessions.check_gap(threshold)
    return sessions.assign_sessions(Tables(spark, data_dir).filled_votes(), threshold)


def session_votes(spark: SparkSession, data_dir: str, gap: float = settings.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per session: start time, upvoted and downvoted papers."""
    sessions.check_gap(gap)
    return sessions.session_votes(Tables(spark, data_dir).filled_votes(), gap)


def session_history(spark: SparkSession, data_dir: str, gap: float = settings.DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per session: the user's votes in earlier sessions as signed tokens."""
    sessions.check_gap(gap)
    return sessions.session_history(Tables(spark, data_dir).filled_votes(), gap)


def order_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled votes of every user in ``(time, seq)`` order, with the 1-based position as ``row_no``."""
    rows = sessions.sessionize(Tables(spark, data_dir).filled_votes())
    return rows.select("seq", "user_id", "time", "undated", "row_no")


def session_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistency counts of one sessionization run."""
    return sessions.session_quality_report(Tables(spark, data_dir).filled_votes())


def session_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sessions per session size."""
    return sessions.session_size_histogram(Tables(spark, data_dir).filled_votes())


def session_count_by_gap(
    spark: SparkSession, data_dir: str, thresholds: tuple[float, ...] = settings.DEFAULT_GAP_GRID
) -> DataFrame:
    """Session counts and sizes for several inactivity thresholds."""
    return sessions.session_count_by_gap(Tables(spark, data_dir).filled_votes(), thresholds)


def user_trace(spark: SparkSession, data_dir: str, user_id: int | None = None,
               gap: float = settings.DEFAULT_GAP_SECONDS) -> DataFrame:
    """One user's processed votes row by row; without a user, the smallest user ID is traced."""
    sessions.check_gap(gap)
    filled = Tables(spark, data_dir).filled_votes()
    if user_id is None:
        smallest = filled.select(F.min("user_id")).scalar()
        rows = sessions.sessionize(filled.where(F.col("user_id") == smallest), gap)
        return rows.select("seq", "arxiv_id", "rating", "time", "undated", "gap_seconds", "session_id", "row_no")
    return sessions.user_trace(filled, user_id, gap)


# Users -----------------------------------------------------------------------------------


# Papers and activity ---------------------------------------------------------------------

def paper_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upvotes, downvotes, voters and implicit interactions per paper."""
    t = Tables(spark, data_dir)
    return activity.paper_vote_counts(t.ratings(), t.implicit())


def top_voted_papers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` papers with the highest net votes."""
    return activity.top_voted_papers(Tables(spark, data_dir).ratings(), k)


def changed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and paper pairs voted both up and down."""
    return activity.changed_votes(Tables(spark, data_dir).filled_votes())


def repeated_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes submitted more than once with identical raw content."""
    return activity.repeated_votes(Tables(spark, data_dir).ratings(clean=False))


def daily_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes, upvotes, downvotes and voters per day."""
    return activity.daily_vote_counts(Tables(spark, data_dir).ratings())


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct voting and reading users per month."""
    t = Tables(spark, data_dir)
    return activity.monthly_active_users(t.ratings(), t.implicit())


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each starting month who are active in every later month."""
    t = Tables(spark, data_dir)
    return activity.monthly_retention(t.ratings(), t.implicit())


def reads_before_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every dated vote, how often and when last the voter had opened the paper."""
    t = Tables(spark, data_dir)
    return activity.reads_before_votes(t.ratings(), t.implicit())


def paper_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most telling words of every abstract."""
    return keywords.paper_keywords(Tables(spark, data_dir).abstract_sentences())


def _topics(spark: SparkSession, data_dir: str) -> DataFrame:
    papers = abstracts.abstract_words(Tables(spark, data_dir).field_abstracts())
    if papers.isEmpty():
        return papers.select("arxiv_id", "held_out", F.lit(0).alias("topic"), F.lit(0.0).alias("share"))
    path = settings.run_dir(spark, "topics")
    abstracts.learn_topics(papers, path)
    return abstracts.main_topics(papers, path)


def abstract_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main topic of every abstract. The topics are learned from four fifths of the papers and stored."""
    return _topics(spark, data_dir)


def field_from_abstract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paper's main field as its abstract suggests it, next to the one that the catalog knows."""
    t = Tables(spark, data_dir)
    known = categories.catalog_primary_categories(t.catalog(), t.archive_fields()).where("categories IS NOT NULL")
    return abstracts.predict_fields(abstracts.abstract_words(t.field_abstracts()), known)


def new_paper_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How users will vote on papers without any votes, judged by their votes on papers of the same topic."""
    return abstracts.new_paper_scores(Tables(spark, data_dir).panel_votes(), _topics(spark, data_dir))


def approx_distinct_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct papers per log and over both."""
    t = Tables(spark, data_dir)
    return activity.approx_distinct_papers(t.ratings(), t.implicit())


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active users per day."""
    t = Tables(spark, data_dir)
    return activity.approx_daily_active_users(t.ratings(), t.implicit())


def approx_heavy_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers holding at least one percent of implicit interactions."""
    return activity.approx_heavy_papers(Tables(spark, data_dir).implicit())


# Categories ------------------------------------------------------------------------------


def distinct_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cleaned paper ID of both logs with its earliest ``(src, seq)`` appearance."""
    t = Tables(spark, data_dir)
    return enrichment.distinct_papers(enrichment.union_interactions(t.ratings(), t.implicit()))


def category_comparison_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels for the side-by-side field chart: two-decimal percentages and totals."""
    return categories.comparison_labels(category_comparison(spark, data_dir))


def _paper_category_rows(t: Tables) -> DataFrame:
    return enrichment.paper_categories(t.ratings(), t.implicit(), t.catalog())


def catalog_main_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and main field of every catalog row."""
    t = Tables(spark, data_dir)
    return categories.catalog_main_fields(t.catalog(), t.archive_fields())


def catalog_primary_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One primary code, archive and field per catalog paper."""
    t = Tables(spark, data_dir)
    return categories.catalog_primary_categories(t.catalog(), t.archive_fields())


def catalog_field_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of catalog rows per main field."""
    t = Tables(spark, data_dir)
    return categories.field_shares(categories.catalog_items(t.catalog(), t.archive_fields()))


def interacted_field_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of distinct interacted papers per main field."""
    t = Tables(spark, data_dir)
    items = categories.with_field(_paper_category_rows(t), F.col("category"), t.archive_fields())
    return categories.field_shares(items)


def category_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field shares of interacted papers against the whole catalog, side by side."""
    t = Tables(spark, data_dir)
    left = categories.with_field(_paper_category_rows(t), F.col("category"), t.archive_fields())
    right = categories.catalog_items(t.catalog(), t.archive_fields())
    return categories.compare_field_shares(left, right)


def pair_ids_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested IDs paired with the lookup service's answers by position."""
    t = Tables(spark, data_dir)
    return enrichment.pair_ids_categories(t.lookup_ids(), t.lookup_categories())


def lookup_vs_catalog_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field shares of looked-up categories against the whole catalog."""
    t = Tables(spark, data_dir)
    pairs = enrichment.pair_ids_categories(t.lookup_ids(), t.lookup_categories())
    left = categories.with_field(pairs, F.col("category"), t.archive_fields())
    right = categories.catalog_items(t.catalog(), t.archive_fields())
    return categories.compare_field_shares(left, right)


def uncatalogued_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interacted papers the catalog lacks, with vote and interaction counts."""
    t = Tables(spark, data_dir)
    all_votes = t.ratings().where(F.col("arxiv_id").isNotNull()).groupBy("arxiv_id").agg(F.count(F.lit(1)).alias("votes"))
    reads = t.implicit().where(F.col("arxiv_id").isNotNull()).groupBy("arxiv_id").agg(F.count(F.lit(1)).alias("interactions"))
    per_paper = all_votes.join(reads, "arxiv_id", "full").select(
        "arxiv_id",
        F.coalesce("votes", F.lit(0)).cast("long").alias("votes"),
        F.coalesce("interactions", F.lit(0)).cast("long").alias("interactions"),
    )
    return enrichment.missing_from_catalog(per_paper, t.catalog())


def misspelt_paper_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog paper that each unknown ID means, so that it needs no lookup."""
    found = enrichment.misspelt_ids(uncatalogued_papers(spark, data_dir), Tables(spark, data_dir).catalog())
    return found.select("arxiv_id", "catalog_id", "votes", "interactions")


def field_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per main field of the voted paper, with the upvote rate."""
    t = Tables(spark, data_dir)
    return categories.field_vote_shares(t.ratings(), t.catalog(), t.archive_fields())


# Graph -----------------------------------------------------------------------------------

def co_vote_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users linked through papers they both upvoted."""
    return graph.co_vote_components(Tables(spark, data_dir).ratings())


# Recommendations ------------------------------------------------------------------------


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tastes.split_votes(t.panel_votes(), tastes.paper_subjects(t.catalog(), t.archive_fields()))


def upvote_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the tastes learned from the panel's earlier votes predict its later ones."""
    return tastes.prediction_quality(_panel(spark, data_dir))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later upvotes of the panel that personal recommendations hit, against a list of popular papers."""
    return tastes.backtest(_panel(spark, data_dir))


# Users over time ------------------------------------------------------------------------

def active_user_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users of the 1, 7, 28 and 365 days up to every active day, from stored daily summaries."""
    t = Tables(spark, data_dir)
    summaries = active_ranges.store_summaries(t.ratings(), t.implicit())
    return active_ranges.users_in_ranges(summaries, active_ranges.trailing_ranges(summaries))


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voter's longest time without a night's rest, against that of all voters."""
    return accounts.automated_accounts(Tables(spark, data_dir).ratings())
