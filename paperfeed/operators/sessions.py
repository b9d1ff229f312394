"""Sessionization of votes, session lists and per-session history.

A session is a run of one user's votes, in ``(time, seq)`` order, where no step between
consecutive votes exceeds the gap (strictly, to the microsecond: 3600 s stays in the session,
3600.000001 s splits it). ``session_id`` is the user's running count of session starts;
undated votes, which sit at the sentinel, are then relabelled 0, so such a user has sessions
0, 2, 3, ...

Skew. A plain window partitioned by user puts every vote of a user into one task, and one
account may cast a large share of all votes. Instead each user's votes are cut into buckets
that are contiguous in ``(time, seq)`` order: clock-hour buckets for dated votes and
fixed-size ``seq`` chunks for undated votes (all of which share the sentinel instant). A bucket
is never wider than the gap, so a session can only start with the first vote of a bucket, and the
earliest and latest time of each bucket tell where. A small per-user window over these summary
rows numbers the sessions, and the numbers are joined back to the votes. Gaps and row numbers,
where a job needs them, are computed inside a bucket. No task ever holds more than one bucket of
one user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperfeed.functions.ids import vote_token
from paperfeed.functions.times import MICROS_PER_SECOND, epoch_micros, micros_between
from paperfeed.settings import SESSION_BUCKET_SECONDS, UNDATED_CHUNK_ROWS

ONE_HOUR_MICROS = 3600 * MICROS_PER_SECOND

# Keys of the buckets that a user's votes are cut into.
BUCKET = ["user_id", "_hb", "_cb"]

# Sessions of one user whose histories are written by one task.
HISTORY_BLOCK_SESSIONS = 256


def check_gap(gap_seconds: float) -> float:
    """Reject a threshold of zero or less before any job starts."""
    if gap_seconds is None or gap_seconds <= 0:
        raise ValueError(f"session gap must be positive, got {gap_seconds!r}")
    return gap_seconds


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def _in_buckets(filled: DataFrame, limits_us: Sequence[int], bucket_seconds: int, undated_chunk: int) -> DataFrame:
    """Votes with a user and their bucket keys. No bucket is wider than the smallest threshold."""
    width = max(1, min(bucket_seconds * MICROS_PER_SECOND, *limits_us))
    return (
        filled.where(F.col("user_id").isNotNull())
        .withColumn("_us", epoch_micros(F.col("time")))
        .withColumn("_hb", _floor_div(F.col("_us"), width))
        .withColumn("_cb", F.when(F.col("undated"), _floor_div(F.col("seq"), undated_chunk)).otherwise(F.lit(-1)))
    )


def _number_sessions(rows: DataFrame, limits_us: dict[str, int]) -> DataFrame:
    """One row per bucket of votes: its times and votes, what came before, and its session number per threshold.

    ``limits_us`` maps an output column name to a threshold in microseconds. Votes are summed up
    before their shuffle, and all thresholds share that summary. The result is partitioned by user.
    """
    summary = rows.groupBy(*BUCKET).agg(
        F.min("time").alias("_first"),
        F.max("time").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.bool_or("undated").alias("undated"),
    )
    w_user = Window.partitionBy("user_id").orderBy("_hb", "_cb")
    before = w_user.rowsBetween(Window.unboundedPreceding, -1)
    running = w_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = summary.withColumn(
        "_first_step", micros_between(F.lag("_last").over(w_user), F.col("_first"))
    ).withColumn("_rows_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    starts = lambda limit: (F.col("_first_step").isNull() | (F.col("_first_step") > F.lit(limit))).cast("long")
    return summary.withColumns({name: F.sum(starts(limit)).over(running) for name, limit in limits_us.items()})


def _label(number: str) -> Column:
    """A session's number; undated votes are session 0."""
    return F.when(F.col("undated"), F.lit(0).cast("long")).otherwise(F.col(number))


def sessionize(
    filled: DataFrame,
    gap_seconds: float = 3600,
    *,
    bucket_seconds: int = SESSION_BUCKET_SECONDS,
    undated_chunk: int = UNDATED_CHUNK_ROWS,
) -> DataFrame:
    """Add ``gap_seconds``, ``session_id`` and ``row_no`` to filled votes.

    ``filled`` has ``seq, user_id, time, undated`` (time already filled). Rows without a user
    are dropped. ``gap_seconds`` in the output is the step from the previous vote of the same
    user, null for the first; ``row_no`` is the 1-based position in ``(time, seq)`` order. The
    bucket keys ``_hb`` and ``_cb`` stay in the output: the rows are partitioned by them, so
    later per-bucket aggregations need no further shuffle.
    """
    limit = int(round(check_gap(gap_seconds) * MICROS_PER_SECOND))
    rows = _in_buckets(filled, [limit], bucket_seconds, undated_chunk)
    numbered = _number_sessions(rows, {"_run": limit}).select(*BUCKET, "_first_step", "_rows_before", "_run")

    w_in = Window.partitionBy(*BUCKET).orderBy("time", "seq")
    rows = rows.withColumn("_step_in", F.col("_us") - F.lag("_us").over(w_in)).withColumn(
        "_rn_in", F.row_number().over(w_in)
    )
    step = F.when(F.col("_rn_in") == 1, F.col("_first_step")).otherwise(F.col("_step_in"))
    # Every bucket has a summary row, so a left join equals an inner one; it keeps the
    # planner from inferring not-null filters on the bucket keys and pushing them (with
    # the time parsing they depend on) below the shuffle.
    return (
        rows.join(numbered, BUCKET, "left")
        .withColumn("gap_seconds", step / F.lit(float(MICROS_PER_SECOND)))
        .withColumn("row_no", F.col("_rows_before") + F.col("_rn_in"))
        .withColumn("session_id", _label("_run"))
        .drop("_us", "_step_in", "_rn_in", "_first_step", "_rows_before", "_run")
    )


def event_gaps(filled: DataFrame) -> DataFrame:
    """Seconds since the same user's previous vote: ``seq, user_id, time, gap_seconds``."""
    return sessionize(filled, 3600).select("seq", "user_id", "time", "gap_seconds")


def assign_sessions(filled: DataFrame, gap_seconds: float = 3600) -> DataFrame:
    """Session number of every vote: ``seq, user_id, time, session_id``."""
    return sessionize(filled, gap_seconds).select("seq", "user_id", "time", "session_id")


def _sorted_ids(cond: Column) -> Column:
    """IDs of the matching rows of a group, in ``(time, seq)`` order, joined by spaces."""
    item = F.when(cond & F.col("arxiv_id").isNotNull(), F.struct("time", "seq", "arxiv_id"))
    ids = F.transform(F.array_sort(F.collect_list(item)), lambda s: s["arxiv_id"])
    return F.when(F.size(ids) > 0, F.array_join(ids, " "))


def _sorted_tokens() -> Column:
    item = F.when(F.col("arxiv_id").isNotNull(), F.struct("time", "seq", vote_token(F.col("arxiv_id"), F.col("rating")).alias("tok")))
    tokens = F.transform(F.array_sort(F.collect_list(item)), lambda s: s["tok"])
    return F.when(F.size(tokens) > 0, F.array_join(tokens, " "))


def _join_parts(field: str) -> Column:
    """Join the partial lists of a session in bucket order; null when none holds an item."""
    part = F.when(F.col(field).isNotNull(), F.struct("_hb", "_cb", F.col(field).alias("s")))
    parts = F.transform(F.array_sort(F.collect_list(part)), lambda p: p["s"])
    return F.when(F.size(parts) > 0, F.array_join(parts, " "))


def session_summaries(sessionized: DataFrame, with_tokens: bool = True) -> DataFrame:
    """One row per user session: start time, upvoted and downvoted IDs and (optionally) vote tokens.

    Lists are in ``(time, seq)`` order with repeats kept; a list without items is null. Rows
    with a rating other than +1 or -1 belong to no list but still form sessions. Lists are
    first built per time bucket, where the rows already are after sessionizing, so only the
    partial lists move to the per-session shuffle.
    """
    aggs = [
        F.min("time").alias("time"),
        _sorted_ids(F.col("rating") == 1).alias("_pos"),
        _sorted_ids(F.col("rating") == -1).alias("_neg"),
        F.count(F.lit(1)).alias("_n"),
        F.max("time").alias("_last"),
    ]
    if with_tokens:
        aggs.append(_sorted_tokens().alias("_tok"))
    partial = sessionized.groupBy("user_id", "_hb", "_cb", "session_id").agg(*aggs)
    final = [
        F.min("time").alias("time"),
        _join_parts("_pos").alias("positive_papers"),
        _join_parts("_neg").alias("negative_papers"),
        F.sum("_n").alias("votes"),
        F.max("_last").alias("last_time"),
    ]
    if with_tokens:
        final.append(_join_parts("_tok").alias("tokens"))
    return partial.groupBy("user_id", "session_id").agg(*final)


def add_history(summaries: DataFrame) -> DataFrame:
    """History of each session: tokens of all of the user's earlier sessions, null for the first.

    Every history repeats all earlier votes, so the output is quadratic in a user's session
    count; the work is kept linear in that output and spread over tasks. The tokens of all of a
    user's sessions are joined into one text, linear in the user's votes. The sessions are cut
    into blocks, each block gets a copy of the text, and each session takes the prefix that ends
    where its own tokens begin, found from a running sum of lengths. Blocks of one user are
    written by different tasks. Blocks are sorted before they unfold into sessions, so the rows of a
    partition come by user and session, and no row is sorted or shuffled once it carries its history.
    """
    by_user = Window.partitionBy("user_id").orderBy("session_id")
    own = F.coalesce(F.length("tokens") + F.lit(1), F.lit(0))
    placed = summaries.withColumn("_before", F.sum(own).over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - own)
    placed = placed.withColumn("_block", F.floor((F.row_number().over(by_user) - 1) / HISTORY_BLOCK_SESSIONS))
    parts = F.array_sort(F.collect_list(F.struct("session_id", "tokens")))
    texts = (
        summaries.groupBy("user_id")
        .agg(F.concat_ws(" ", F.transform(parts, lambda p: p["tokens"])).alias("_all"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / HISTORY_BLOCK_SESSIONS))))
        .drop("_n")
    )
    rest = [c for c in summaries.columns if c not in ("user_id", "session_id")]
    blocks = placed.groupBy("user_id", "_block").agg(F.array_sort(F.collect_list(F.struct("session_id", "_before", F.struct(*rest).alias("rest")))).alias("_rows"))
    history = F.when(F.col("_before") > 0, F.substring(F.col("_all"), F.lit(1), (F.col("_before") - 1).cast("int")))
    return (
        blocks.join(texts, ["user_id", "_block"])
        .sortWithinPartitions("user_id", "_block")
        .select("user_id", "_all", F.inline("_rows"))
        .select("user_id", "session_id", "rest.*", history.alias("history"))
        .select(*summaries.columns, "history")
    )


def session_votes(filled: DataFrame, gap_seconds: float = 3600) -> DataFrame:
    """Per user session: start time and its upvoted and downvoted papers, without history."""
    sessions = session_summaries(sessionize(filled, gap_seconds), with_tokens=False)
    return sessions.select("user_id", "session_id", "time", "positive_papers", "negative_papers")


def session_table(filled: DataFrame, gap_seconds: float = 3600) -> DataFrame:
    """One row per user session with its lists and the user's earlier votes as history."""
    sessions = add_history(session_summaries(sessionize(filled, gap_seconds)))
    return sessions.select("user_id", "session_id", "time", "positive_papers", "negative_papers", "history")


def session_history(filled: DataFrame, gap_seconds: float = 3600) -> DataFrame:
    """``user_id, session_id, history`` for every user session."""
    return session_table(filled, gap_seconds).select("user_id", "session_id", "history")


def session_quality_report(filled: DataFrame, gap_seconds: float = 3600) -> DataFrame:
    """Consistency counts of one sessionization run.

    ``null_gaps`` and ``null_histories`` should both equal ``users``; ``undated_ratings``
    should equal the rows in session 0.
    """
    rows = sessionize(filled, gap_seconds)
    # A session has a history if an earlier session of its user holds a vote on a known paper.
    sessions = rows.groupBy("user_id", "session_id").agg(F.count("arxiv_id").alias("votes"))
    first = F.min(F.when(F.col("votes") > 0, F.col("session_id"))).over(Window.partitionBy("user_id"))
    per_session = sessions.withColumn("first", first).agg(
        F.struct(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("first").isNull() | (F.col("session_id") <= F.col("first"))).alias("null_histories"),
        )
    ).scalar()
    return rows.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("gap_seconds").isNull()).alias("null_gaps"),
        F.count_if(F.col("undated")).alias("undated_ratings"),
    ).select(
        "users", "null_gaps", "undated_ratings",
        per_session["sessions"].alias("sessions"),
        per_session["null_histories"].alias("null_histories"),
    )


def user_trace(filled: DataFrame, user_id: int, gap_seconds: float = 3600) -> DataFrame:
    """One user's filled and sessionized votes, row by row, in ``(time, seq)`` order.

    ``filled`` must have been filled over all users so that the sentinel is the global one;
    the user filter is applied afterwards and pushed down to the scan.
    """
    rows = sessionize(filled.where(F.col("user_id") == F.lit(user_id)), gap_seconds)
    return rows.select("seq", "arxiv_id", "rating", "time", "undated", "gap_seconds", "session_id", "row_no")


def session_size_histogram(filled: DataFrame, gap_seconds: float = 3600) -> DataFrame:
    """How many sessions hold each number of votes."""
    sizes = sessionize(filled, gap_seconds).groupBy("user_id", "session_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("sessions")).withColumn(
        "votes", F.col("size") * F.col("sessions")
    )


def session_count_by_gap(filled: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Sessions, votes, mean size and sessions longer than an hour, for several thresholds.

    Votes are summed up in buckets no wider than the smallest threshold, so every session is a run of
    whole buckets. Buckets are numbered for all thresholds at once. They then lie by user and in
    order, so the first and last bucket of each session are found without another shuffle or sort.
    """
    for t in thresholds:
        check_gap(t)
    if len({int(t) for t in thresholds}) < len(thresholds):
        raise ValueError(f"thresholds must differ in whole seconds: {thresholds}")
    limits = {f"_s{i}": int(round(t * MICROS_PER_SECOND)) for i, t in enumerate(thresholds)}
    votes = _in_buckets(filled, list(limits.values()), SESSION_BUCKET_SECONDS, UNDATED_CHUNK_ROWS)
    buckets = _number_sessions(votes, limits).withColumns({s: _label(s) for s in limits})

    w_user = Window.partitionBy("user_id").orderBy("_hb", "_cb")
    running = w_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumns(
        {f"_starts{s}": ~F.lag(s).over(w_user).eqNullSafe(F.col(s)) for s in limits}
        | {f"_ends{s}": ~F.lead(s).over(w_user).eqNullSafe(F.col(s)) for s in limits}
    )
    buckets = buckets.withColumns({f"_from{s}": F.max(F.when(F.col(f"_starts{s}"), F.col("_first"))).over(running) for s in limits})

    multi_hour = lambda s: F.col(f"_ends{s}") & (micros_between(F.col(f"_from{s}"), F.col("_last")) > F.lit(ONE_HOUR_MICROS))
    totals = buckets.agg(F.sum("_n").alias("votes"), *[
        F.struct(F.count_if(F.col(f"_starts{s}")).alias("sessions"), F.count_if(multi_hour(s)).alias("multi_hour")).alias(s) for s in limits
    ])
    per_threshold = F.inline(F.array(*[
        F.struct(F.lit(int(t)).cast("long").alias("threshold_seconds"), f"{s}.sessions", f"{s}.multi_hour")
        for t, s in zip(thresholds, limits, strict=True)
    ]))
    return totals.select("votes", per_threshold).where("sessions > 0").select(
        "threshold_seconds", "sessions", "votes", (F.col("votes") / F.col("sessions")).alias("mean_size"), "multi_hour"
    )
