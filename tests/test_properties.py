"""Property tests: sessionization against a pure-Python version on random small logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paperfeed.operators import sessions

BASE = dt.datetime(2024, 1, 1)
GAP = 120  # seconds

# A vote: user 1..4, an offset in seconds (or None for undated), and an optional microsecond.
votes = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.one_of(st.none(), st.integers(0, 900)),
        st.sampled_from([0, 0, 1, 500000]),
        st.sampled_from([1, -1, 0]),
    ),
    min_size=1,
    max_size=40,
)


def expected_sessions(rows, sentinel):
    by_user = {}
    for seq, user, t, undated, rating in rows:
        by_user.setdefault(user, []).append((t, seq, undated))
    out = {}
    for items in by_user.values():
        items.sort()
        run, prev = 0, None
        for row_no, (t, seq, undated) in enumerate(items, start=1):
            step = None if prev is None else (t - prev) / dt.timedelta(microseconds=1)
            if step is None or step > GAP * 1_000_000:
                run += 1
            gap = None if step is None else step / 1e6
            out[seq] = (gap, 0 if undated else run, row_no)
            prev = t
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(votes)
def test_bucketed_sessionization_matches_plain_sort(spark, drawn):
    dated = [BASE + dt.timedelta(seconds=o, microseconds=us) for _, o, us, _ in drawn if o is not None]
    if not dated:
        dated = [BASE]
        drawn = drawn + [(1, 0, 0, 1)]
    sentinel = min(dated).replace(year=min(dated).year - 1)
    rows = []
    for seq, (user, offset, micro, rating) in enumerate(drawn):
        t = sentinel if offset is None else BASE + dt.timedelta(seconds=offset, microseconds=micro)
        rows.append((seq, user, t, offset is None, rating))
    df = spark.createDataFrame(
        [(seq, f"p{seq}", user, rating, t, undated) for seq, user, t, undated, rating in rows],
        "seq long, arxiv_id string, user_id long, rating int, time timestamp_ntz, undated boolean",
    )
    # One-minute buckets and two-row undated chunks force many bucket boundaries.
    got = {
        r.seq: (r.gap_seconds, r.session_id, r.row_no)
        for r in sessions.sessionize(df, GAP, bucket_seconds=60, undated_chunk=2).collect()
    }
    assert got == expected_sessions(rows, sentinel)

    table = {(r.user_id, r.session_id): r.history for r in sessions.session_table(df, GAP).collect()}
    for (user, sid), history in table.items():
        later = [h for (u, s), h in table.items() if u == user and s > sid]
        for h in later:
            assert history is None or (h is not None and h.startswith(history))
