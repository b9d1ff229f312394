"""Papers upvoted together, users over ranges of days, rhythms of votes, and reads followed by votes. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics

import pytest

from paperfeed.operators.accounts import automated_accounts
from paperfeed.operators.active_ranges import store_summaries, trailing_ranges, users_in_ranges

VOTES = "seq long, arxiv_id string, user_id long, rating int, time string"
READS = "seq long, arxiv_id string, user_id long, time string"
START = dt.datetime(2024, 1, 1)


def test_users_in_any_range_are_close_to_exact(spark):
    rnd = random.Random(2)
    active = {(rnd.randrange(6000), min(rnd.randrange(90), rnd.randrange(90)) + 5 * (rnd.random() < 0.1)) for _ in range(40_000)}
    active = {(user, day) for user, day in active if not 40 <= day < 50}  # ten days without anyone
    stamp = lambda day: f"{START + dt.timedelta(days=day, hours=23):%Y-%m-%d %H:%M:%S}"
    rows = [(i, "p", user, 1, stamp(day)) for i, (user, day) in enumerate(sorted(active))]
    odd = [(0, "p", None, 1, stamp(3)), (0, "p", 99_999, 1, None), (0, "p", 99_999, 1, "soon")]
    votes = spark.createDataFrame(rows[::2] + odd, VOTES)
    reads = spark.createDataFrame([(i, p, u, t) for i, p, u, _, t in rows[1::2] + rows[:50]], READS)
    summaries = store_summaries(votes, reads)
    asked = trailing_ranges(summaries, (1, 7, 28, 365)).collect()
    assert {(r.last_day - START.date()).days for r in asked} == {day for _, day in active}
    asked = [(r.last_day, r.days) for r in asked] + [(dt.date(2024, 2, 15), 3), (dt.date(2025, 1, 1), 300), (dt.date(2023, 1, 1), 9), (dt.date(2026, 1, 1), 2)]
    got = users_in_ranges(summaries, spark.createDataFrame(asked, "last_day date, days int")).collect()
    assert len(got) == len(asked)
    for r in got:
        last = (r.last_day - START.date()).days
        exact = len({user for user, day in active if last - r.days < day <= last})
        assert abs(r.users - exact) <= 0.03 * exact, r
    assert users_in_ranges(store_summaries(votes.limit(0), reads.limit(0)), spark.createDataFrame(asked[:1], "last_day date, days int")).first().users == 0


def test_programs_rank_before_people(spark):
    rnd = random.Random(3)
    times = {}
    for user in range(1, 41):  # people: a few hours a day
        times[user] = [START + dt.timedelta(days=d, hours=9 + rnd.random() * rnd.choice([2, 4, 8])) for d in range(20) for _ in range(4)]
    times[42] = [START + dt.timedelta(hours=5 * i) for i in range(100)]  # never rests
    times[43] = [START + dt.timedelta(hours=6 * i) for i in range(100)]  # steady, but rests for exactly six hours
    rows = [(i, "p", user, 1, f"{t:%Y-%m-%d %H:%M:%S.%f}") for i, (user, t) in enumerate((u, t) for u, ts in times.items() for t in ts)]
    rows += [(99_999, "p", 44, -1, None), (99_998, "p", None, 1, "2024-01-01 00:00:00")]

    def awake(ts):
        best, first, last = 0, None, None
        for t in sorted(ts):
            if last is None or t - last >= dt.timedelta(hours=6):
                first = t
            last, best = t, max(best, (t - first).total_seconds() / 3600)
        return best

    hours = {user: awake(ts) for user, ts in times.items()}
    middle = statistics.median(hours.values())
    usual = statistics.median(abs(h - middle) for h in hours.values())
    order = sorted(hours, key=lambda u: (-hours[u], u))
    got = {r.user_id: r for r in automated_accounts(spark.createDataFrame(rows, VOTES)).collect()}
    assert set(got) == set(hours) and got[42]["rank"] == 1 and got[43].awake_hours == 0
    for user, r in got.items():
        assert (r.votes, r["rank"]) == (len(times[user]), order.index(user) + 1)
        assert r.awake_hours == pytest.approx(hours[user]) and r.score == pytest.approx((hours[user] - middle) / usual)


def test_accounts_without_spread_have_no_score(spark):
    rows = [(i, "p", i, 1, "2024-01-01 00:00:00") for i in range(3)]
    votes = spark.createDataFrame(rows, VOTES)
    assert [tuple(r) for r in automated_accounts(votes).orderBy("rank").collect()] == [(i, 1, 0.0, None, i + 1) for i in range(3)]
    assert automated_accounts(votes.limit(0)).count() == 0
