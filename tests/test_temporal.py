"""Joins on time, rolling days, medians, revisions and weekly turnover, on rows with nulls, ties and repeats."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from postpulse.operators import stats, temporal, totals
from postpulse.operators.quantiles import exact_medians
from postpulse.operators.revisions import revised_rows
from tests.fixtures import D, ts

T0 = dt.datetime(2017, 12, 1)


@pytest.mark.parametrize("forward", [False, True])
def test_last_and_next_known_values(spark, forward):
    rng = random.Random(3)

    def when():
        return None if rng.random() < 0.05 else T0 + dt.timedelta(hours=rng.randint(0, 200))

    rows = [(i, rng.choice(["a", "b", "c", None]), when()) for i in range(300)]
    known = [(rng.choice(["a", "b", None]), when(), rng.choice([None, 1, 2, 3])) for _ in range(40)]
    left = spark.createDataFrame(rows, "value int, key string, at timestamp_ntz")
    right = spark.createDataFrame(known + known[:9], "key string, at timestamp_ntz, n int")
    got = temporal.as_of_join(left, right, ["key"], "at", ["n"], forward=forward).collect()
    assert len(got) == len(rows)
    for r in got:
        fits = [(at, -1 if n is None else n) for k, at, n in known if None not in (k, at, r.at) and k == r.key
                and (at >= r.at if forward else at <= r.at)]
        want = (min if forward else max)(fits, default=None)
        assert (r.known and (r.known.at, -1 if r.known.n is None else r.known.n)) == want


def test_posts_inside_unread_stretches(spark):
    reads = [("a", ts(t)) for t in ("2017-12-01 08:00:00", "2017-12-02 08:00:00", "2017-12-05 07:00:00")] * 2
    reads += [("a", None), (None, ts("2017-12-01 00:00:00")), ("b", ts("2017-12-03 00:00:00"))]
    gaps = temporal.unread_spans(spark.createDataFrame(reads, "key string, at timestamp_ntz").dropna(), "key", "at")
    # Exactly 24 hours are no gap.
    assert [tuple(r) for r in gaps.collect()] == [("a", ts("2017-12-02 08:00:00"), ts("2017-12-05 07:00:00"))]
    times = ("2017-12-02 08:00:00", "2017-12-02 08:00:01", "2017-12-04 00:00:00", "2017-12-05 07:00:00", "2017-12-09 00:00:00")
    posts = spark.createDataFrame([("a", ts(t)) for t in times] + [("b", ts(times[1])), ("a", None)], "key string, pub timestamp_ntz")
    found = temporal.within_spans(posts, gaps, ["key"], "pub", "gap_start", "gap_end").collect()
    assert sorted(r["pub"] for r in found) == [ts(times[1]), ts(times[2])]


def test_unusual_days_count_calendar_days(spark):
    # Steady growth of 10 and 12 by turns, then a jump; day 20 is unread, so days 20 and 21 have no gain.
    followers, rows = 1000, []
    for i in range(40):
        followers += 500 if i == 30 else 10 + 2 * (i % 2)
        if i != 20:
            rows.append(("a", D(2017, 11, 1) + dt.timedelta(days=i), None if i == 5 else followers))
    # Constant gains: any other one is unusual.  Too short a past: never.
    rows += [("b", D(2017, 12, 1) + dt.timedelta(days=i), 5 * i + (i == 9)) for i in range(10)]
    rows += [("c", D(2017, 12, 1) + dt.timedelta(days=i), 5 * i + 900 * (i == 7)) for i in range(8)]
    daily = spark.createDataFrame(rows, "key string, stats_dt date, followers bigint")
    got = {(r.key, r.stats_dt): r for r in temporal.unusual_days(daily, "key", "followers").collect()}
    assert set(got) == {("a", D(2017, 12, 1)), ("b", D(2017, 12, 10))}
    jump = got["a", D(2017, 12, 1)]
    past = [10 + 2 * (i % 2) for i in range(2, 30) if i not in (5, 6, 20, 21)]
    assert (jump.gain, jump.n_past) == (500, len(past))
    assert (jump.mean_gain, jump.sd_gain) == pytest.approx((statistics.mean(past), statistics.stdev(past)))


def test_gaps_are_filled_in_proportion_to_time(spark):
    known = [("a", ts("2017-12-01 00:00:00"), 10), ("a", ts("2017-12-03 00:00:00"), 30), ("b", ts("2017-12-02 00:00:00"), 7)]
    wanted = [("a", ts("2017-12-01 12:00:00")), ("a", ts("2017-12-04 00:00:00")), ("b", ts("2017-12-01 00:00:00")), ("c", ts("2017-12-01 00:00:00"))]
    got = temporal.filled_between(
        spark.createDataFrame(wanted, "key string, at timestamp_ntz"),
        spark.createDataFrame(known, "key string, at timestamp_ntz, n bigint"), ["key"], "at", "n",
    )
    assert {(r["key"], r["at"]): r["n"] for r in got.collect()} == dict(zip(wanted, [15.0, 30.0, 7.0, None]))


def test_medians_of_wide_ranges(spark):
    rng = random.Random(0)
    rows = [(k, rng.choice([rng.randint(-5, 5), rng.randint(-(10**12), 10**12)])) for k in ("x", None) for _ in range(501)]
    rows += [("x", None), ("one", 7), ("two", 1), ("two", 2), ("none", None)] + [("same", 4)] * 3000
    got = exact_medians(spark.createDataFrame(rows, "value string, n bigint"), ["value"], "n")
    want = {k: statistics.median(n for g, n in rows if g == k and n is not None) for k in ("x", None, "one", "two", "same")}
    assert {r["value"]: r.median_value for r in got.collect()} == want


def test_rows_that_occur_more_or_less_often(spark):
    schema = "k string, n int"
    before = spark.createDataFrame([("a", 1), ("a", 1), (None, None), ("b", 2), ("c", 3)], schema)
    after = spark.createDataFrame([("a", 1), (None, None), ("b", None), ("c", 3)], schema)
    got = {tuple(r) for r in revised_rows(before, after).collect()}
    assert got == {("a", 1, 2, 1), ("b", 2, 1, 0), ("b", None, 0, 1)}
    assert revised_rows(before, before).count() == 0


def test_stored_null_names_differ_from_subtotals(spark):
    rows = [(D(2017, 12, 5), None, "image", "p1", 3), (D(2017, 12, 5), None, "image", "p1", None),
            (D(2017, 12, 5), "a", "image", "p1", 4), (D(2017, 12, 5), "a", None, "p2", 5)]
    df = spark.createDataFrame(rows, "stats_dt date, display_name string, name string, external_object_id string, reach bigint")
    got = {tuple(r)[1:] for r in totals.totals_with_subtotals(df, ["reach"]).collect()}
    assert got == {
        (None, "image", False, False, 1, None), ("a", "image", False, False, 1, 4.0), ("a", None, False, False, 1, 5.0),
        (None, None, False, True, 1, None), ("a", None, False, True, 2, 9.0),
        (None, "image", True, False, 1, None), (None, None, True, False, 1, 5.0),
        (None, None, True, True, 2, None),
    }


def test_weekly_turnover_after_an_unread_week(spark):
    # Weeks start on 4 and 11 December; the week of the 18th is unread.
    spans = {D(2017, 12, 5): (0, 30_000), D(2017, 12, 12): (20_000, 45_000), D(2017, 12, 14): (44_000, 60_000), D(2017, 12, 26): (0, 5)}
    rows = [spark.range(a, b).select(F.col("id").cast("string").alias("external_object_id"), F.lit(d).alias("stats_date")) for d, (a, b) in spans.items()]
    reads = rows[0].union(rows[0]).union(rows[1]).union(rows[2]).union(rows[3])
    got = stats.weekly_turnover(stats.daily_post_sketches(reads)).orderBy("week_start").collect()
    want = [(D(2017, 12, 4), 30_000, 30_000, 0), (D(2017, 12, 11), 40_000, 30_000, 20_000), (D(2017, 12, 25), 5, 5, 0)]
    for r, (week, *counts) in zip(got, want, strict=True):
        assert r.week_start == week
        assert [r.n_read, r.n_new, r.n_lapsed] == pytest.approx(counts, abs=0.05 * 60_000 * (counts[0] > 5), rel=0)
