"""Latest counters, growth, falls, unread days and scorecards; the expected rows are worked out by hand."""

from __future__ import annotations

from postpulse.operators import catalog, counters
from postpulse.operators.snapshots import usable_readings
from tests.fixtures import END, START, D, frames, ts

READING = "external_object_id string, stats_ts timestamp_ntz, engagement bigint, reach bigint"


def test_falls_are_counted_within_and_between_hours(spark):
    rows = [
        ("a", ts("2017-12-05 08:00:00"), 10, None),
        ("a", ts("2017-12-05 08:30:00"), 7, 5),  # falls by 3
        ("a", ts("2017-12-05 08:30:00"), 6, 5),  # same time, smaller: not the value
        ("a", ts("2017-12-05 09:10:00"), None, 4),  # reach falls by 1 across the hour
        ("a", ts("2017-12-07 00:00:00"), 2, 4),  # falls by 5 across a day
        ("b", ts("2017-12-07 00:00:00"), 1, None),
        (None, ts("2017-12-07 01:00:00"), 0, 0),
        ("a", None, 0, 0),
    ]
    readings = spark.createDataFrame(rows + rows[:2], READING)
    got = {tuple(r) for r in counters.counter_drops(readings, ["engagement", "reach"]).collect()}
    assert got == {
        ("engagement", D(2017, 12, 5), 1, 1, 3),
        ("engagement", D(2017, 12, 7), 1, 1, 5),
        ("reach", D(2017, 12, 5), 1, 1, 1),
        ("reach", D(2017, 12, 7), 1, 0, None),
    }


def test_falls_shuffle_a_reading_once_for_all_metrics(spark):
    readings = spark.createDataFrame([("a", ts("2017-12-05 08:00:00"), 10, 5)], READING)
    plan = counters.counter_drops(readings, ["engagement", "reach"])._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_unread_days(spark):
    got = {tuple(r) for r in counters.reading_gaps(usable_readings(frames(spark)[0])).collect()}
    assert got == {("p1", D(2017, 12, 6), D(2017, 12, 13), 8), ("p1", D(2017, 12, 16), D(2017, 12, 18), 3)}


def test_top_posts_and_ages(spark):
    readings, *tables = frames(spark)
    posts = catalog.post_catalog(*tables, 1)
    top = counters.top_posts(usable_readings(readings, START, END), posts.union(posts), k=1)
    assert {tuple(r)[:4] for r in top.collect()} == {("Alpha", "p1", 1, 12), ("Beta", "p3", 1, 9)}
    ages = {(r.name, r.age_days): (r.n_posts, r.mean_engagement) for r in counters.growth_curve(usable_readings(readings), posts).collect()}
    assert ages["image", 4] == (1, 3.0) and ages["video", 0] == (1, 6.0) and ages["image", 0] == (1, 7.0)


def test_scorecard(spark):
    readings, *tables = frames(spark)
    posts = catalog.post_catalog(*tables, 1)
    kind = "account_id bigint, stats_date timestamp_ntz, stats_ts timestamp_ntz, followers bigint"
    day, early, late = ts("2017-12-18 00:00:00"), ts("2017-12-18 08:00:00"), ts("2017-12-18 20:00:00")
    read = spark.createDataFrame([(1, day, early, 9), (1, day, late, 4), (4, day, late, 2), (2, day, late, 0)], kind)
    followers = counters.followers_by_name(read, tables[1], 1)
    assert {tuple(r) for r in followers.collect()} == {("Alpha", D(2017, 12, 18), 6), ("Beta", D(2017, 12, 18), 0)}
    cards = {r.display_name: r for r in counters.scorecard(usable_readings(readings, START, END), posts, followers).collect()}
    assert (cards["Alpha"].n_posts, cards["Alpha"].total_engagement, cards["Alpha"].engagement_per_follower) == (3, 18.0, 3.0)
    assert (cards["Beta"].n_posts, cards["Beta"].total_saved, cards["Beta"].engagement_per_follower) == (1, None, None)
