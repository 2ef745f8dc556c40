"""Audits, reading cadence, weekly totals and growth; the expected rows are worked out by hand."""

from __future__ import annotations

from postpulse.operators import catalog, quality, stats, totals
from tests.fixtures import D, frames, ts


def test_late_readings_per_day(spark):
    got = {r.stats_dt.day: tuple(r)[1:] for r in quality.late_reading_profile(frames(spark)[0]).collect()}
    assert got == {
        4: (1, 0, 0, 0, None),
        5: (2, 0, 0, 0, None),
        14: (1, 0, 0, 0, None),
        15: (5, 1, 0, 0, None),
        16: (1, 0, 1, 0, 1),
        17: (1, 0, 0, 0, None),
        18: (2, 0, 1, 0, 1),
        19: (1, 0, 0, 0, None),
    }


def test_reading_cadence(spark):
    rows = quality.readings_per_post_day(frames(spark)[0]).collect()
    got = {(r.external_object_id, r.stats_dt.day): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows) == 11
    assert got["p1", 5] == (2, 2, ts("2017-12-05 08:00:00"), ts("2017-12-05 20:00:00"), 1)
    assert got["p2", 15] == (2, 1, ts("2017-12-15 21:00:00"), ts("2017-12-15 21:00:00"), 2)
    assert got["p4", 15] == (1, 0, None, None, 0)


def test_growth_from_first_to_last_known_total(spark):
    rows = [(D(2017, 12, 5), 2.0, 0.0), (D(2017, 12, 6), None, 3.0), (D(2017, 12, 7), 5.0, None)]
    daily = spark.createDataFrame(rows, "stats_dt date, total_reach double, total_saved double")
    got = sorted(map(tuple, stats.range_growth(daily, ["total_reach", "total_saved"]).collect()))
    assert got == [
        ("total_reach", D(2017, 12, 5), D(2017, 12, 7), 2.0, 5.0, 2.5),
        ("total_saved", D(2017, 12, 5), D(2017, 12, 6), 0.0, 3.0, None),
    ]


def test_weeks_start_on_monday_and_keep_missing_totals(spark):
    rows = [
        (D(2017, 12, 10), "N", 1.0),
        (D(2017, 12, 11), "N", 2.0),
        (D(2017, 12, 12), "N", 3.0),
        (None, "N", None),
        (D(2017, 12, 11), "M", None),
        (D(2017, 12, 12), "M", 4.0),
    ]
    daily = spark.createDataFrame(rows, "stats_dt date, display_name string, total_reach double")
    got = {(r.week_start.day, r.display_name): (r.n_days, r.total_reach) for r in totals.weekly_totals(daily, totals=["total_reach"]).collect()}
    assert got == {(4, "N"): (1, 1.0), (11, "N"): (2, 5.0), (11, "M"): (2, None)}


def test_reasons_for_missing_the_catalog(spark):
    _, posts, accounts, types = frames(spark)
    got = {r.reason: (r.n_rows, r.n_posts) for r in catalog.catalog_exclusions(posts, accounts, types, 1).collect()}
    assert got == {"included": (4, 4), "account_platform": (1, 1), "post_platform": (1, 1), "no_type": (1, 1)}


def test_posts_with_several_catalog_rows(spark):
    rows = [("a", "N", "image"), ("a", "M", "image"), ("a", "M", "image"), ("b", "N", "image")]
    got = catalog.catalog_fanout_audit(spark.createDataFrame(rows, "external_id string, display_name string, name string"))
    assert [tuple(r) for r in got.collect()] == [("a", 3, 2, 1)]
