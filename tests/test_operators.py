"""Operator semantics on the hand-built fixture, with expected rows worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest

from postpulse.operators import catalog as cat
from postpulse.operators import quality, reshape, series, snapshots, stats, totals
from tests.fixtures import END, LABEL, START, D, frames


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


@pytest.fixture(scope="module")
def snap(tables):
    return snapshots.latest_daily_snapshot(tables[0], START, END)


@pytest.fixture(scope="module")
def enriched(tables, snap):
    ps, posts, accounts, types = tables
    return cat.attach_accounts(snap, cat.post_catalog(posts, accounts, types, 1))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_snapshot_keeps_ties_and_cross_day_readings(snap):
    assert snap.columns == ["external_object_id", "engagement", "saved", "impressions", "reach", "video_views", "stats_dt"]
    want = Counter(
        [
            ("p1", 3, 1, 30, 15, None, D(2017, 12, 5)),
            ("p1", 10, 2, 100, 50, None, D(2017, 12, 14)),
            ("p1", 12, 3, 200, 80, None, D(2017, 12, 15)),
            ("p2", 5, 1, 50, 25, 40, D(2017, 12, 15)),
            ("p2", 6, 1, 60, 30, 45, D(2017, 12, 15)),
            ("p3", 7, 2, 70, 35, None, D(2017, 12, 16)),
            ("p3", 8, 2, 80, 40, None, D(2017, 12, 16)),
            ("p3", 7, 2, 70, 35, None, D(2017, 12, 17)),
            ("p3", 8, 2, 80, 40, None, D(2017, 12, 17)),
            ("p3", 9, None, 2000000000, 45, None, D(2017, 12, 18)),
            ("p9", 1, 4, 2000000000, 5, None, D(2017, 12, 18)),
        ]
    )
    assert rows(snap) == want


def test_second_range_moves_the_window(tables):
    snap2 = snapshots.latest_daily_snapshot(tables[0], D(2017, 12, 10), D(2017, 12, 24))
    days = Counter(r.stats_dt for r in snap2.collect())
    assert snap2.count() == 11
    assert D(2017, 12, 5) not in days and days[D(2017, 12, 19)] == 1


def test_duplicate_key_audit(snap):
    want = Counter([("p2", D(2017, 12, 15), 2), ("p3", D(2017, 12, 16), 2), ("p3", D(2017, 12, 17), 2)])
    assert rows(quality.duplicate_key_audit(snap)) == want


def test_missing_value_profile(snap):
    got = dict((r.column_name, r.n_missing) for r in quality.missing_value_profile(snap).collect())
    assert got == {
        "external_object_id": 0,
        "engagement": 0,
        "saved": 1,
        "impressions": 0,
        "reach": 0,
        "video_views": 9,
        "stats_dt": 0,
    }


def test_missing_value_profile_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "c")], "x double, s string")
    got = dict((r.column_name, r.n_missing) for r in quality.missing_value_profile(df).collect())
    assert got == {"x": 2, "s": 1}


def test_daily_totals_propagate_nulls(snap):
    want = Counter(
        [
            (D(2017, 12, 5), 3.0, 30.0, 15.0, 1.0),
            (D(2017, 12, 14), 10.0, 100.0, 50.0, 2.0),
            (D(2017, 12, 15), 23.0, 310.0, 135.0, 5.0),
            (D(2017, 12, 16), 15.0, 150.0, 75.0, 4.0),
            (D(2017, 12, 17), 15.0, 150.0, 75.0, 4.0),
            (D(2017, 12, 18), 10.0, 4000000000.0, 50.0, None),
        ]
    )
    assert rows(totals.daily_totals(snap)) == want
    skip = {r.stats_dt: r.total_saved for r in totals.daily_totals(snap, skip_nulls=True).collect()}
    assert skip[D(2017, 12, 18)] == 4.0


def test_long_form_keeps_nulls(snap):
    long = reshape.metrics_long(totals.daily_totals(snap), ["stats_dt"])
    values = [r.value for r in long.collect()]
    assert len(values) == 24 and values.count(None) == 1


def test_trend_series_tells_absent_days_from_nulls(snap):
    long = reshape.metrics_long(totals.daily_totals(snap), ["stats_dt"])
    trend = series.trend_series(long, LABEL).collect()
    assert len(trend) == 56
    assert sum(r.has_row for r in trend) == 24
    labelled = [r for r in trend if r.label is not None]
    assert len(labelled) == 4 and {r.day_label for r in labelled} == {"Dec 15"}
    assert all(r.value is None for r in trend if not r.has_row)


def test_post_catalog(tables):
    ps, posts, accounts, types = tables
    got = rows(cat.post_catalog(posts, accounts, types, 1).select("external_id", "display_name", "name"))
    assert got == Counter([("p1", "Alpha", "image"), ("p2", "Alpha", "video"), ("p3", "Beta", "image"), ("p4", "Alpha", "image")])


def test_attach_accounts_keeps_catalog_side(enriched):
    got = enriched.collect()
    assert len(got) == 11
    assert not [r for r in got if r.external_object_id == "p9"]
    p4 = [r for r in got if r.external_object_id == "p4"]
    assert len(p4) == 1 and p4[0].stats_dt is None and p4[0].engagement is None


def test_account_daily_totals(enriched):
    want = Counter(
        [
            (D(2017, 12, 5), "Alpha", 3.0, 30.0, 15.0, 1.0),
            (D(2017, 12, 14), "Alpha", 10.0, 100.0, 50.0, 2.0),
            (D(2017, 12, 15), "Alpha", 23.0, 310.0, 135.0, 5.0),
            (None, "Alpha", None, None, None, None),
            (D(2017, 12, 16), "Beta", 15.0, 150.0, 75.0, 4.0),
            (D(2017, 12, 17), "Beta", 15.0, 150.0, 75.0, 4.0),
            (D(2017, 12, 18), "Beta", 9.0, 2000000000.0, 45.0, None),
        ]
    )
    assert rows(totals.account_daily_totals(enriched)) == want


def test_account_series_and_long_form(enriched):
    one = series.account_series(totals.account_daily_totals(enriched), "Alpha")
    got = {r.stats_dt: r for r in one.collect()}
    assert len(got) == 4 and got[D(2017, 12, 15)].end_date == D(2017, 12, 14)
    long6 = reshape.account_metrics_long(one).collect()
    assert len(long6) == 24
    dates = {r.variable: r.value for r in long6 if r.stats_dt == D(2017, 12, 15)}
    assert dates["start_date"] == 17515.0 and dates["end_date"] == 17514.0


def test_account_trend_series(enriched):
    one = series.account_series(totals.account_daily_totals(enriched), "Alpha")
    long = reshape.metrics_long(one, ["stats_dt", "display_name"], list(totals.TOTALS))
    trend = series.trend_series(long, LABEL, ["display_name", "variable"]).collect()
    assert len(trend) == 44
    assert sum(r.has_row for r in trend) == 12
    assert len([r for r in trend if r.label]) == 4


def test_day_over_day_needs_consecutive_days(enriched):
    one = series.account_series(totals.account_daily_totals(enriched), "Alpha")
    long = reshape.metrics_long(one, ["stats_dt", "display_name"], list(totals.TOTALS))
    got = rows(series.day_over_day(long))
    want = Counter(
        [
            ("Alpha", "total_engagement", D(2017, 12, 15), 23.0, D(2017, 12, 14), 10.0),
            ("Alpha", "total_impressions", D(2017, 12, 15), 310.0, D(2017, 12, 14), 100.0),
            ("Alpha", "total_reach", D(2017, 12, 15), 135.0, D(2017, 12, 14), 50.0),
            ("Alpha", "total_saved", D(2017, 12, 15), 5.0, D(2017, 12, 14), 2.0),
        ]
    )
    assert got == want


def test_empty_readings(spark, tables):
    ps, posts, accounts, types = tables
    empty = snapshots.latest_daily_snapshot(ps.limit(0), START, END)
    assert empty.count() == 0
    assert totals.daily_totals(empty).count() == 0
    profile = quality.missing_value_profile(empty).collect()
    assert len(profile) == 7 and all(r.n_missing == 0 for r in profile)
    acct = totals.account_daily_totals(cat.attach_accounts(empty, cat.post_catalog(posts, accounts, types, 1)))
    assert rows(acct.select("stats_dt", "display_name")) == Counter([(None, "Alpha"), (None, "Beta")])


def test_unique_daily_reading_is_one_of_the_latest(snap, tables):
    uniq = snapshots.unique_daily_reading(tables[0], START, END)
    got = {(r.external_object_id, r.stats_dt): r for r in uniq.collect()}
    keys = {(r.external_object_id, r.stats_dt) for r in snap.collect()}
    assert set(got) == keys
    latest = {}
    for r in snap.collect():
        latest.setdefault((r.external_object_id, r.stats_dt), set()).add(
            (r.engagement, r.saved, r.impressions, r.reach, r.video_views)
        )
    for key, r in got.items():
        assert (r.engagement, r.saved, r.impressions, r.reach, r.video_views) in latest[key]


def test_range_dependent_snapshots(spark):
    # Made-up readings: one reading time filed under 12-12 and under 12-20; only the second
    # range admits the 12-20 reading, so 12-12 differs between the ranges.
    from tests.fixtures import ts
    from postpulse.sources.schemas import POST_STATS_SCHEMA

    data = [
        ("q", ts("2017-12-12 00:00:00"), ts("2017-12-12 10:00:00"), 1, 1, 1, 1, None),
        ("q", ts("2017-12-20 00:00:00"), ts("2017-12-12 10:00:00"), 2, 2, 2, 2, None),
        ("r", ts("2017-12-12 00:00:00"), ts("2017-12-12 10:00:00"), 1, 1, 1, 1, None),
    ]
    df = spark.createDataFrame(data, POST_STATS_SCHEMA)
    got = rows(snapshots.range_dependent_snapshots(df, (D(2017, 12, 5), D(2017, 12, 18)), (D(2017, 12, 10), D(2017, 12, 24))))
    assert got == Counter([("q", D(2017, 12, 12), 1, 2)])


def test_correlation_is_null_for_constant_series(spark):
    df = spark.createDataFrame(
        [(D(2017, 12, 5), 1.0, 2.0, 5.0, 1.0), (D(2017, 12, 6), 2.0, 4.0, 5.0, None), (D(2017, 12, 7), 3.0, 7.0, 5.0, 2.0)],
        "stats_dt date, total_engagement double, total_impressions double, total_reach double, total_saved double",
    )
    got = {(r.variable_a, r.variable_b): (r.n_days, r.correlation) for r in stats.metric_correlation(df).collect()}
    assert len(got) == 6
    assert got[("total_engagement", "total_reach")] == (3, None)
    assert got[("total_engagement", "total_saved")][0] == 2
    assert got[("total_engagement", "total_impressions")][1] == pytest.approx(0.9933992677987828)


def test_top_ranked_keeps_ties(spark):
    df = spark.createDataFrame(
        [("w", n, v) for n, v in [("a", 9.0), ("b", 8.0), ("c", 8.0), ("d", 7.0), ("e", 6.0), ("f", 6.0), ("g", 5.0)]]
        + [("w", None, 100.0), ("w", "h", None)],
        "week string, display_name string, value double",
    )
    got = {r.display_name: r["rank"] for r in stats.top_ranked(df, ["week"], 5).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4, "e": 5, "f": 5}


def test_text_metrics_are_parsed(spark):
    # Made-up readings with metrics stored as text, one of them not a number.
    df = spark.createDataFrame(
        [(D(2017, 12, 5), "1", "10", "5", "1"), (D(2017, 12, 5), "2", "x", "5", "1")],
        "stats_dt date, engagement string, impressions string, reach string, saved string",
    )
    got = totals.daily_totals(df).collect()[0]
    assert (got.total_engagement, got.total_impressions, got.total_reach) == (3.0, None, 10.0)


def test_repeated_dimension_keys_multiply_catalog_rows(spark, tables):
    ps, posts, accounts, types = tables
    doubled_accounts = accounts.unionByName(spark.createDataFrame([(1, "Alpha2", 1)], accounts.schema))
    doubled_types = types.unionByName(spark.createDataFrame([(1, "Image")], types.schema))
    got = rows(cat.post_catalog(posts, doubled_accounts, doubled_types, 1).where("external_id = 'p1'").select("display_name", "name"))
    assert got == Counter([("Alpha", "image"), ("Alpha", "Image"), ("Alpha2", "image"), ("Alpha2", "Image")])


def test_sql_form_of_the_snapshot(spark, tables, snap):
    tables[0].createOrReplaceTempView("post_stats")
    got = snapshots.latest_daily_snapshot_sql(spark, START, END)
    assert rows(got) == rows(snap)


def test_account_daily_increments(tables):
    ps, posts, accounts, types = tables
    increments = series.daily_increments(snapshots.unique_daily_reading(ps, START, END))
    got = totals.account_daily_increments(increments, cat.post_catalog(posts, accounts, types, 1))
    assert got.columns == [
        "stats_dt", "display_name", "n_posts", "engagement_change", "impressions_change",
        "reach_change", "saved_change", "video_views_change",
    ]
    # p1's first day follows a gap, p2 and p9 have one day each, and p9 is not catalogued; p3's
    # reading filed under the 16th is its own, and its missing saves on the 18th add nothing.
    assert rows(got) == Counter(
        [
            (D(2017, 12, 15), "Alpha", 1, 2, 100, 30, 1, None),
            (D(2017, 12, 17), "Beta", 1, 1, 10, 5, 0, None),
            (D(2017, 12, 18), "Beta", 1, 1, 1999999920, 5, None, None),
        ]
    )


def test_weekly_gains_ranking(tables):
    ps, posts, accounts, types = tables
    increments = series.daily_increments(snapshots.unique_daily_reading(ps, START, END))
    daily = totals.account_daily_increments(increments, cat.post_catalog(posts, accounts, types, 1))
    gains = ("engagement_change", "impressions_change", "reach_change")
    weekly = totals.weekly_totals(daily, totals=gains, skip_nulls=True)
    got = stats.top_accounts_weekly(weekly, totals=gains)
    w1, w2 = D(2017, 12, 11), D(2017, 12, 18)
    assert rows(got) == Counter(
        [
            (w1, "engagement_change", "Alpha", 2, 1),
            (w1, "engagement_change", "Beta", 1, 2),
            (w1, "impressions_change", "Alpha", 100, 1),
            (w1, "impressions_change", "Beta", 10, 2),
            (w1, "reach_change", "Alpha", 30, 1),
            (w1, "reach_change", "Beta", 5, 2),
            (w2, "engagement_change", "Beta", 1, 1),
            (w2, "impressions_change", "Beta", 1999999920, 1),
            (w2, "reach_change", "Beta", 5, 1),
        ]
    )


def test_chart_order_sorts_series_then_day(snap):
    long = reshape.metrics_long(totals.daily_totals(snap), ["stats_dt"])
    got = [(r.variable, r.stats_dt) for r in series.chart_order(series.trend_series(long, LABEL)).collect()]
    assert got == sorted(got)
    assert len(got) == 4 * 14


def test_sketches_on_large_groups(spark):
    import math

    # Made-up snapshot rows spread over 40 partitions: one day with 300,000 skewed values
    # (a tenth of them missing) over 120,000 posts, and one day whose values are all missing.
    big = spark.range(0, 300_000, 1, 40).selectExpr(
        "CAST(id % 120000 AS STRING) AS external_object_id",
        "CASE WHEN id % 10 = 0 THEN NULL ELSE CAST(pmod(hash(id), 1000) * pmod(hash(id, 7), 1000) AS BIGINT) END"
        " AS engagement",
        "DATE'2017-12-05' AS stats_dt",
    )
    empty = spark.range(0, 50, 1, 5).selectExpr(
        "CAST(id AS STRING) AS external_object_id", "CAST(NULL AS BIGINT) AS engagement", "DATE'2017-12-06' AS stats_dt"
    )
    snap = big.unionByName(empty)
    got = {r.stats_dt: r for r in stats.approx_metric_quantiles_by_day(snap, ["engagement"]).collect()}
    values = sorted(r.engagement for r in big.where("engagement IS NOT NULL").collect())
    n = len(values)
    day = got[D(2017, 12, 5)]
    assert day.n_values == n
    for q, p in ((day.p50, 0.5), (day.p90, 0.9)):
        lo, hi = values.index(q) + 1, n - values[::-1].index(q)
        target = math.ceil(p * n)
        assert max(lo - target, target - hi, 0) <= 0.01 * n
    assert got[D(2017, 12, 6)].n_values == 0 and got[D(2017, 12, 6)].p50 is None

    estimates = {r.stats_dt: r.n_posts_estimate for r in stats.approx_distinct_posts_per_day(snap).collect()}
    assert abs(estimates[D(2017, 12, 5)] - 120_000) <= 0.05 * 120_000
    assert abs(estimates[D(2017, 12, 6)] - 50) <= 0.05 * 50


def test_post_type_daily_increments(tables):
    ps, posts, accounts, types = tables
    increments = series.daily_increments(snapshots.unique_daily_reading(ps, START, END))
    got = totals.post_type_daily_increments(increments, cat.post_catalog(posts, accounts, types, 1))
    assert got.columns[:3] == ["stats_dt", "name", "n_posts"]
    # The only video post, p2, has a single day, so no video row appears.
    assert rows(got) == Counter(
        [
            (D(2017, 12, 15), "image", 1, 2, 100, 30, 1, None),
            (D(2017, 12, 17), "image", 1, 1, 10, 5, 0, None),
            (D(2017, 12, 18), "image", 1, 1, 1999999920, 5, None, None),
        ]
    )
