"""Written, resumable, incremental and streaming jobs."""

from __future__ import annotations

import os
import posixpath
from collections import Counter

import pytest

from postpulse.operators import quality, snapshots, totals
from postpulse.plans import backfill, ingest, refresh, reports, storage
from postpulse.plans.snapshot_store import SnapshotStore
from tests.compare import assert_same_rows
from tests.fixtures import END, START, D, frames


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


def test_ingest_is_idempotent_and_complete(spark, sf001, scratch):
    first = rows(ingest.ingest_post_stats(spark, sf001, scratch))
    again = ingest.ingest_post_stats(spark, sf001, scratch)
    assert rows(again) == first
    assert_same_rows(again, sf001, ingest.INGEST_POST_STATS_SQL)
    quarantined = ingest.read_quarantine(spark, scratch)
    raw = spark.read.parquet(posixpath.join(sf001, "post_stats.parquet"))
    assert again.count() + quarantined.count() == raw.count()
    assert quarantined.where("external_object_id IS NOT NULL AND stats_date IS NOT NULL AND stats_ts IS NOT NULL").count() == 0


def test_ingest_dimensions_profile(spark, sf001, scratch):
    assert_same_rows(ingest.ingest_dimensions(spark, sf001, scratch), sf001, ingest.INGEST_DIMENSIONS_SQL)


def test_snapshot_reads_ingested_partitions(spark, sf001, scratch):
    readings = ingest.ingest_post_stats(spark, sf001, scratch)
    snap = snapshots.latest_daily_snapshot(readings, START, END)
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(stats_dt" in plan
    from postpulse.plans.daily import LATEST_DAILY_SNAPSHOT_SQL

    assert_same_rows(snap, sf001, LATEST_DAILY_SNAPSHOT_SQL)


def test_report_suite_resumes_after_a_stop(spark, sf001, scratch, monkeypatch):
    clean = rows(reports.run_report_suite(spark, sf001, posixpath.join(scratch, "clean")))
    calls = {"n": 0}
    real = reports.overwrite_table

    def stop_after_three(df, path, partition_by=()):
        calls["n"] += 1
        if calls["n"] > 3:
            raise RuntimeError("stopped")
        real(df, path, partition_by)

    monkeypatch.setattr(reports, "overwrite_table", stop_after_three)
    with pytest.raises(RuntimeError):
        reports.run_report_suite(spark, sf001, posixpath.join(scratch, "resumed"))
    monkeypatch.setattr(reports, "overwrite_table", real)
    resumed = reports.run_report_suite(spark, sf001, posixpath.join(scratch, "resumed"))
    assert rows(resumed) == clean
    key = reports.params_key(reports.DEFAULT_PARAMS)
    for name in reports.SUITE_OUTPUTS:
        a = spark.read.parquet(posixpath.join(scratch, "clean", f"params={key}", name))
        b = spark.read.parquet(posixpath.join(scratch, "resumed", f"params={key}", name))
        assert rows(a) == rows(b)


def test_backfill_resumes_without_duplicates(spark, sf001, scratch, monkeypatch):
    real = backfill.overwrite_days
    calls = {"n": 0}

    def stop_after_two(df, path, days, day_column="stats_dt"):
        calls["n"] += 1
        if calls["n"] > 2:
            raise RuntimeError("stopped")
        real(df, path, days, day_column)

    monkeypatch.setattr(backfill, "overwrite_days", stop_after_two)
    with pytest.raises(RuntimeError):
        backfill.full_history_snapshot(spark, sf001, scratch, chunk_days=5)
    monkeypatch.setattr(backfill, "overwrite_days", real)
    result = backfill.full_history_snapshot(spark, sf001, scratch, chunk_days=5)
    assert_same_rows(result, sf001, backfill.FULL_HISTORY_SNAPSHOT_SQL)


def _fixture_batches(spark):
    ps = frames(spark)[0]
    return [
        ("a", ps.where("stats_ts < '2017-12-15 00:00:00'")),
        ("b", ps.where("stats_ts >= '2017-12-15 00:00:00' AND stats_ts < '2017-12-17 00:00:00'")),
        ("c", ps.where("stats_ts >= '2017-12-17 00:00:00' OR stats_ts IS NULL")),
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_store_equals_batch_snapshot_in_any_order(spark, scratch, order):
    ps = frames(spark)[0]
    expected = rows(snapshots.latest_daily_snapshot(ps, START, END))
    store = SnapshotStore(spark, scratch, START, END)
    batches = _fixture_batches(spark)
    for i in order:
        store.apply(batches[i][1], batches[i][0])
    assert rows(store.snapshot()) == expected
    store.apply(batches[order[0]][1], batches[order[0]][0])
    assert rows(store.snapshot()) == expected


def test_store_splits_a_reading_time_across_batches(spark, scratch):
    # Made-up readings: the 12-17 02:00 time filed under 12-16 arrives first, the same time
    # filed under 12-17 later; both days must end up with both readings.
    ps = frames(spark)[0]
    store = SnapshotStore(spark, scratch, START, END)
    first = "external_object_id = 'p3' AND stats_date = '2017-12-16 00:00:00'"
    store.apply(ps.where(first), "one")
    store.apply(ps.where(f"NOT ({first}) OR external_object_id IS NULL OR stats_date IS NULL"), "two")
    assert rows(store.snapshot()) == rows(snapshots.latest_daily_snapshot(ps, START, END))


def test_refreshed_totals_and_audit(spark, scratch):
    ps, posts, accounts, types = frames(spark)
    from postpulse.operators import catalog as cat

    catalog = cat.post_catalog(posts, accounts, types, 1)
    store = SnapshotStore(spark, posixpath.join(scratch, "store"), START, END)
    for key, batch in _fixture_batches(spark):
        days = store.apply(batch, key)
        refresh.refresh_daily_totals(store, days, posixpath.join(scratch, "daily"))
        refresh.refresh_account_totals(store, days, catalog, posixpath.join(scratch, "accounts"))
        refresh.refresh_duplicate_audit(store, days, posixpath.join(scratch, "audit"))
    snap = snapshots.latest_daily_snapshot(ps, START, END)
    assert rows(refresh.read_daily_totals(spark, posixpath.join(scratch, "daily"))) == rows(totals.daily_totals(snap))
    want_accounts = totals.account_daily_totals(cat.attach_accounts(snap, catalog))
    assert rows(refresh.read_account_totals(spark, posixpath.join(scratch, "accounts"))) == rows(want_accounts)
    assert rows(refresh.read_duplicate_audit(spark, posixpath.join(scratch, "audit"))) == rows(quality.duplicate_key_audit(snap))


def test_emptied_day_is_cleared(spark, scratch):
    path = posixpath.join(scratch, "t")
    df = spark.createDataFrame([("x", D(2017, 12, 5), 2)], "external_object_id string, stats_dt date, count bigint")
    storage.overwrite_days(df, path, [D(2017, 12, 5)])
    storage.overwrite_days(df.limit(0), path, [D(2017, 12, 5)])
    assert refresh.read_duplicate_audit(spark, path).count() == 0


def test_command_line_report_suite(spark, sf001, scratch, capsys):
    from postpulse import cli

    cli.main(["report-suite", "--tables", sf001, "--out", scratch, "--account", "Lumen & Fig"])
    out = capsys.readouterr().out
    for name in reports.SUITE_OUTPUTS:
        assert name in out
    counts = rows(reports.run_report_suite(spark, sf001, scratch))
    assert_same_rows(
        spark.createDataFrame(list(counts.elements()), "output_name string, n_rows bigint"),
        sf001,
        reports.REPORT_SUITE_RUN_SQL,
    )


def test_report_suite_over_ingested_readings(spark, sf001, scratch):
    ingest.ingest_post_stats(spark, sf001, posixpath.join(scratch, "tables"))
    readings = posixpath.join(scratch, "tables", "readings")
    from_raw = rows(reports.run_report_suite(spark, sf001, posixpath.join(scratch, "raw")))
    from_ingested = reports.run_report_suite(spark, sf001, posixpath.join(scratch, "ingested"), readings_path=readings)
    assert rows(from_ingested) == from_raw
    key = reports.params_key(reports.DEFAULT_PARAMS)
    for name in reports.SUITE_OUTPUTS:
        a = spark.read.parquet(posixpath.join(scratch, "raw", f"params={key}", name))
        b = spark.read.parquet(posixpath.join(scratch, "ingested", f"params={key}", name))
        assert rows(a) == rows(b)


def test_command_line_runs_one_job(spark, sf001, scratch):
    from postpulse import cli
    from postpulse.params import ReportParams
    from postpulse.plans import accounts, daily

    assert {"daily_totals", "account_daily_totals", "top_accounts_weekly_gains"} <= set(cli.jobs())
    out = posixpath.join(scratch, "gains")
    cli.main(["run", "top_accounts_weekly_gains", "--tables", sf001, "--out", out, "--start", "2017-12-10"])
    want = accounts.top_accounts_weekly_gains(spark, sf001, ReportParams(start=D(2017, 12, 10)))
    assert rows(spark.read.parquet(out)) == rows(want)
    out = posixpath.join(scratch, "cadence")
    cli.main(["run", "readings_per_post_day", "--tables", sf001, "--out", out])
    assert rows(spark.read.parquet(out)) == rows(daily.readings_per_post_day(spark, sf001))


def test_quality_report_writes_both_audits_from_one_snapshot(spark, sf001, scratch):
    profile = reports.snapshot_quality_report(spark, sf001, scratch)
    snap = snapshots.latest_daily_snapshot(
        reports.load_tables(spark, sf001).post_stats, reports.DEFAULT_PARAMS.start, reports.DEFAULT_PARAMS.end
    )
    assert rows(spark.read.parquet(posixpath.join(scratch, "snapshot"))) == rows(snap)
    assert rows(spark.read.parquet(posixpath.join(scratch, "duplicate_keys"))) == rows(quality.duplicate_key_audit(snap))
    assert rows(profile) == rows(quality.missing_value_profile(snap))


def test_unknown_account_gives_no_rows(spark, sf001):
    from postpulse.params import ReportParams
    from postpulse.plans import accounts

    # A made-up name that no account holds.
    params = ReportParams(account="No Such Account")
    assert accounts.account_series(spark, sf001, params).count() == 0
    assert accounts.account_trend_series(spark, sf001, params).count() == 0
    assert accounts.day_over_day(spark, sf001, params).count() == 0
