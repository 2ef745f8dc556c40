"""Written reports and the report suite.

Each report reads the four tables with their declared schemas, computes its result and
writes it as a Parquet table, then returns the written table.  Chart series are written in
chart order (series, then day).  Timestamps are UTC wall-clock
values held as ``TIMESTAMP_NTZ``, so days never depend on the session time zone.

The suite computes the latest daily snapshot once, writes it (a stored table both shares the
work between reports and cuts lineage, so a lost executor recomputes only from the stored
snapshot), then writes the daily trend, account totals, single-account trend and quality
reports.  A ledger records each finished output; a rerun after a stop skips those and
rewrites the rest, so nothing is duplicated.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import catalog as cat
from postpulse.operators import quality, reshape, series, snapshots, totals
from postpulse.params import DEFAULT_PARAMS, ReportParams
from postpulse.plans.accounts import ACCOUNT_DAILY_TOTALS_SQL, ACCOUNT_TREND_SERIES_SQL, one_account_totals
from postpulse.plans.daily import MISSING_VALUE_PROFILE_SQL, TREND_SERIES_SQL
from postpulse.plans.storage import child, input_mark, overwrite_table, Ledger
from postpulse.session import job_dir
from postpulse.sources import Tables, load_tables


def _write(df: DataFrame, path: str) -> DataFrame:
    overwrite_table(df, path)
    return df.sparkSession.read.parquet(path)


def daily_trend(snapshot: DataFrame, params: ReportParams) -> DataFrame:
    long = reshape.metrics_long(totals.daily_totals(snapshot), ["stats_dt"])
    return series.chart_order(series.trend_series(long, params.label_day))


def account_totals(t: Tables, snapshot: DataFrame, params: ReportParams) -> DataFrame:
    catalog = cat.post_catalog(t.posts, t.accounts, t.post_types, params.platform_id)
    return totals.account_daily_totals(cat.attach_accounts(snapshot, catalog))


def account_trend(account_totals_df: DataFrame, params: ReportParams) -> DataFrame:
    one = series.account_series(account_totals_df, params.account).where(F.col("stats_dt").isNotNull())
    long = reshape.metrics_long(one, ["stats_dt", "display_name"], list(totals.TOTALS))
    keys = ["display_name", "variable"]
    return series.chart_order(series.trend_series(long, params.label_day, keys), keys)


def _out(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None) -> str:
    return out_dir or job_dir(spark, job, tables_dir)


def daily_trend_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Latest daily snapshot -> daily totals -> chart series per metric and calendar day, written."""
    t = load_tables(spark, tables_dir)
    snap = snapshots.latest_daily_snapshot(t.post_stats, params.start, params.end)
    return _write(daily_trend(snap, params), child(_out(spark, "daily_trend_report", tables_dir, out_dir), "series"))


def account_totals_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Daily totals per account display name over catalogued posts, written."""
    t = load_tables(spark, tables_dir)
    snap = snapshots.latest_daily_snapshot(t.post_stats, params.start, params.end)
    path = child(_out(spark, "account_totals_report", tables_dir, out_dir), "totals")
    return _write(account_totals(t, snap, params), path)


def account_trend_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """One display name's daily totals as chart series per metric and calendar day, written."""
    t = load_tables(spark, tables_dir)
    path = child(_out(spark, "account_trend_report", tables_dir, out_dir), "series")
    return _write(account_trend(one_account_totals(t, params), params), path)


def snapshot_quality_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Writes the duplicate (post, day) audit and the missing-value profile; returns the profile.

    The snapshot is written once beside them and both audits read it back, so it is not
    computed twice.
    """
    t = load_tables(spark, tables_dir)
    root = _out(spark, "snapshot_quality_report", tables_dir, out_dir)
    snap = _write(snapshots.latest_daily_snapshot(t.post_stats, params.start, params.end), child(root, "snapshot"))
    overwrite_table(quality.duplicate_key_audit(snap), child(root, "duplicate_keys"))
    return _write(quality.missing_value_profile(snap), child(root, "missing_values"))


def params_key(params: ReportParams) -> str:
    text = f"{params.start}|{params.end}|{params.platform_id}|{params.account}|{params.label_day}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


SUITE_OUTPUTS = ("daily_trend_report", "account_totals_report", "account_trend_report", "snapshot_quality_report")


def run_report_suite(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    params: ReportParams = DEFAULT_PARAMS,
    readings_path: str | None = None,
) -> DataFrame:
    """Write the four reports for ``params`` under ``out_dir``; return ``output_name, n_rows``.

    Resumable: finished outputs are listed in ``out_dir/_ledger`` and skipped by a rerun, as long
    as the input files stay the same; once they change, every output is written anew.
    ``readings_path`` names an ingested, day-partitioned readings table to read instead of
    the raw export (see :mod:`postpulse.plans.ingest`); only the range's partitions are read.
    """
    root = child(out_dir, f"params={params_key(params)}")
    ledger = Ledger(spark, child(root, "_ledger"))
    t = load_tables(spark, tables_dir, readings_path)
    mark = input_mark(t.post_stats, t.posts, t.accounts, t.post_types)
    done = ledger.done()

    snap_path = child(root, "snapshot")
    if f"snapshot {mark}" not in done:
        overwrite_table(snapshots.latest_daily_snapshot(t.post_stats, params.start, params.end), snap_path)
        ledger.record(f"snapshot {mark}", spark.read.parquet(snap_path).count())
    snap = spark.read.parquet(snap_path)

    for name in SUITE_OUTPUTS:
        if f"{name} {mark}" in done:
            continue
        if name == "daily_trend_report":
            result = daily_trend(snap, params)
        elif name == "account_totals_report":
            result = account_totals(t, snap, params)
        elif name == "account_trend_report":
            # Account totals are written before this step, so the trend reads them back.
            result = account_trend(spark.read.parquet(child(root, "account_totals_report")), params)
        else:
            overwrite_table(quality.duplicate_key_audit(snap), child(root, "duplicate_key_audit"))
            result = quality.missing_value_profile(snap)
        path = child(root, name)
        overwrite_table(result, path)
        ledger.record(f"{name} {mark}", spark.read.parquet(path).count())
    counts = ledger.done()
    return spark.createDataFrame(
        [(name, counts[f"{name} {mark}"]) for name in SUITE_OUTPUTS], "output_name string, n_rows bigint"
    )


def report_suite_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report suite for the standard parameters, written under the shared folder."""
    return run_report_suite(spark, tables_dir, _out(spark, "report_suite_run", tables_dir, out_dir), DEFAULT_PARAMS)


# Reference SQL (DuckDB dialect) for the written reports with the standard parameters.
DAILY_TREND_REPORT_SQL = TREND_SERIES_SQL
ACCOUNT_TOTALS_REPORT_SQL = ACCOUNT_DAILY_TOTALS_SQL
ACCOUNT_TREND_REPORT_SQL = ACCOUNT_TREND_SERIES_SQL
SNAPSHOT_QUALITY_REPORT_SQL = MISSING_VALUE_PROFILE_SQL
REPORT_SUITE_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS n_rows FROM ({sql})"
    for name, sql in (
        ("daily_trend_report", DAILY_TREND_REPORT_SQL),
        ("account_totals_report", ACCOUNT_TOTALS_REPORT_SQL),
        ("account_trend_report", ACCOUNT_TREND_REPORT_SQL),
        ("snapshot_quality_report", SNAPSHOT_QUALITY_REPORT_SQL),
    )
)
