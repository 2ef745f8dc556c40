"""Backfill of the latest reading per post and report day over the whole history.

Report days are processed in chunks of consecutive days.  Each chunk's rows are written with
dynamic partition overwrite, which replaces exactly that chunk's day partitions, and then the
chunk's days are recorded in a ledger.  A restart skips recorded days and redoes the rest;
a chunk interrupted before its ledger entry is rewritten whole, so no day is duplicated.
Ledger entries name the state of the input files, so once these change every day is redone.

A day's latest reading time may be matched by readings filed under other days.  Per chunk,
the range of the chunk's reading times is computed first (one global aggregate), and the
readings to match are limited to that time range, which reaches the Parquet scan as a pushed
filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import ntz_literal
from postpulse.operators import snapshots
from postpulse.plans.storage import Ledger, child, input_mark, overwrite_days, read_days_table
from postpulse.session import job_dir
from postpulse.sources import load_tables

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("external_object_id", T.StringType()),
        T.StructField("engagement", T.LongType()),
        T.StructField("saved", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("reach", T.LongType()),
        T.StructField("video_views", T.LongType()),
        T.StructField("stats_dt", T.DateType()),
    ]
)


def reading_spans(readings: DataFrame) -> dict[dt.date, tuple[dt.datetime, dt.datetime]]:
    """The first and last reading time of each report day present (one small row per calendar day)."""
    usable = snapshots.usable_readings(readings).groupBy("reading_dt")
    rows = usable.agg(F.min(snapshots.TS).alias("first"), F.max(snapshots.TS).alias("last")).collect()
    return {r["reading_dt"]: (r["first"], r["last"]) for r in sorted(rows)}


def chunk_rows(readings: DataFrame, chunk: list[dt.date], spans: dict[dt.date, tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Snapshot rows of the days of ``chunk``, matched to readings of every day that has some at the same times.

    Every latest time is one of the chunk's own reading times, so only days whose times overlap these are read.
    """
    first, last = min(spans[d][0] for d in chunk), max(spans[d][1] for d in chunk)
    days = [d for d, (lo, hi) in spans.items() if lo <= last and hi >= first]
    latest = snapshots.latest_reading_times(snapshots.usable_readings(readings, chunk[0], chunk[-1]))
    # An ingested table's own stats_dt would clash with the day taken from ``latest``.
    matched = snapshots.usable_readings(readings, days[0], days[-1]).drop("stats_dt")
    matched = matched.where(F.col(snapshots.TS).between(ntz_literal(first), ntz_literal(last)))
    return latest.join(matched, [snapshots.ID, snapshots.TS], "inner").select(*snapshots.SNAPSHOT_COLUMNS)


def backfill_snapshot(spark: SparkSession, readings: DataFrame, out_dir: str, chunk_days: int = 7) -> DataFrame:
    """Write the full-history snapshot under ``out_dir/snapshot``, partitioned by ``stats_dt``."""
    ledger = Ledger(spark, child(out_dir, "_ledger"))
    table = child(out_dir, "snapshot")
    mark = input_mark(readings)
    done = set(ledger.done())
    spans = reading_spans(readings)
    days = list(spans)
    pending = [d for d in days if f"{d} {mark}" not in done]
    written = read_days_table(spark, table, SNAPSHOT_SCHEMA)
    gone = sorted({r.stats_dt for r in written.select("stats_dt").distinct().collect()} - set(days))
    overwrite_days(spark.createDataFrame([], SNAPSHOT_SCHEMA), table, gone)
    for i in range(0, len(pending), chunk_days):
        chunk = pending[i : i + chunk_days]
        # Pending days may skip recorded ones; keep only the chunk's own days.
        overwrite_days(chunk_rows(readings, chunk, spans).where(F.col("stats_dt").isin(chunk)), table, chunk)
        ledger.record_many([(f"{d} {mark}", 0) for d in chunk])
    return read_days_table(spark, table, SNAPSHOT_SCHEMA)


def full_history_snapshot(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, chunk_days: int = 7
) -> DataFrame:
    """Latest reading per post and report day over every report day of ``post_stats``."""
    root = out_dir or job_dir(spark, "full_history_snapshot", tables_dir)
    return backfill_snapshot(spark, load_tables(spark, tables_dir).post_stats, root, chunk_days)


# Reference SQL (DuckDB dialect) over a view named post_stats: the snapshot over every report day.
FULL_HISTORY_SNAPSHOT_SQL = """
WITH r AS (
  SELECT *, CAST(stats_date AS DATE) AS reading_dt FROM post_stats
  WHERE external_object_id IS NOT NULL AND stats_ts IS NOT NULL AND stats_date IS NOT NULL
), latest AS (
  SELECT external_object_id, reading_dt AS stats_dt, max(stats_ts) AS latest_ts FROM r GROUP BY 1, 2
)
SELECT l.external_object_id, r.engagement, r.saved, r.impressions, r.reach, r.video_views, l.stats_dt
FROM latest l JOIN r ON r.external_object_id = l.external_object_id AND r.stats_ts = l.latest_ts"""
