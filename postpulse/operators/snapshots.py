"""Latest reading per post and report day.

A post is read several times a day and every reading is filed under a report day
(``stats_date``).  The snapshot of a day keeps, for each post, the readings that carry the
greatest reading time (``stats_ts``) among that day's readings.  Two properties matter:

* ties survive: every reading with the greatest time is kept, so tied and repeated readings
  are all summed by the totals downstream;
* the match back to the readings is on post and reading time only, so a reading time filed
  under two days in the range brings both readings to each day for which it is the latest.

Plan: filter the range on the raw timestamp (pushed to the scan), aggregate ``max(stats_ts)``
per (post, day) with a map-side partial aggregate, and join the result back to the filtered
readings on (post, reading time).  The join key includes the reading time, so even a post
holding a large share of all readings hashes over many shuffle partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import in_day_range, report_day

ID = "external_object_id"
TS = "stats_ts"
METRICS = ("engagement", "impressions", "reach", "saved")
READING_METRICS = ("engagement", "saved", "impressions", "reach", "video_views")
SNAPSHOT_COLUMNS = (ID, *READING_METRICS, "stats_dt")


def _day_column(readings: DataFrame) -> Column:
    # An ingested readings table carries its report day as the partition column ``stats_dt``;
    # filtering on it prunes whole partitions.  Raw exports derive the day from stats_date.
    if "stats_dt" in readings.columns:
        return F.col("stats_dt")
    return report_day("stats_date")


def _day_filter(readings: DataFrame, start: dt.date | None, end: dt.date | None) -> Column:
    if "stats_dt" in readings.columns:
        cond = F.col("stats_dt").isNotNull()
        if start is not None:
            cond = cond & (F.col("stats_dt") >= F.lit(start))
        if end is not None:
            cond = cond & (F.col("stats_dt") <= F.lit(end))
        return cond
    return in_day_range("stats_date", start, end)


def usable_readings(readings: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Readings that can enter a snapshot: id, report day and reading time present, day in range.

    Adds ``reading_dt``, the report day the reading is filed under.
    """
    day = _day_column(readings)
    return (
        readings.where(F.col(ID).isNotNull() & F.col(TS).isNotNull() & _day_filter(readings, start, end))
        .withColumn("reading_dt", day)
    )


def latest_reading_times(readings: DataFrame) -> DataFrame:
    """(post, day, latest reading time) over readings prepared by :func:`usable_readings`."""
    return readings.groupBy(ID, F.col("reading_dt").alias("stats_dt")).agg(F.max(TS).alias(TS))


def snapshot_rows(
    readings: DataFrame,
    key_start: dt.date | None,
    key_end: dt.date | None,
    read_start: dt.date | None = None,
    read_end: dt.date | None = None,
) -> DataFrame:
    """Snapshot rows for the days ``key_start..key_end`` matched to readings of ``read_start..read_end``.

    The latest time of a day depends only on that day's readings; the second range limits
    which readings may be matched back.  Both default to the same range.  The result keeps
    ``stats_ts`` and ``reading_dt`` beside the snapshot columns.
    """
    if read_start is None and read_end is None:
        read_start, read_end = key_start, key_end
    matched = usable_readings(readings, read_start, read_end)
    if (key_start, key_end) == (read_start, read_end):
        keyed = matched
    else:
        keyed = usable_readings(readings, key_start, key_end)
    latest = latest_reading_times(keyed)
    # An ingested table's own stats_dt would clash with the key day taken from ``latest``.
    if "stats_dt" in matched.columns:
        matched = matched.drop("stats_dt")
    return latest.join(matched, [ID, TS], "inner")


def latest_daily_snapshot(post_stats: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """For each post and report day in ``start..end``, the readings carrying that day's latest time.

    Returns ``external_object_id, engagement, saved, impressions, reach, video_views, stats_dt``.
    Ties and repeated rows are kept; readings with a null id, day or time never appear; ids
    compare exactly.  ``None`` bounds give the full history.
    """
    return snapshot_rows(post_stats, start, end).select(*SNAPSHOT_COLUMNS)


def unique_daily_reading(post_stats: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Exactly one latest reading per (post, report day).

    Among a day's readings with the greatest time, the one with the greatest
    (engagement, saved, impressions, reach, video_views) is taken, all values from the same
    reading.  The choice is a pure function of the data, so it does not depend on partitioning.
    One aggregate with a partial map-side step; no join is needed because a reading filed
    under the day itself is always among the day's latest readings.
    """
    best = F.max(F.struct(F.col(TS), *[F.col(m) for m in READING_METRICS])).alias("best")
    return (
        usable_readings(post_stats, start, end)
        .groupBy(ID, F.col("reading_dt").alias("stats_dt"))
        .agg(best)
        .select(ID, "stats_dt", *[F.col(f"best.{m}").alias(m) for m in READING_METRICS])
    )


def range_dependent_snapshots(
    post_stats: DataFrame,
    first: tuple[dt.date, dt.date],
    second: tuple[dt.date, dt.date],
) -> DataFrame:
    """(post, day) keys of the overlapping days whose snapshot rows differ between two ranges.

    The latest time of a day is the same under both ranges; only the readings that may be
    matched back differ.  So the days of the overlap are keyed once, matched to readings of
    the union of both ranges, and each match is tagged with the ranges that admit it.  Two
    aggregates then compare the multisets, without a join between the two snapshots.
    """
    lo, hi = max(first[0], second[0]), min(first[1], second[1])
    union_lo, union_hi = min(first[0], second[0]), max(first[1], second[1])
    rows = snapshot_rows(post_stats, lo, hi, union_lo, union_hi)
    in_first = F.col("reading_dt").between(F.lit(first[0]), F.lit(first[1]))
    in_second = F.col("reading_dt").between(F.lit(second[0]), F.lit(second[1]))
    per_row = rows.groupBy(ID, "stats_dt", *READING_METRICS).agg(
        F.count_if(in_first).alias("n_a"), F.count_if(in_second).alias("n_b")
    )
    return (
        per_row.groupBy(ID, "stats_dt")
        .agg(
            F.sum("n_a").alias("rows_a"),
            F.sum("n_b").alias("rows_b"),
            F.bool_or(F.col("n_a") != F.col("n_b")).alias("differs"),
        )
        .where("differs")
        .select(ID, "stats_dt", "rows_a", "rows_b")
    )


# The snapshot in Spark SQL over a ``post_stats`` view, with named parameters ``:start`` and
# ``:end`` (dates).  Same plan as :func:`latest_daily_snapshot`: the day range is written as a
# timestamp range so it reaches the scan.
LATEST_DAILY_SNAPSHOT_SPARK_SQL = """
WITH readings AS (
  SELECT *, to_date(stats_date) AS reading_dt FROM post_stats
  WHERE external_object_id IS NOT NULL AND stats_ts IS NOT NULL
    AND stats_date >= CAST(:start AS TIMESTAMP_NTZ)
    AND stats_date < CAST(date_add(:end, 1) AS TIMESTAMP_NTZ)
), latest AS (
  SELECT external_object_id, reading_dt AS stats_dt, max(stats_ts) AS latest_ts
  FROM readings GROUP BY external_object_id, reading_dt
)
SELECT l.external_object_id, r.engagement, r.saved, r.impressions, r.reach, r.video_views, l.stats_dt
FROM latest l JOIN readings r ON r.external_object_id = l.external_object_id AND r.stats_ts = l.latest_ts
"""


def latest_daily_snapshot_sql(spark, start: dt.date, end: dt.date) -> DataFrame:
    """:func:`latest_daily_snapshot` through ``spark.sql`` over a registered ``post_stats`` view."""
    return spark.sql(LATEST_DAILY_SNAPSHOT_SPARK_SQL, args={"start": start, "end": end})
