"""Daily flow over the readings table: snapshot, audits, totals, reshaping, series, statistics.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``post_stats.parquet``,
``posts.parquet``, ``accounts.parquet`` and ``post_types.parquet``, and an optional
:class:`~postpulse.params.ReportParams`.  Jobs return lazy DataFrames; nothing is collected.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import quality, reshape, series, snapshots, stats, totals
from postpulse.params import DEFAULT_PARAMS, FIRST_WINDOW, SECOND_WINDOW, ReportParams
from postpulse.sources import load_tables


def _snapshot(spark: SparkSession, tables_dir: str, params: ReportParams) -> DataFrame:
    return snapshots.latest_daily_snapshot(load_tables(spark, tables_dir).post_stats, params.start, params.end)


def _daily(spark: SparkSession, tables_dir: str, params: ReportParams, skip_nulls: bool = False) -> DataFrame:
    return totals.daily_totals(_snapshot(spark, tables_dir, params), skip_nulls=skip_nulls)


def _daily_long(spark: SparkSession, tables_dir: str, params: ReportParams) -> DataFrame:
    return reshape.metrics_long(_daily(spark, tables_dir, params), ["stats_dt"])


def latest_daily_snapshot(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per post and report day in the window, the readings carrying the day's latest reading time."""
    return _snapshot(spark, tables_dir, params)


def latest_daily_snapshot_second_range(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """The latest daily snapshot over the later window used by the project's later reports."""
    return _snapshot(spark, tables_dir, params.with_window(*SECOND_WINDOW))


def unique_daily_reading(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Exactly one latest reading per post and report day, for consumers that need a unique key."""
    return snapshots.unique_daily_reading(load_tables(spark, tables_dir).post_stats, params.start, params.end)


def increments_in_range(post_stats: DataFrame, params: ReportParams) -> DataFrame:
    """Daily counter changes of the window's days; the day before is read too, for the first day's change."""
    before = params.start - datetime.timedelta(days=1)
    changes = series.daily_increments(snapshots.unique_daily_reading(post_stats, before, params.end))
    return changes.where(F.col("stats_dt") >= F.lit(params.start))


def post_daily_increments(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per post and day, the change of each counter since the previous day's latest reading.

    Readings are cumulative counters, so daily totals of them are not daily amounts; these
    changes are.  One latest reading per post and day is taken (see ``unique_daily_reading``).
    """
    return increments_in_range(load_tables(spark, tables_dir).post_stats, params)


def range_dependent_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and days whose snapshot rows differ between the two standard windows."""
    return snapshots.range_dependent_snapshots(load_tables(spark, tables_dir).post_stats, FIRST_WINDOW, SECOND_WINDOW)


def duplicate_key_audit(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """(post, day) keys holding more than one snapshot row, with their row count."""
    return quality.duplicate_key_audit(_snapshot(spark, tables_dir, params))


def missing_value_profile(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Missing values per column of the latest daily snapshot."""
    return quality.missing_value_profile(_snapshot(spark, tables_dir, params))


def late_reading_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report day over the whole table: readings, and those taken on a later or earlier day."""
    return quality.late_reading_profile(load_tables(spark, tables_dir).post_stats)


def readings_per_post_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading cadence per post and report day over the whole table."""
    return quality.readings_per_post_day(load_tables(spark, tables_dir).post_stats)


def daily_totals(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per day, totals of the four metrics over the snapshot; one missing value makes a total missing."""
    return _daily(spark, tables_dir, params)


def daily_totals_skip_nulls(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per day, totals of the four metrics over the snapshot, summing only the values present."""
    return _daily(spark, tables_dir, params, skip_nulls=True)


def post_daily_totals(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per post and day, the latest reading's metrics with tied readings summed as the totals count them."""
    return totals.post_daily_totals(_snapshot(spark, tables_dir, params))


def daily_totals_long(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The daily totals as one row per day and metric."""
    return _daily_long(spark, tables_dir, params)


def trend_series(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Chart data for the daily totals: a row per metric and calendar day, labelled on one day."""
    return series.trend_series(_daily_long(spark, tables_dir, params), params.label_day)


def daily_day_over_day(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Each day of the daily metric totals beside the previous calendar day's value."""
    return series.day_over_day(_daily_long(spark, tables_dir, params), ["variable"])


def metric_correlation(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Correlation across days of the daily totals, for each pair of metrics."""
    return stats.metric_correlation(_daily(spark, tables_dir, params))


def metric_trend_slope(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Least-squares daily trend of each metric's daily total over the window."""
    return stats.metric_trend_slope(_daily(spark, tables_dir, params), params.start)


def range_growth(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Each metric's first and last daily total in the window and their ratio."""
    return stats.range_growth(_daily(spark, tables_dir, params))


def approx_metric_quantiles_by_day(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Sketch-based median and 90th percentile of each metric across the day's snapshot rows."""
    return stats.approx_metric_quantiles_by_day(_snapshot(spark, tables_dir, params))


def approx_distinct_posts_per_day(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Sketch-based estimate of the distinct posts with a snapshot row on each day."""
    return stats.approx_distinct_posts_per_day(_snapshot(spark, tables_dir, params))


# Reference SQL (DuckDB dialect) over views named post_stats, posts, accounts and post_types,
# stating what the jobs above return for the default parameters.  Tests compare the jobs with it.


def snapshot_sql(start: str, end: str, name: str = "snapshot") -> str:
    """CTE text for the latest daily snapshot of ``start..end`` (ISO dates), ending in ``name``."""
    return f"""
WITH {name}_readings AS (
  SELECT *, CAST(stats_date AS DATE) AS reading_dt FROM post_stats
  WHERE external_object_id IS NOT NULL AND stats_ts IS NOT NULL
    AND CAST(stats_date AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
), {name}_latest AS (
  SELECT external_object_id, reading_dt AS stats_dt, max(stats_ts) AS latest_ts
  FROM {name}_readings GROUP BY external_object_id, reading_dt
), {name} AS (
  SELECT l.external_object_id, r.engagement, r.saved, r.impressions, r.reach, r.video_views, l.stats_dt
  FROM {name}_latest l JOIN {name}_readings r
    ON r.external_object_id = l.external_object_id AND r.stats_ts = l.latest_ts
)"""


SNAPSHOT_SQL = snapshot_sql("2017-12-05", "2017-12-18")


def _total(c: str, skip_nulls: bool = False) -> str:
    if skip_nulls:
        return f"CAST(sum({c}) AS DOUBLE) AS total_{c}"
    return f"CASE WHEN count({c}) = count(*) THEN CAST(sum({c}) AS DOUBLE) END AS total_{c}"


def totals_sql(source: str, keys: str, skip_nulls: bool = False) -> str:
    metrics = ", ".join(_total(m, skip_nulls) for m in ("engagement", "impressions", "reach", "saved"))
    return f"SELECT {keys}, {metrics} FROM {source} GROUP BY {keys}"


def long_sql(source: str, ids: str, measures: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT {ids}, '{m}' AS variable, CAST({m} AS DOUBLE) AS value FROM {source}" for m in measures
    )


TOTAL_NAMES = ("total_engagement", "total_impressions", "total_reach", "total_saved")
DAILY_TOTALS_CTE = SNAPSHOT_SQL + f", daily AS ({totals_sql('snapshot', 'stats_dt')})"
DAILY_LONG_CTE = DAILY_TOTALS_CTE + f", daily_long AS ({long_sql('daily', 'stats_dt', TOTAL_NAMES)})"


def trend_sql(long_cte: str, source: str, keys: str, label_day: str) -> str:
    """A row per series and calendar day between the series' first and last day."""
    on = " AND ".join(f"o.{k} IS NOT DISTINCT FROM c.{k}" for k in keys.split(", "))
    lead = ", ".join(f"c.{k}" for k in keys.split(", ") if k != "variable")
    lead = lead + ", " if lead else ""
    return long_cte + f"""
, spans AS (
  SELECT {keys}, min(stats_dt) AS lo, max(stats_dt) AS hi FROM {source} WHERE stats_dt IS NOT NULL GROUP BY {keys}
), calendar AS (
  SELECT {keys}, CAST(d AS DATE) AS stats_dt FROM spans, LATERAL generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
)
SELECT {lead}c.variable, c.stats_dt, o.value, o.stats_dt IS NOT NULL AS has_row,
       strftime(c.stats_dt, '%b %d') AS day_label,
       CASE WHEN c.stats_dt = DATE '{label_day}' THEN c.variable END AS label
FROM calendar c LEFT JOIN (SELECT * FROM {source} WHERE stats_dt IS NOT NULL) o
  ON {on} AND o.stats_dt = c.stats_dt"""


def day_over_day_sql(long_cte: str, source: str, keys: str) -> str:
    on = " AND ".join(f"p.{k} IS NOT DISTINCT FROM s.{k}" for k in keys.split(", "))
    cols = ", ".join(f"s.{k}" for k in keys.split(", "))
    return long_cte + f"""
SELECT {cols}, s.stats_dt, s.value, p.stats_dt AS prev_dt, p.value AS prev_value
FROM {source} s JOIN {source} p ON {on} AND p.stats_dt = s.stats_dt - INTERVAL 1 DAY
WHERE s.stats_dt IS NOT NULL"""


LATEST_DAILY_SNAPSHOT_SQL = SNAPSHOT_SQL + " SELECT * FROM snapshot"
LATEST_DAILY_SNAPSHOT_SECOND_RANGE_SQL = snapshot_sql("2017-12-10", "2017-12-24") + " SELECT * FROM snapshot"
DUPLICATE_KEY_AUDIT_SQL = SNAPSHOT_SQL + """
SELECT external_object_id, stats_dt, count(*) AS count FROM snapshot
GROUP BY external_object_id, stats_dt HAVING count(*) > 1"""
MISSING_VALUE_PROFILE_SQL = SNAPSHOT_SQL + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing FROM snapshot"
    for c in ("external_object_id", "engagement", "saved", "impressions", "reach", "video_views", "stats_dt")
)
DAILY_TOTALS_SQL = SNAPSHOT_SQL + " " + totals_sql("snapshot", "stats_dt")
DAILY_TOTALS_SKIP_NULLS_SQL = SNAPSHOT_SQL + " " + totals_sql("snapshot", "stats_dt", skip_nulls=True)
DAILY_TOTALS_LONG_SQL = DAILY_LONG_CTE + " SELECT * FROM daily_long"
TREND_SERIES_SQL = trend_sql(DAILY_LONG_CTE, "daily_long", "variable", "2017-12-15")
DAILY_DAY_OVER_DAY_SQL = day_over_day_sql(DAILY_LONG_CTE, "daily_long", "variable")
POST_DAILY_TOTALS_SQL = SNAPSHOT_SQL + """
SELECT external_object_id, stats_dt, count(*) AS n_rows,
""" + ",\n".join(
    f"  CASE WHEN count({m}) = count(*) THEN sum({m}) END AS {m}"
    for m in ("engagement", "impressions", "reach", "saved", "video_views")
) + " FROM snapshot GROUP BY external_object_id, stats_dt"
METRIC_CORRELATION_SQL = DAILY_TOTALS_CTE + " " + " UNION ALL ".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, regr_count({b}, {a}) AS n_days,
       CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0
            THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS correlation
FROM daily"""
    for i, a in enumerate(TOTAL_NAMES)
    for b in TOTAL_NAMES[i + 1 :]
)
METRIC_TREND_SLOPE_SQL = DAILY_LONG_CTE + """
, pts AS (SELECT variable, CAST(stats_dt - DATE '2017-12-05' AS DOUBLE) AS x, value AS y FROM daily_long)
SELECT variable, count(y) AS n_days,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM pts GROUP BY variable"""
RANGE_GROWTH_SQL = DAILY_LONG_CTE + """
, v AS (SELECT * FROM daily_long WHERE value IS NOT NULL)
SELECT variable, min(stats_dt) AS first_dt, max(stats_dt) AS last_dt,
       arg_min(value, stats_dt) AS first_value, arg_max(value, stats_dt) AS last_value,
       CASE WHEN arg_min(value, stats_dt) <> 0 THEN arg_max(value, stats_dt) / arg_min(value, stats_dt) END AS growth
FROM v GROUP BY variable"""
RANGE_DEPENDENT_SNAPSHOTS_SQL = (
    snapshot_sql("2017-12-05", "2017-12-18", "a")
    + ", "
    + snapshot_sql("2017-12-10", "2017-12-24", "b").strip()[len("WITH ") :]
    + """
, ca AS (SELECT external_object_id, stats_dt, engagement, saved, impressions, reach, video_views, count(*) AS n
         FROM a WHERE stats_dt >= DATE '2017-12-10' GROUP BY ALL),
  cb AS (SELECT external_object_id, stats_dt, engagement, saved, impressions, reach, video_views, count(*) AS n
         FROM b WHERE stats_dt <= DATE '2017-12-18' GROUP BY ALL),
  both_sides AS (
    SELECT coalesce(ca.external_object_id, cb.external_object_id) AS external_object_id,
           coalesce(ca.stats_dt, cb.stats_dt) AS stats_dt, coalesce(ca.n, 0) AS na, coalesce(cb.n, 0) AS nb
    FROM ca FULL OUTER JOIN cb
      ON ca.external_object_id = cb.external_object_id AND ca.stats_dt = cb.stats_dt
     AND ca.engagement IS NOT DISTINCT FROM cb.engagement AND ca.saved IS NOT DISTINCT FROM cb.saved
     AND ca.impressions IS NOT DISTINCT FROM cb.impressions AND ca.reach IS NOT DISTINCT FROM cb.reach
     AND ca.video_views IS NOT DISTINCT FROM cb.video_views)
SELECT external_object_id, stats_dt, sum(na) AS rows_a, sum(nb) AS rows_b FROM both_sides
GROUP BY external_object_id, stats_dt HAVING bool_or(na <> nb)"""
)
LATE_READING_PROFILE_SQL = """
SELECT CAST(stats_date AS DATE) AS stats_dt, count(*) AS n_readings,
       count(*) FILTER (WHERE stats_ts IS NULL) AS n_null_ts,
       count(*) FILTER (WHERE CAST(stats_ts AS DATE) > CAST(stats_date AS DATE)) AS n_late,
       count(*) FILTER (WHERE CAST(stats_ts AS DATE) < CAST(stats_date AS DATE)) AS n_early,
       CAST(max(CASE WHEN CAST(stats_ts AS DATE) > CAST(stats_date AS DATE)
                THEN CAST(stats_ts AS DATE) - CAST(stats_date AS DATE) END) AS INTEGER) AS max_late_days
FROM post_stats WHERE stats_date IS NOT NULL GROUP BY 1"""
READINGS_PER_POST_DAY_SQL = """
WITH r AS (SELECT *, CAST(stats_date AS DATE) AS stats_dt FROM post_stats
           WHERE external_object_id IS NOT NULL AND stats_date IS NOT NULL),
g AS (SELECT external_object_id, stats_dt, count(*) AS n_readings, count(DISTINCT stats_ts) AS n_timestamps,
             min(stats_ts) AS first_ts, max(stats_ts) AS last_ts FROM r GROUP BY 1, 2)
SELECT g.*, (SELECT count(*) FROM r WHERE r.external_object_id = g.external_object_id
             AND r.stats_dt = g.stats_dt AND r.stats_ts = g.last_ts) AS n_at_last FROM g"""
POST_INCREMENTS_CTE = """
WITH r AS (
  SELECT *, CAST(stats_date AS DATE) AS stats_dt FROM post_stats
  WHERE external_object_id IS NOT NULL AND stats_ts IS NOT NULL
    AND CAST(stats_date AS DATE) BETWEEN DATE '2017-12-04' AND DATE '2017-12-18'
), one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY external_object_id, stats_dt
      ORDER BY stats_ts DESC, engagement DESC NULLS LAST, saved DESC NULLS LAST, impressions DESC NULLS LAST,
               reach DESC NULLS LAST, video_views DESC NULLS LAST) AS rn
    FROM r) WHERE rn = 1
), increments AS (
SELECT c.external_object_id, c.stats_dt, p.stats_dt AS prev_dt,
       c.engagement - p.engagement AS engagement_change, c.impressions - p.impressions AS impressions_change,
       c.reach - p.reach AS reach_change, c.saved - p.saved AS saved_change,
       c.video_views - p.video_views AS video_views_change
FROM one c JOIN one p ON p.external_object_id = c.external_object_id AND p.stats_dt = c.stats_dt - INTERVAL 1 DAY
WHERE c.stats_dt >= DATE '2017-12-05'
)"""
POST_DAILY_INCREMENTS_SQL = POST_INCREMENTS_CTE + " SELECT * FROM increments"
