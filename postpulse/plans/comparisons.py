"""Jobs that compare: subtotals, late changes, posts with their type, weeks, totals across outages, and what is to come.

Jobs take ``(spark, tables_dir)`` and an optional :class:`~postpulse.params.ReportParams`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import ntz_literal, report_day
from postpulse.operators import catalog, counters, forecast, snapshots, stats, temporal, totals
from postpulse.operators.joins import bounded_broadcast
from postpulse.operators.quantiles import GROUPS_BROADCAST_ROWS, exact_medians
from postpulse.operators.revisions import revised_rows
from postpulse.operators.snapshots import ID, TS
from postpulse.params import DEFAULT_PARAMS, ReportParams
from postpulse.plans.accounts import CATALOG_CTE
from postpulse.plans.daily import SNAPSHOT_SQL, snapshot_sql
from postpulse.plans.storage import child, overwrite_table
from postpulse.session import job_dir, shared_dir
from postpulse.sources import Tables, load_tables


def _catalog(t: Tables, params: ReportParams) -> DataFrame:
    return catalog.post_catalog(t.posts, t.accounts, t.post_types, params.platform_id)


def daily_totals_with_subtotals(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Each day's totals by account name and content type, with the subtotals per name, per type and for the day."""
    t = load_tables(spark, tables_dir)
    snapshot = snapshots.latest_daily_snapshot(t.post_stats, params.start, params.end)
    posts = _catalog(t, params).withColumnRenamed("external_id", ID)
    return totals.totals_with_subtotals(posts.join(snapshot, ID))


def report_revisions(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Snapshot rows added, removed or replaced by readings taken after the window's end."""
    readings = load_tables(spark, tables_dir).post_stats
    in_time = readings.where(F.col(TS) < ntz_literal(params.end + dt.timedelta(days=1)))
    before, after = (snapshots.latest_daily_snapshot(r, params.start, params.end) for r in (in_time, readings))
    order = [ID, "stats_dt", *snapshots.READING_METRICS]
    return revised_rows(before.select(order), after.select(order))


def post_versus_type_median(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS, age_days: int = 7
) -> DataFrame:
    """Each post's counters on its seventh day beside the exact median of its content type."""
    t = load_tables(spark, tables_dir)
    posts = _catalog(t, params).select("name", "external_id", "published")
    metrics = ["engagement", "impressions", "reach"]
    values = counters.counters_at_age(snapshots.usable_readings(t.post_stats), posts, age_days, metrics)
    shared_dir(spark)
    # Used for the medians and beside them.
    long = values.unpivot(["name", "external_id"], metrics, "variable", "value").where("value IS NOT NULL").checkpoint()
    medians = exact_medians(long, ["name", "variable"], "value").select(
        F.struct("name", "variable").alias("group"), "median_value"
    )
    compared = long.withColumn("group", F.struct("name", "variable")).join(
        bounded_broadcast(medians, GROUPS_BROADCAST_ROWS), "group"
    )
    return compared.drop("group").withColumn("ratio", F.try_divide("value", "median_value"))


def weekly_post_turnover(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """About how many posts were read each week, newly read, or no longer read.

    The weeks are counted from a stored table of daily summaries of bounded size, which outlives the readings.
    """
    path = child(out_dir or job_dir(spark, "weekly_post_turnover", tables_dir), "days")
    overwrite_table(stats.daily_post_sketches(load_tables(spark, tables_dir).post_stats), path)
    return stats.weekly_turnover(spark.read.parquet(path))


def repaired_daily_totals(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Daily totals in which a missing counter is filled from the post's neighbouring readings."""
    readings = load_tables(spark, tables_dir).post_stats
    metrics = totals.METRICS
    latest = snapshots.latest_reading_times(snapshots.usable_readings(readings, params.start, params.end))
    read = readings.dropna(subset=[ID, "stats_date", TS]).groupBy(ID, TS).agg(*[F.max(m).alias(m) for m in metrics])
    long = latest.join(read, [ID, TS]).unpivot([ID, TS, "stats_dt"], list(metrics), "variable", "value")
    shared_dir(spark)
    long = long.withColumn("value", F.col("value").cast("double")).checkpoint()

    gaps = long.where("value IS NULL").drop("value")
    with_gaps = read.join(gaps.select(ID).distinct(), ID, "left_semi")
    known = with_gaps.unpivot([ID, TS], list(metrics), "variable", "value").where("value IS NOT NULL")
    filled = temporal.filled_between(gaps, known, [ID, "variable"], TS, "value").withColumn("filled", F.lit(1))
    rows = long.where("value IS NOT NULL").withColumn("filled", F.lit(0)).unionByName(filled)
    sums = rows.groupBy("stats_dt").agg(
        F.count_if(F.col("variable") == metrics[0]).alias("n_posts"),
        *[F.sum(F.when(F.col("variable") == m, F.col("value"))).alias(f"total_{m}") for m in metrics],
        *[
            F.count_if((F.col("variable") == m) & (F.col("filled") == 1) & F.col("value").isNotNull()).alias(f"filled_{m}")
            for m in metrics
        ],
    )
    return sums


def forecast_post_engagement(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The engagement that each post of the window's last week will have seven days after publication."""
    t = load_tables(spark, tables_dir)
    found = forecast.forecast_counters(t.post_stats, _catalog(t, params), params.end)
    return found.withColumnRenamed("forecast", "forecast_engagement")


# Reference SQL (DuckDB dialect) over views named after the tables, stating what the jobs above return for
# the default parameters.  Tests compare the jobs with it.

_METRICS = ("engagement", "impressions", "reach", "saved")

DAILY_TOTALS_WITH_SUBTOTALS_SQL = SNAPSHOT_SQL + CATALOG_CTE + """
SELECT stats_dt, display_name, name, grouping(display_name) = 1 AS all_names, grouping(name) = 1 AS all_types,
       count(DISTINCT external_id) AS n_posts,
""" + ",\n".join(
    f"       CASE WHEN count({m}) = count(*) THEN CAST(sum({m}) AS DOUBLE) END AS total_{m}" for m in _METRICS
) + """
FROM catalog JOIN snapshot ON external_object_id = external_id
GROUP BY GROUPING SETS ((stats_dt, display_name, name), (stats_dt, display_name), (stats_dt, name), (stats_dt))"""
REPORT_REVISIONS_SQL = (
    snapshot_sql("2017-12-05", "2017-12-18", "late")
    + ", in_time AS (SELECT * FROM post_stats WHERE stats_ts < TIMESTAMP '2017-12-19'), "
    + snapshot_sql("2017-12-05", "2017-12-18", "early").strip()[len("WITH ") :].replace("post_stats", "in_time")
    + """
SELECT external_object_id, stats_dt, engagement, saved, impressions, reach, video_views,
       CAST(sum(n) AS BIGINT) AS n_before, CAST(sum(1 - n) AS BIGINT) AS n_after
FROM (SELECT *, 1 AS n FROM early UNION ALL BY NAME SELECT *, 0 AS n FROM late)
GROUP BY ALL HAVING sum(n) <> sum(1 - n)"""
)
POST_VERSUS_TYPE_MEDIAN_SQL = "WITH dummy AS (SELECT 1)" + CATALOG_CTE + """
, born AS (SELECT external_id AS id, min(CAST(published AS DATE)) AS born FROM catalog GROUP BY external_id)
, aged AS (
  SELECT id, engagement, impressions, reach, stats_ts = max(stats_ts) OVER (PARTITION BY id) AS latest
  FROM post_stats JOIN born ON id = external_object_id AND CAST(stats_date AS DATE) = born + 7 WHERE stats_ts IS NOT NULL
), reached AS (
  SELECT id, max(engagement) AS engagement, max(impressions) AS impressions, max(reach) AS reach
  FROM aged WHERE latest GROUP BY id
), long AS (
  SELECT DISTINCT name, external_id, variable, value
  FROM (UNPIVOT reached ON engagement, impressions, reach INTO NAME variable VALUE value) JOIN catalog ON external_id = id
)
SELECT *, median(value) OVER (PARTITION BY name, variable) AS median_value,
       CASE WHEN median(value) OVER (PARTITION BY name, variable) <> 0
            THEN value / median(value) OVER (PARTITION BY name, variable) END AS ratio
FROM long"""
REPAIRED_DAILY_TOTALS_SQL = """
WITH usable AS (
  SELECT external_object_id AS id, CAST(stats_date AS DATE) AS day, stats_ts AS ts, engagement, impressions, reach, saved
  FROM post_stats WHERE external_object_id IS NOT NULL AND stats_date IS NOT NULL AND stats_ts IS NOT NULL
), long AS (
  SELECT id, ts, variable, max(value) AS value
  FROM usable UNPIVOT INCLUDE NULLS (value FOR variable IN (engagement, impressions, reach, saved)) GROUP BY ALL
), wanted AS (
  SELECT id, day AS stats_dt, max(ts) AS ts FROM usable
  WHERE day BETWEEN DATE '2017-12-05' AND DATE '2017-12-18' GROUP BY ALL
), known AS (SELECT * FROM long WHERE value IS NOT NULL
), sides AS (
  SELECT w.stats_dt, l.variable, l.value, w.ts, b.ts AS before_ts, b.value AS before, a.ts AS after_ts, a.value AS after
  FROM wanted w JOIN long l ON l.id = w.id AND l.ts = w.ts
  ASOF LEFT JOIN known b ON b.id = l.id AND b.variable = l.variable AND b.ts <= l.ts
  ASOF LEFT JOIN known a ON a.id = l.id AND a.variable = l.variable AND a.ts >= l.ts
), filled AS (
  SELECT stats_dt, variable, value IS NULL AS missing, coalesce(CAST(value AS DOUBLE),
           before + (epoch_us(ts) - epoch_us(before_ts)) / (epoch_us(after_ts) - epoch_us(before_ts)) * (after - before),
           before, after) AS value
  FROM sides
)
SELECT stats_dt, count(*) FILTER (variable = 'engagement') AS n_posts,
""" + ",\n".join(f"       sum(value) FILTER (variable = '{m}') AS total_{m}" for m in _METRICS) + ",\n" + ",\n".join(
    f"       count(value) FILTER (variable = '{m}' AND missing) AS filled_{m}" for m in _METRICS
) + " FROM filled GROUP BY stats_dt"
