"""Account flow: the post catalog, readings attached to it, and totals by account and type.

Jobs take ``(spark, tables_dir)`` and an optional :class:`~postpulse.params.ReportParams`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import catalog as cat
from postpulse.operators import reshape, series, snapshots, stats, totals
from postpulse.operators.joins import fits_broadcast
from postpulse.params import DEFAULT_PARAMS, ReportParams
from postpulse.plans.daily import (
    POST_INCREMENTS_CTE,
    increments_in_range,
    SNAPSHOT_SQL,
    TOTAL_NAMES,
    day_over_day_sql,
    long_sql,
    totals_sql,
    trend_sql,
)
from postpulse.sources import Tables, load_tables

# The counter changes the weekly gains ranking ranks accounts by.
GAINS = ("engagement_change", "impressions_change", "reach_change")

# Bound on one account's catalogued posts under which its reports filter the readings first.
ONE_ACCOUNT_BROADCAST_ROWS = 2_000_000


def _catalog(t: Tables, params: ReportParams) -> DataFrame:
    return cat.post_catalog(t.posts, t.accounts, t.post_types, params.platform_id)


def _snapshot(t: Tables, params: ReportParams) -> DataFrame:
    return snapshots.latest_daily_snapshot(t.post_stats, params.start, params.end)


def _enriched(t: Tables, params: ReportParams) -> DataFrame:
    return cat.attach_accounts(_snapshot(t, params), _catalog(t, params))


def _account_totals(t: Tables, params: ReportParams, skip_nulls: bool = False) -> DataFrame:
    return totals.account_daily_totals(_enriched(t, params), skip_nulls=skip_nulls)


def _account_long(t: Tables, params: ReportParams) -> DataFrame:
    return reshape.metrics_long(_account_totals(t, params), ["stats_dt", "display_name"])


def _increments(t: Tables, params: ReportParams) -> DataFrame:
    return increments_in_range(t.post_stats, params)


def one_account_totals(t: Tables, params: ReportParams) -> DataFrame:
    """The account daily totals of ``params.account`` alone.

    A post's snapshot rows depend only on its own readings, so when the account's catalogued
    post ids pass the broadcast size check, the readings are semi-joined to them (broadcast)
    before the snapshot: the result is the same, and only that account's readings are
    shuffled.  Beyond the bound the snapshot of all posts is joined to the account's catalog.
    """
    catalog = _catalog(t, params).where(F.col("display_name") == F.lit(params.account))
    ids = catalog.select(F.col("external_id").alias("external_object_id")).distinct()
    readings = t.post_stats
    if fits_broadcast(ids, ONE_ACCOUNT_BROADCAST_ROWS):
        readings = readings.join(F.broadcast(ids), "external_object_id", "left_semi")
    snap = snapshots.latest_daily_snapshot(readings, params.start, params.end)
    return totals.account_daily_totals(cat.attach_accounts(snap, catalog))


def _one_account_long(t: Tables, params: ReportParams) -> DataFrame:
    one = series.account_series(one_account_totals(t, params), params.account)
    return reshape.metrics_long(one, ["stats_dt", "display_name"], list(totals.TOTALS))


def post_catalog(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Posts of the platform with their account display name and content type name."""
    return _catalog(load_tables(spark, tables_dir), params)


def attach_accounts(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Every catalogued post beside its snapshot rows, or once with nulls if it has none."""
    return _enriched(load_tables(spark, tables_dir), params)


def account_daily_totals(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per account display name and day, the four totals over catalogued posts' snapshot rows."""
    return _account_totals(load_tables(spark, tables_dir), params)


def account_daily_totals_skip_nulls(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """The account daily totals, summing only the values present."""
    return _account_totals(load_tables(spark, tables_dir), params, skip_nulls=True)


def account_totals_long(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The account daily totals as one row per day, display name and metric."""
    return _account_long(load_tables(spark, tables_dir), params)


def post_type_daily_totals(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per content type name and day, the four totals over catalogued posts' snapshot rows."""
    return totals.post_type_daily_totals(_enriched(load_tables(spark, tables_dir), params))


def account_series(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One account's daily totals with a start date (the day) and an end date (the day before)."""
    return series.account_series(one_account_totals(load_tables(spark, tables_dir), params), params.account)


def account_metrics_long(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One account's series in long form, its two date columns included as day numbers."""
    return reshape.account_metrics_long(account_series(spark, tables_dir, params))


def account_trend_series(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Chart data for one account: a row per metric and calendar day, labelled on one day."""
    return series.account_trend_series(_one_account_long(load_tables(spark, tables_dir), params), params.label_day)


def day_over_day(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Each day of one account's metric series beside the previous calendar day's value."""
    return series.day_over_day(_one_account_long(load_tables(spark, tables_dir), params))


def all_accounts_day_over_day(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Each day of every account's metric series beside the previous calendar day's value."""
    return series.day_over_day(_account_long(load_tables(spark, tables_dir), params))


def account_daily_increments(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per account display name and day, the summed changes of its posts' cumulative counters.

    The totals sum cumulative counters as they are; these are the daily amounts an account
    gained.  Each post contributes its change since the previous calendar day's latest reading
    (one reading per post and day, see ``unique_daily_reading``).
    """
    t = load_tables(spark, tables_dir)
    return totals.account_daily_increments(_increments(t, params), _catalog(t, params))


def post_type_daily_increments(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per content type name and day, the summed changes of its posts' cumulative counters.

    The daily amounts images and videos gained, beside ``post_type_daily_totals``, which sums
    the cumulative counters as they are.
    """
    t = load_tables(spark, tables_dir)
    return totals.post_type_daily_increments(_increments(t, params), _catalog(t, params))


def weekly_account_totals(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Monday-start weekly totals per account display name."""
    return totals.weekly_totals(_account_totals(load_tables(spark, tables_dir), params))


def top_accounts_weekly(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The five leading display names per week for engagement, impressions and reach totals."""
    return stats.top_accounts_weekly(weekly_account_totals(spark, tables_dir, params))


def top_accounts_weekly_gains(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """The five display names that gained the most engagement, impressions and reach per week.

    ``top_accounts_weekly`` ranks weekly sums of cumulative counters, which favour accounts
    with many old posts; this ranks what the accounts' posts gained from the last reading before
    the Monday-start week to the last one in it, so days without a reading lose nothing.  All
    readings up to the window's end are read, because a post may not have been read for long.
    Ties at the edge are all kept.
    """
    t = load_tables(spark, tables_dir)
    metrics = [g.removesuffix("_change") for g in GAINS]
    gains = series.weekly_gains(snapshots.usable_readings(t.post_stats, None, params.end), params.start, metrics)
    weekly = totals.catalog_increments(gains, _catalog(t, params), "display_name", metrics, period="week_start")
    return stats.top_accounts_weekly(weekly, totals=GAINS)


def uncatalogued_readings(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per day, snapshot rows of posts outside the catalog, which the account totals drop."""
    t = load_tables(spark, tables_dir)
    return cat.uncatalogued_readings(_snapshot(t, params), _catalog(t, params))


def catalogued_posts_without_readings(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Per display name, catalogued posts without snapshot rows, the source of null-date groups."""
    t = load_tables(spark, tables_dir)
    return cat.catalogued_posts_without_readings(_snapshot(t, params), _catalog(t, params))


def catalog_fanout_audit(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Posts with several catalog rows because of repeated post, account or type keys."""
    return cat.catalog_fanout_audit(_catalog(load_tables(spark, tables_dir), params))


def catalog_exclusions(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Why posts rows miss the catalog, counted per reason."""
    t = load_tables(spark, tables_dir)
    return cat.catalog_exclusions(t.posts, t.accounts, t.post_types, params.platform_id)


def shared_display_names(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Display names held by several account ids, whose totals the account reports pool."""
    return cat.shared_display_names(load_tables(spark, tables_dir).accounts, params.platform_id)


def account_name_variants(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Display names differing only by case or surrounding spaces, which the reports keep apart."""
    return cat.account_name_variants(load_tables(spark, tables_dir).accounts, params.platform_id)


def posts_published_by_type(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct catalogued posts with a publication time per content type name."""
    return cat.posts_published_by_type(_catalog(load_tables(spark, tables_dir), params))


def posts_by_account_and_type(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Distinct catalogued posts with a publication time per display name and type name."""
    return cat.posts_by_account_and_type(_catalog(load_tables(spark, tables_dir), params))


def posts_published_per_day_by_type(
    spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Distinct catalogued posts published on each day of the window, per type name."""
    return cat.posts_published_per_day_by_type(_catalog(load_tables(spark, tables_dir), params), params.start, params.end)


# Reference SQL (DuckDB dialect) over views named post_stats, posts, accounts and post_types,
# stating what the jobs above return for the default parameters.  Tests compare the jobs with it.

CATALOG_CTE = """
, catalog AS (
  SELECT p.external_id, p.published, a.display_name, t.name
  FROM posts p JOIN accounts a ON a.id = p.account_id JOIN post_types t ON t.id = p.post_type_id
  WHERE p.platform_id = 1 AND a.platform_id = 1
)"""
ENRICHED_CTE = SNAPSHOT_SQL + CATALOG_CTE + """
, enriched AS (
  SELECT c.external_id AS external_object_id, s.engagement, s.saved, s.impressions, s.reach, s.video_views,
         s.stats_dt, c.published, c.display_name, c.name
  FROM catalog c LEFT JOIN snapshot s ON s.external_object_id = c.external_id
)"""
ACCOUNT_TOTALS_CTE = ENRICHED_CTE + f", account_totals AS ({totals_sql('enriched', 'stats_dt, display_name')})"
ACCOUNT_LONG_CTE = ACCOUNT_TOTALS_CTE + (
    f", account_long AS ({long_sql('account_totals', 'stats_dt, display_name', TOTAL_NAMES)})"
)
ONE_ACCOUNT_LONG_CTE = ACCOUNT_LONG_CTE + (
    ", one_long AS (SELECT * FROM account_long WHERE display_name = 'Lumen & Fig')"
)
WEEKLY_CTE = ACCOUNT_TOTALS_CTE + """
, weekly AS (
  SELECT CAST(date_trunc('week', stats_dt) AS DATE) AS week_start, display_name, count(*) AS n_days,
""" + ",\n".join(
    f"    CASE WHEN count({t}) = count(*) THEN sum({t}) END AS {t}" for t in TOTAL_NAMES
) + """
  FROM account_totals WHERE stats_dt IS NOT NULL GROUP BY 1, 2
)"""

POST_CATALOG_SQL = "WITH dummy AS (SELECT 1)" + CATALOG_CTE + " SELECT * FROM catalog"
ATTACH_ACCOUNTS_SQL = ENRICHED_CTE + " SELECT * FROM enriched"
ACCOUNT_DAILY_TOTALS_SQL = ACCOUNT_TOTALS_CTE + " SELECT * FROM account_totals"
ACCOUNT_DAILY_TOTALS_SKIP_NULLS_SQL = ENRICHED_CTE + " " + totals_sql("enriched", "stats_dt, display_name", True)
ACCOUNT_TOTALS_LONG_SQL = ACCOUNT_LONG_CTE + " SELECT * FROM account_long"
POST_TYPE_DAILY_TOTALS_SQL = ENRICHED_CTE + " " + totals_sql("enriched", "stats_dt, name")
ACCOUNT_SERIES_SQL = ACCOUNT_TOTALS_CTE + """
SELECT *, stats_dt AS start_date, CAST(stats_dt - INTERVAL 1 DAY AS DATE) AS end_date
FROM account_totals WHERE display_name = 'Lumen & Fig'"""
ACCOUNT_METRICS_LONG_SQL = ACCOUNT_TOTALS_CTE + """
, one AS (SELECT *, CAST(stats_dt - DATE '1970-01-01' AS DOUBLE) AS start_date,
                 CAST(stats_dt - DATE '1970-01-01' - 1 AS DOUBLE) AS end_date
          FROM account_totals WHERE display_name = 'Lumen & Fig')
""" + " UNION ALL ".join(
    f"SELECT stats_dt, display_name, '{m}' AS variable, CAST({m} AS DOUBLE) AS value FROM one"
    for m in (*TOTAL_NAMES, "start_date", "end_date")
)
ACCOUNT_TREND_SERIES_SQL = trend_sql(ONE_ACCOUNT_LONG_CTE, "one_long", "display_name, variable", "2017-12-15")
DAY_OVER_DAY_SQL = day_over_day_sql(ONE_ACCOUNT_LONG_CTE, "one_long", "display_name, variable")
ALL_ACCOUNTS_DAY_OVER_DAY_SQL = day_over_day_sql(ACCOUNT_LONG_CTE, "account_long", "display_name, variable")
WEEKLY_ACCOUNT_TOTALS_SQL = WEEKLY_CTE + " SELECT * FROM weekly"
TOP_ACCOUNTS_WEEKLY_SQL = WEEKLY_CTE + """
, wl AS (""" + long_sql("weekly", "week_start, display_name", TOTAL_NAMES[:3]) + """)
, ranked AS (
  SELECT week_start, variable, display_name, value,
         CAST(rank() OVER (PARTITION BY week_start, variable ORDER BY value DESC) AS INTEGER) AS rank
  FROM wl WHERE display_name IS NOT NULL AND value IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 5"""


def increments_by_sql(key: str, name: str) -> str:
    """CTE ``name``: per day and catalog ``key``, the summed counter changes of catalogued posts."""
    sums = ",\n".join(
        f"         sum(i.{m}_change) AS {m}_change" for m in ("engagement", "impressions", "reach", "saved", "video_views")
    )
    return f"""
, {name} AS (
  SELECT i.stats_dt, c.{key}, count(DISTINCT i.external_object_id) AS n_posts,
{sums}
  FROM increments i JOIN (SELECT DISTINCT external_id, {key} FROM catalog) c ON c.external_id = i.external_object_id
  GROUP BY i.stats_dt, c.{key}
)"""


ACCOUNT_INCREMENTS_CTE = POST_INCREMENTS_CTE + CATALOG_CTE + increments_by_sql("display_name", "account_increments")
ACCOUNT_DAILY_INCREMENTS_SQL = ACCOUNT_INCREMENTS_CTE + " SELECT * FROM account_increments"
POST_TYPE_DAILY_INCREMENTS_SQL = (
    POST_INCREMENTS_CTE + CATALOG_CTE + increments_by_sql("name", "type_increments") + " SELECT * FROM type_increments"
)
TOP_ACCOUNTS_WEEKLY_GAINS_SQL = "WITH dummy AS (SELECT 1)" + CATALOG_CTE + """
, names AS (SELECT DISTINCT external_id, display_name FROM catalog)
, known AS (
  SELECT external_object_id, CAST(stats_date AS DATE) AS day, stats_ts, variable, value
  FROM (UNPIVOT post_stats ON engagement, impressions, reach INTO NAME variable VALUE value)
  WHERE external_object_id IS NOT NULL AND stats_ts IS NOT NULL AND stats_date < DATE '2017-12-19'
), steps AS (
  SELECT *, value - lag(value) OVER (
    PARTITION BY external_object_id, variable ORDER BY day, stats_ts, value) AS change
  FROM known
), weekly_gains AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, display_name,
""" + ",\n".join(
    f"         sum(coalesce(change, 0)) FILTER (variable = '{g.removesuffix('_change')}') AS {g}" for g in GAINS
) + """
  FROM steps JOIN names ON external_id = external_object_id WHERE day >= DATE '2017-12-05' GROUP BY 1, 2
), gains_long AS (""" + " UNION ALL ".join(
    f"SELECT week_start, display_name, '{g}' AS variable, {g} AS value FROM weekly_gains" for g in GAINS
) + """)
, ranked AS (
  SELECT week_start, variable, display_name, value,
         CAST(rank() OVER (PARTITION BY week_start, variable ORDER BY value DESC) AS INTEGER) AS rank
  FROM gains_long WHERE display_name IS NOT NULL AND value IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 5"""
UNCATALOGUED_READINGS_SQL = SNAPSHOT_SQL + CATALOG_CTE + """
SELECT stats_dt, count(*) AS n_rows, count(DISTINCT external_object_id) AS n_posts FROM snapshot
WHERE external_object_id NOT IN (SELECT external_id FROM catalog) GROUP BY stats_dt"""
CATALOGUED_POSTS_WITHOUT_READINGS_SQL = SNAPSHOT_SQL + CATALOG_CTE + """
SELECT display_name, count(*) AS n_catalog_rows, count(DISTINCT external_id) AS n_posts FROM catalog
WHERE external_id NOT IN (SELECT external_object_id FROM snapshot) GROUP BY display_name"""
CATALOG_FANOUT_AUDIT_SQL = "WITH dummy AS (SELECT 1)" + CATALOG_CTE + """
SELECT external_id, count(*) AS n_rows, count(DISTINCT display_name) AS n_names, count(DISTINCT name) AS n_types
FROM catalog GROUP BY external_id HAVING count(*) > 1"""
CATALOG_EXCLUSIONS_SQL = """
WITH reasons AS (
  SELECT p.external_id,
    CASE WHEN p.platform_id IS NULL OR p.platform_id <> 1 THEN 'post_platform'
         WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.account_id) THEN 'no_account'
         WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = p.account_id AND a.platform_id = 1)
              THEN 'account_platform'
         WHEN NOT EXISTS (SELECT 1 FROM post_types t WHERE t.id = p.post_type_id) THEN 'no_type'
         ELSE 'included' END AS reason
  FROM posts p)
SELECT reason, count(*) AS n_rows, count(DISTINCT external_id) AS n_posts FROM reasons GROUP BY reason"""
SHARED_DISPLAY_NAMES_SQL = """
SELECT display_name, count(DISTINCT id) AS n_accounts, count(*) AS n_rows FROM accounts
WHERE platform_id = 1 AND display_name IS NOT NULL GROUP BY display_name HAVING count(DISTINCT id) >= 2"""
ACCOUNT_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT lower(regexp_replace(display_name, '^\\s+|\\s+$', '', 'g')) AS name_key, display_name,
         count(DISTINCT id) AS n_accounts
  FROM accounts WHERE platform_id = 1 AND display_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM n WHERE name_key IN (SELECT name_key FROM n GROUP BY name_key HAVING count(*) >= 2)"""
POSTS_PUBLISHED_BY_TYPE_SQL = "WITH dummy AS (SELECT 1)" + CATALOG_CTE + """
SELECT name, count(DISTINCT external_id) FILTER (WHERE published IS NOT NULL) AS n_posts FROM catalog GROUP BY name"""
POSTS_BY_ACCOUNT_AND_TYPE_SQL = "WITH dummy AS (SELECT 1)" + CATALOG_CTE + """
SELECT display_name, name, count(DISTINCT external_id) FILTER (WHERE published IS NOT NULL) AS n_posts
FROM catalog GROUP BY display_name, name"""
POSTS_PUBLISHED_PER_DAY_BY_TYPE_SQL = "WITH dummy AS (SELECT 1)" + CATALOG_CTE + """
SELECT CAST(published AS DATE) AS pub_dt, name, count(DISTINCT external_id) AS n_posts FROM catalog
WHERE CAST(published AS DATE) BETWEEN DATE '2017-12-05' AND DATE '2017-12-18' GROUP BY 1, 2"""
