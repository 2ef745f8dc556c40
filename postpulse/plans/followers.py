"""Jobs over the followers of accounts: engagement per follower, unusual days, and gaps in their readings.

Jobs take ``(spark, tables_dir)`` and an optional :class:`~postpulse.params.ReportParams`; each covers the whole
history.  Follower counts come from ``account_stats.parquet`` beside the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import catalog, counters, temporal
from postpulse.operators.snapshots import ID
from postpulse.params import DEFAULT_PARAMS, ReportParams
from postpulse.plans.counters import FOLLOWERS_CTE
from postpulse.sources import ACCOUNT_STATS_SCHEMA, Tables, load_tables, read_table, table_path


def _account_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "account_stats"), ACCOUNT_STATS_SCHEMA)


def _posts(t: Tables, params: ReportParams) -> DataFrame:
    return catalog.catalogued_posts(t.posts, t.accounts, t.post_types, params.platform_id)


def post_engagement_rates(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Engagement per follower at every reading of a post, with the followers its account had when last read."""
    t = load_tables(spark, tables_dir)
    reads = t.post_stats.dropna(subset=[ID, "stats_ts"]).groupBy(F.col(ID).alias("external_id"), "stats_ts")
    owners = _posts(t, params).select("external_id", "account_id").distinct()
    rows = reads.agg(F.max("engagement").alias("engagement")).join(owners, "external_id")
    counts = _account_readings(spark, tables_dir).where("followers IS NOT NULL")
    rated = temporal.as_of_join(rows, counts, ["account_id"], "stats_ts", ["followers"])
    return rated.select(
        "external_id",
        "account_id",
        "stats_ts",
        "engagement",
        F.col("known.stats_ts").alias("followers_ts"),
        F.col("known.followers").alias("followers"),
        F.try_divide("engagement", "known.followers").alias("engagement_per_follower"),
    )


def posts_in_follower_gaps(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Posts published while their account's followers went unread for over a day."""
    posts = _posts(load_tables(spark, tables_dir), params).where("published IS NOT NULL")
    read = _account_readings(spark, tables_dir).dropna(subset=["account_id", "stats_ts", "followers"])
    gaps = temporal.unread_spans(read, "account_id", "stats_ts")
    found = temporal.within_spans(posts, gaps, ["account_id"], "published", "gap_start", "gap_end")
    return found.select("external_id", "account_id", "published", "gap_start", "gap_end")


def unusual_follower_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an account gained or lost far more followers than in its preceding 28 days."""
    return temporal.unusual_days(counters.followers_by_day(_account_readings(spark, tables_dir)), "account_id", "followers")


# Reference SQL (DuckDB dialect) over views named after the tables, stating what the jobs above return for
# the default parameters.  Tests compare the jobs with it.

POSTS_CTE = """
WITH owned AS (
  SELECT DISTINCT external_id, account_id, published FROM posts
  WHERE platform_id = 1 AND account_id IN (SELECT id FROM accounts WHERE platform_id = 1)
    AND post_type_id IN (SELECT id FROM post_types)
)"""
POST_ENGAGEMENT_RATES_SQL = POSTS_CTE + """
, reads AS (
  SELECT external_id, account_id, stats_ts, max(engagement) AS engagement
  FROM post_stats JOIN (SELECT DISTINCT external_id, account_id FROM owned) ON external_id = external_object_id
  WHERE stats_ts IS NOT NULL GROUP BY ALL
), counts AS (
  SELECT account_id, stats_ts, max(followers) AS followers FROM account_stats
  WHERE stats_ts IS NOT NULL AND followers IS NOT NULL GROUP BY ALL
)
SELECT r.*, c.stats_ts AS followers_ts, c.followers,
       CASE WHEN c.followers <> 0 THEN r.engagement / c.followers END AS engagement_per_follower
FROM reads r ASOF LEFT JOIN counts c ON c.account_id = r.account_id AND c.stats_ts <= r.stats_ts"""
POSTS_IN_FOLLOWER_GAPS_SQL = POSTS_CTE + """
, times AS (SELECT DISTINCT account_id, stats_ts FROM account_stats WHERE stats_ts IS NOT NULL AND followers IS NOT NULL)
, gaps AS (
  SELECT account_id, stats_ts AS gap_start, lead(stats_ts) OVER (PARTITION BY account_id ORDER BY stats_ts) AS gap_end
  FROM times
)
SELECT o.*, gap_start, gap_end FROM owned o JOIN gaps g ON g.account_id = o.account_id
WHERE gap_end > gap_start + INTERVAL 24 HOUR AND published > gap_start AND published < gap_end"""
UNUSUAL_FOLLOWER_DAYS_SQL = "WITH dummy AS (SELECT 1)" + FOLLOWERS_CTE + """
, gains AS (
  SELECT d.account_id, d.day, d.followers - p.followers AS gain
  FROM account_days d JOIN account_days p ON p.account_id = d.account_id AND p.day = d.day - 1
  WHERE d.followers - p.followers IS NOT NULL
), stats AS (
  SELECT g.account_id, g.day AS stats_dt, g.gain, count(*) AS n_past, avg(p.gain) AS mean_gain, stddev_samp(p.gain) AS sd_gain
  FROM gains g JOIN gains p ON p.account_id = g.account_id AND p.day BETWEEN g.day - 28 AND g.day - 1 GROUP BY ALL
)
SELECT * FROM stats WHERE n_past >= 7 AND abs(gain - mean_gain) > 3 * sd_gain"""
