"""Jobs over what posts and accounts have reached: growth, falls, unread days, best posts, scorecards.

Jobs take ``(spark, tables_dir)`` and an optional :class:`~postpulse.params.ReportParams`.  Follower
counts come from ``account_stats.parquet`` beside the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import in_day_range
from postpulse.operators import catalog as cat
from postpulse.operators import counters
from postpulse.operators.snapshots import usable_readings
from postpulse.params import DEFAULT_PARAMS, ReportParams
from postpulse.plans.accounts import CATALOG_CTE
from postpulse.plans.storage import child, overwrite_table
from postpulse.session import job_dir
from postpulse.sources import ACCOUNT_STATS_SCHEMA, Tables, load_tables, read_table, table_path


def _catalog(t: Tables, params: ReportParams) -> DataFrame:
    return cat.post_catalog(t.posts, t.accounts, t.post_types, params.platform_id)


def post_growth_curve(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Mean counters per content type name and day of age: how fast posts gather attention."""
    t = load_tables(spark, tables_dir)
    return counters.growth_curve(usable_readings(t.post_stats), _catalog(t, params))


def counter_drop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric and day, how often cumulative counters fall, which makes daily gains unreliable."""
    return counters.counter_drops(load_tables(spark, tables_dir).post_stats)


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a post was not read although it was before and after, to collect again."""
    return counters.reading_gaps(usable_readings(load_tables(spark, tables_dir).post_stats))


def top_posts_per_account(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The five posts with the most engagement by the window's end for each display name."""
    t = load_tables(spark, tables_dir)
    return counters.top_posts(usable_readings(t.post_stats, params.start, params.end), _catalog(t, params))


def followers_per_account(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Followers per display name and report day, over the whole table of account readings."""
    read = read_table(spark, table_path(tables_dir, "account_stats"), ACCOUNT_STATS_SCHEMA)
    return counters.followers_by_name(read, load_tables(spark, tables_dir).accounts, params.platform_id)


def account_scorecard(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Accounts compared by posts published in the window, what these reached, and followers; written."""
    t = load_tables(spark, tables_dir)
    published = _catalog(t, params).where(in_day_range("published", params.start, params.end))
    followers = followers_per_account(spark, tables_dir, params).where(F.col("stats_dt") == F.lit(params.end))
    cards = counters.scorecard(usable_readings(t.post_stats, params.start, params.end), published, followers)
    path = child(out_dir or job_dir(spark, "account_scorecard", tables_dir), "scorecard")
    overwrite_table(cards, path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) over views named after the tables, stating what the jobs above return for
# the default parameters.  Tests compare the jobs with it.

_METRICS = ("engagement", "impressions", "reach", "saved", "video_views")
_RANGE = "BETWEEN DATE '2017-12-05' AND DATE '2017-12-18'"


def latest_sql(name: str, keys: str, days: str) -> str:
    """CTE ``name``: per ``keys`` (of ``id`` and ``day``), the greatest values at the latest reading time."""
    return f"""
, {name}_read AS (
  SELECT *, external_object_id AS id, CAST(stats_date AS DATE) AS day FROM post_stats
  WHERE external_object_id IS NOT NULL AND stats_ts IS NOT NULL AND CAST(stats_date AS DATE) {days}
), {name} AS (
  SELECT {keys}, {", ".join(f"max({m}) AS {m}" for m in _METRICS)}
  FROM (SELECT *, max(stats_ts) OVER (PARTITION BY {keys}) AS latest FROM {name}_read) WHERE stats_ts = latest
  GROUP BY {keys}
)"""


FOLLOWERS_CTE = """
, account_days AS (
  SELECT account_id, day, max(followers) AS followers FROM (
    SELECT *, CAST(stats_date AS DATE) AS day,
           max(stats_ts) OVER (PARTITION BY account_id, CAST(stats_date AS DATE)) AS latest
    FROM account_stats WHERE account_id IS NOT NULL AND stats_date IS NOT NULL)
  WHERE stats_ts = latest GROUP BY account_id, day
), follower_counts AS (
  SELECT n.display_name, d.day AS stats_dt,
         CASE WHEN count(d.followers) = count(*) THEN CAST(sum(d.followers) AS BIGINT) END AS followers
  FROM account_days d JOIN (SELECT DISTINCT id, display_name FROM accounts WHERE platform_id = 1) n ON n.id = d.account_id
  GROUP BY n.display_name, d.day
)"""

POST_GROWTH_CURVE_SQL = "WITH dummy AS (SELECT 1)" + CATALOG_CTE + latest_sql("days", "id, day", "IS NOT NULL") + """
, born AS (SELECT external_id, min(CAST(published AS DATE)) AS born FROM catalog GROUP BY external_id)
SELECT name, CAST(day - born AS INTEGER) AS age_days, count(DISTINCT id) AS n_posts,
       avg(engagement) AS mean_engagement, avg(impressions) AS mean_impressions,
       avg(reach) AS mean_reach, avg(saved) AS mean_saved
FROM days JOIN born b ON b.external_id = id JOIN (SELECT DISTINCT external_id, name FROM catalog) c ON c.external_id = id
WHERE day >= born GROUP BY ALL"""
COUNTER_DROP_AUDIT_SQL = """
WITH known AS (
  SELECT external_object_id, variable, stats_ts, max(value) AS value
  FROM (UNPIVOT post_stats ON engagement, impressions, reach, saved, video_views INTO NAME variable VALUE value)
  WHERE external_object_id IS NOT NULL AND stats_ts IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT *, lag(value) OVER (PARTITION BY external_object_id, variable ORDER BY stats_ts) - value AS fall FROM known
)
SELECT variable, CAST(stats_ts AS DATE) AS read_dt, count(*) AS n_steps, count(*) FILTER (fall > 0) AS n_drops,
       max(fall) FILTER (fall > 0) AS max_drop
FROM steps WHERE fall IS NOT NULL GROUP BY ALL"""
READING_GAPS_SQL = """
WITH days AS (
  SELECT DISTINCT external_object_id, CAST(stats_date AS DATE) AS day FROM post_stats
  WHERE external_object_id IS NOT NULL AND stats_date IS NOT NULL AND stats_ts IS NOT NULL
), pairs AS (
  SELECT *, lead(day) OVER (PARTITION BY external_object_id ORDER BY day) AS later FROM days
)
SELECT external_object_id, day + 1 AS gap_start, later - 1 AS gap_end, CAST(later - day - 1 AS INTEGER) AS n_days
FROM pairs WHERE later > day + 1"""
TOP_POSTS_PER_ACCOUNT_SQL = "WITH dummy AS (SELECT 1)" + CATALOG_CTE + latest_sql("reached", "id", _RANGE) + """
, ranked AS (
  SELECT c.display_name, c.external_id,
         CAST(rank() OVER (PARTITION BY c.display_name ORDER BY engagement DESC) AS INTEGER) AS rank,
         engagement, impressions, reach, saved, video_views
  FROM (SELECT DISTINCT external_id, display_name FROM catalog) c JOIN reached ON id = c.external_id
  WHERE engagement IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 5"""
FOLLOWERS_PER_ACCOUNT_SQL = "WITH dummy AS (SELECT 1)" + FOLLOWERS_CTE + " SELECT * FROM follower_counts"
ACCOUNT_SCORECARD_SQL = (
    "WITH dummy AS (SELECT 1)" + CATALOG_CTE + FOLLOWERS_CTE + latest_sql("reached", "id", _RANGE) + f"""
, cards AS (
  SELECT display_name, count(external_id) AS n_posts,
""" + ",\n".join(
        f"         CASE WHEN count({m}) = count(id) THEN CAST(sum({m}) AS DOUBLE) END AS total_{m}" for m in _METRICS[:4]
    ) + f"""
  FROM (SELECT DISTINCT external_id, display_name FROM catalog WHERE CAST(published AS DATE) {_RANGE})
  LEFT JOIN reached ON id = external_id GROUP BY display_name
)
SELECT c.*, f.followers,
       CASE WHEN f.followers <> 0 THEN c.total_engagement / f.followers END AS engagement_per_follower
FROM cards c LEFT JOIN follower_counts f
  ON f.display_name IS NOT DISTINCT FROM c.display_name AND f.stats_dt = DATE '2017-12-18'"""
)
