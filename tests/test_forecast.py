"""The forecast beats simple guesses on the shared tables, uses no later reading, and covers every post."""

from __future__ import annotations

import math
import os
import statistics

import duckdb
import pytest
from pyspark.sql import functions as F

from postpulse.operators.forecast import forecast_counters
from postpulse.plans import comparisons
from postpulse.plans.accounts import CATALOG_CTE
from tests.compare import TABLES
from tests.fixtures import D, ts

OUTCOMES = "WITH dummy AS (SELECT 1)" + CATALOG_CTE + """
, born AS (SELECT external_id AS id, min(CAST(published AS DATE)) AS born FROM catalog GROUP BY 1)
, outcomes AS (
  SELECT id, born, taken, max(engagement) AS outcome FROM (
    SELECT id, born, engagement, stats_ts AS taken, max(stats_ts) OVER (PARTITION BY id) AS latest
    FROM born JOIN post_stats ON external_object_id = id AND CAST(stats_date AS DATE) = born + 7 WHERE stats_ts IS NOT NULL)
  WHERE taken = latest GROUP BY ALL)
, last AS (
  SELECT external_object_id AS id, arg_max(engagement, stats_ts) AS last FROM post_stats
  WHERE stats_ts < TIMESTAMP '2017-12-19' AND engagement IS NOT NULL GROUP BY 1)
SELECT born.id, born, taken, CASE WHEN outcome > 0 THEN outcome ELSE outcome * 0 END, last FROM born LEFT JOIN outcomes USING (id, born) LEFT JOIN last USING (id)"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_better_than_simple_guesses(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    posts = con.execute(OUTCOMES).fetchall()
    recent = {i: (y, last) for i, born, _, y, last in posts if born and D(2017, 12, 12) <= born <= D(2017, 12, 18)}
    typical = statistics.median(y for _, _, taken, y, _ in posts if y is not None and taken < ts("2017-12-19 00:00:00"))
    got = {r.external_id: r.forecast_engagement for r in comparisons.forecast_post_engagement(spark, tables_dir).collect()}
    assert set(got) == set(recent) and all(v is not None and v >= 0 for v in got.values())

    def error(guess):
        return statistics.mean(abs(math.log1p(max(guess(i), 0)) - math.log1p(y)) for i, (y, _) in recent.items() if y is not None)

    ours = error(got.get)
    assert ours < error(lambda i: typical)
    assert ours < error(lambda i: typical if recent[i][1] is None else recent[i][1])


def test_later_readings_do_not_matter(spark):
    catalog = spark.createDataFrame([("a", ts("2017-12-01 10:00:00")), ("b", ts("2017-12-15 10:00:00")), ("c", ts("2017-12-16 10:00:00")), ("d", None)], "external_id string, published timestamp_ntz")
    rows = [("a", "2017-12-01", 9), ("a", "2017-12-04", 19), ("a", "2017-12-08", 39), ("b", "2017-12-18", 99), ("b", "2017-12-18", None), (None, "2017-12-18", 5)]
    later = [("b", "2017-12-19", 10**6), ("a", "2017-12-19", 10**6), ("c", "2017-12-23", 7)]
    schema = "external_object_id string, day string, engagement bigint"

    def forecast(rows):
        readings = spark.createDataFrame(rows, schema).withColumn("stats_ts", F.col("day").cast("timestamp_ntz"))
        return {r.external_id: r.forecast for r in forecast_counters(readings.withColumnRenamed("day", "stats_date").withColumn("stats_date", F.col("stats_ts")), catalog, D(2017, 12, 18)).collect()}

    # a doubled (one added to each) between its third day and its seventh; c was not read.
    assert forecast(rows) == forecast(rows + later) == {"b": pytest.approx(199), "c": 39.0}
    assert forecast([]) == {"b": 0.0, "c": 0.0}
