"""Forecasts of what recent posts will have reached some days after publication, learned from older posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import ntz_literal
from postpulse.operators.counters import counters_at_age
from postpulse.operators.snapshots import ID, TS, usable_readings

#: Older posts of one age needed to fit a slope; below this they only give a mean growth.
LEAST_POSTS = 20


def counters_by_age(readings: DataFrame, posts: DataFrame, metric: str, days: int) -> DataFrame:
    """``external_id, born, by_age``: a post's last known value by the end of each of its first ``days`` days."""
    aged = readings.withColumnRenamed(ID, "external_id").join(posts, "external_id")
    aged = aged.withColumn("age", F.datediff(F.to_date(TS), "born")).where(F.col("age") < days)
    last = [F.max(F.when(F.col("age") <= age, F.struct(TS, metric)))[metric] for age in range(days)]
    return aged.groupBy("external_id", "born").agg(F.array(*last).alias("by_age"))


def forecast_counters(
    post_stats: DataFrame, catalog: DataFrame, end: dt.date, metric: str = "engagement", days: int = 7
) -> DataFrame:
    """``external_id, forecast``: the metric ``days`` after publication, for posts of the ``days`` days up to ``end``.

    Only readings taken by the end of ``end`` are used.  For each age, a line through the older posts tells the
    outcome from the value at that age, both as logarithms, since posts grow in proportion to what they have.  A post
    not read yet gets the median outcome.  Forecasts are never null or negative.
    """
    readings = post_stats.where((F.col(TS) < ntz_literal(end + dt.timedelta(days=1))) & F.col(ID).isNotNull())
    posts = catalog.groupBy("external_id").agg(F.min(F.to_date("published")).alias("born"))
    reached = counters_by_age(readings.where(F.col(metric).isNotNull()), posts, metric, days)
    outcome = counters_at_age(usable_readings(readings), catalog.select("external_id", "published"), days, [metric])
    outcome = outcome.dropna().withColumnRenamed(metric, "outcome")

    def log(c):
        return F.when(c.isNotNull(), F.log1p(F.greatest(c, F.lit(0))))

    old = reached.join(outcome, "external_id").select("outcome", F.posexplode("by_age").alias("age", "value")).dropna()
    x, y = log(F.col("value")), log(F.col("outcome"))
    sloped = (F.count(F.lit(1)) >= LEAST_POSTS) & (F.regr_sxx(y, x) > 0)
    lines = old.groupBy("age").agg(
        F.when(sloped, F.regr_slope(y, x)).otherwise(1.0).alias("slope"),
        F.when(sloped, F.regr_intercept(y, x)).otherwise(F.avg(y - x)).alias("intercept"),
    )
    typical = outcome.agg(F.percentile_approx(F.greatest("outcome", F.lit(0)), 0.5).cast("double")).scalar()

    recent = posts.where(F.col("born").between(F.lit(end - dt.timedelta(days=days - 1)), F.lit(end)))
    recent = recent.join(reached.drop("born"), "external_id", "left").withColumn("age", F.datediff(F.lit(end), "born"))
    recent = recent.withColumn("value", F.get("by_age", F.col("age"))).join(F.broadcast(lines), "age", "left")
    grown = F.expm1(F.col("slope") * log(F.col("value")) + F.col("intercept"))
    forecast = F.coalesce(grown, "value", typical, F.lit(0.0))
    return recent.select("external_id", F.greatest(forecast.cast("double"), F.lit(0.0)).alias("forecast"))
