"""Statistics over daily totals and snapshots: correlation, trend, growth, quantiles, top-k."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.reshape import metrics_long
from postpulse.operators.totals import TOTALS


def metric_correlation(daily: DataFrame, totals: Sequence[str] = TOTALS) -> DataFrame:
    """Pearson correlation across days for each unordered pair of totals.

    One aggregate computes every pair (an array of structs), then ``inline`` turns it into
    rows, so the totals are read once.  ``n_days`` counts days where both are present;
    the correlation is null for fewer than two days or a constant side.
    """
    pairs = [
        F.struct(
            F.lit(a).alias("variable_a"),
            F.lit(b).alias("variable_b"),
            F.regr_count(b, a).alias("n_days"),
            F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a))).alias("correlation"),
        )
        for a, b in combinations(totals, 2)
    ]
    return daily.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def metric_trend_slope(daily: DataFrame, origin: dt.date, totals: Sequence[str] = TOTALS) -> DataFrame:
    """Ordinary least-squares line ``value = intercept + slope * days_since_origin`` per total.

    ``n_days`` counts the days with a value.  Null slope and intercept when fewer than two distinct
    days have one.
    """
    long = metrics_long(daily.select("stats_dt", *totals), ["stats_dt"])
    x = F.datediff("stats_dt", F.lit(origin)).cast(T.DoubleType())
    slope = F.try_divide(F.regr_sxy("value", x), F.regr_sxx("value", x))
    return (
        long.groupBy("variable")
        .agg(
            F.count("value").alias("n_days"),
            slope.alias("slope"),
            F.regr_avgy("value", x).alias("avg_y"),
            F.regr_avgx("value", x).alias("avg_x"),
        )
        .select(
            "variable",
            "n_days",
            "slope",
            (F.col("avg_y") - F.col("slope") * F.col("avg_x")).alias("intercept"),
        )
    )


def range_growth(daily: DataFrame, totals: Sequence[str] = TOTALS) -> DataFrame:
    """First and last day with a value per total, those values, and their ratio (null over 0)."""
    long = metrics_long(daily.select("stats_dt", *totals), ["stats_dt"]).where(F.col("value").isNotNull())
    return (
        long.groupBy("variable")
        .agg(
            F.min("stats_dt").alias("first_dt"),
            F.max("stats_dt").alias("last_dt"),
            F.min_by("value", "stats_dt").alias("first_value"),
            F.max_by("value", "stats_dt").alias("last_value"),
        )
        .withColumn("growth", F.try_divide("last_value", "first_value"))
    )


# Sketches are merged in two levels: each input partition feeds one slice per group, slices are
# merged first and then combined, so no task merges more than about (input partitions / slices)
# plus ``SKETCH_SLICES`` sketches of one group.
SKETCH_SLICES = 64


def _slices(df: DataFrame, slices: int) -> DataFrame:
    return df.withColumn("_slice", F.spark_partition_id() % slices)


def approx_metric_quantiles_by_day(
    snapshot: DataFrame,
    metrics: Sequence[str] = ("engagement", "impressions", "reach", "saved"),
    k: int = 1000,
    slices: int = SKETCH_SLICES,
) -> DataFrame:
    """Approximate median and 90th percentile of each metric across the day's snapshot rows.

    Each (day, metric) group builds a KLL sketch of its values: map tasks send sketches, not
    rows, and a merged sketch stays a few tens of kilobytes whatever the group size.  With
    ``k = 1000`` the rank error is about 0.3% of the group size at 99% confidence; groups of
    fewer than about ``k`` values are exact.  A quantile is the smallest value whose rank
    reaches ``ceil(q * n_values)``; it is null when the group has no value.
    """
    long = snapshot.select("stats_dt", *[F.col(m).cast(T.LongType()) for m in metrics]).unpivot(
        ["stats_dt"], list(metrics), "variable", "value"
    )
    per_slice = (
        _slices(long, slices)
        .groupBy("stats_dt", "variable", "_slice")
        .agg(F.count("value").alias("n_values"), F.kll_sketch_agg_bigint("value", k).alias("sketch"))
    )
    merged = per_slice.groupBy("stats_dt", "variable").agg(
        F.sum("n_values").cast(T.LongType()).alias("n_values"), F.kll_merge_agg_bigint("sketch", k).alias("sketch")
    )

    def quantile(q: float):
        return F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)))

    return merged.select("stats_dt", "variable", "n_values", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def approx_distinct_posts_per_day(snapshot: DataFrame, lg_config_k: int = 14, slices: int = SKETCH_SLICES) -> DataFrame:
    """HLL estimate of distinct posts per day (relative standard error about 0.8% at ``lg_config_k = 14``).

    Repeated rows do not raise the estimate.  Sketches are unioned in two levels, like the
    quantile sketches, and each holds at most ``2 ** lg_config_k`` small registers.
    """
    ids = snapshot.select("stats_dt", "external_object_id")
    per_slice = (
        _slices(ids, slices)
        .groupBy("stats_dt", "_slice")
        .agg(F.hll_sketch_agg("external_object_id", lg_config_k).alias("sketch"))
    )
    return per_slice.groupBy("stats_dt").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast(T.DoubleType()).alias("n_posts_estimate")
    )


def daily_post_sketches(readings: DataFrame, lg_entries: int = 15, slices: int = SKETCH_SLICES) -> DataFrame:
    """``stats_dt, posts``: a theta sketch of the posts read on each report day.

    A sketch takes at most 8 * ``2 ** lg_entries`` bytes, 256 KiB here, however many posts there are, and unlike an HLL
    sketch it can be compared with others: what two have in common, and what only one has.
    """
    read = readings.where("external_object_id IS NOT NULL AND stats_date IS NOT NULL")
    days = _slices(read.select(F.to_date("stats_date").alias("stats_dt"), "external_object_id"), slices)
    per_slice = days.groupBy("stats_dt", "_slice").agg(F.theta_sketch_agg("external_object_id", lg_entries).alias("posts"))
    return per_slice.groupBy("stats_dt").agg(F.theta_union_agg("posts", lg_entries).alias("posts"))


def weekly_turnover(days: DataFrame, lg_entries: int = 15) -> DataFrame:
    """Posts read per Monday-start week, those not read the week before, and those read only then, all estimated.

    ``days`` is a table of :func:`daily_post_sketches`, a row per day.  Errors are about half a percent of the posts
    of both weeks.
    """
    weeks = days.groupBy(F.trunc("stats_dt", "week").alias("week_start")).agg(
        F.theta_union_agg("posts", lg_entries).alias("posts")
    )
    before = weeks.select(F.date_add("week_start", 7).alias("week_start"), F.col("posts").alias("earlier"))
    both = weeks.join(before, "week_start", "left")

    def only(a: str, b: str):
        return F.theta_sketch_estimate(F.theta_difference(a, b)).cast("double")

    read = F.theta_sketch_estimate("posts").cast("double")
    return both.select(
        "week_start",
        read.alias("n_read"),
        F.when(F.col("earlier").isNull(), read).otherwise(only("posts", "earlier")).alias("n_new"),
        F.when(F.col("earlier").isNull(), 0.0).otherwise(only("earlier", "posts")).alias("n_lapsed"),
    )


def top_ranked(
    long: DataFrame, partition: Sequence[str], k: int, entity: str = "display_name"
) -> DataFrame:
    """Rows whose ``rank`` (1 + rows with a larger value) within ``partition`` is at most ``k``.

    Ties at the edge are all kept.  Catalyst turns the ``rank() <= k`` filter into a partial
    group limit before the shuffle, so each task sends at most its own top rows per group.
    """
    w = Window.partitionBy(*partition).orderBy(F.col("value").desc())
    return (
        long.where(F.col(entity).isNotNull() & F.col("value").isNotNull())
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
    )


def top_accounts_weekly(
    weekly: DataFrame, k: int = 5, totals: Sequence[str] = ("total_engagement", "total_impressions", "total_reach")
) -> DataFrame:
    """The ``k`` leading display names per week for each total (ties at the edge kept)."""
    long = weekly.select("week_start", "display_name", *totals).unpivot(
        ["week_start", "display_name"], list(totals), "variable", "value"
    )
    return top_ranked(long, ["week_start", "variable"], k).select(
        "week_start", "variable", "display_name", "value", "rank"
    )
