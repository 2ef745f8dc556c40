"""Metric totals by day, account, content type, post and week.

Totals follow the project's convention: integer metrics are summed as they are (negative
values included) and returned as doubles, and one missing value makes a total missing.
``skip_nulls=True`` sums only the values present instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import metric_total, null_propagating_sum

METRICS = ("engagement", "impressions", "reach", "saved")
TOTALS = tuple(f"total_{m}" for m in METRICS)
COUNTERS = ("engagement", "impressions", "reach", "saved", "video_views")


def metric_totals(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str] = METRICS, skip_nulls: bool = False
) -> DataFrame:
    """One row per distinct ``keys`` (null is a group), with ``total_<metric>`` doubles.

    Metrics stored as text are parsed; text that is not a number counts as missing.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.groupBy(*keys).agg(*[metric_total(m, skip_nulls, data_type=types.get(m)) for m in metrics])


def daily_totals(snapshot: DataFrame, metrics: Sequence[str] = METRICS, skip_nulls: bool = False) -> DataFrame:
    """Per report day of the snapshot, totals of engagement, impressions, reach and saves."""
    return metric_totals(snapshot, ["stats_dt"], metrics, skip_nulls)


def account_daily_totals(enriched: DataFrame, metrics: Sequence[str] = METRICS, skip_nulls: bool = False) -> DataFrame:
    """Per (day, account display name) of the enriched readings.

    Accounts are identified by display name, so accounts sharing a name are pooled.
    Catalogued posts without readings form one null-date group per name, with null totals.
    """
    return metric_totals(enriched, ["stats_dt", "display_name"], metrics, skip_nulls)


def post_type_daily_totals(enriched: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per (day, content type name) of the enriched readings."""
    return metric_totals(enriched, ["stats_dt", "name"], metrics)


def totals_with_subtotals(enriched: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per day, the totals by account name and type, with those of each name, each type and the day.

    ``all_names`` and ``all_types`` mark the subtotals, whose name is null; stored null names are groups of their
    own.  ``n_posts`` counts distinct posts.  Readings are first summed by post, so that the four groupings
    multiply one row per post, name and type.
    """
    keys = ["stats_dt", "display_name", "name"]
    sums = [s for m in metrics for s in (F.sum(m).alias(m), F.count(m).alias(f"known_{m}"))]
    posts = enriched.groupBy(*keys, "external_object_id").agg(F.count(F.lit(1)).alias("n_rows"), *sums)
    sets = [keys, keys[:2], [keys[0], keys[2]], keys[:1]]
    totals = [
        F.when(F.sum(f"known_{m}") == F.sum("n_rows"), F.sum(m)).cast("double").alias(f"total_{m}") for m in metrics
    ]
    return posts.groupingSets(sets, *keys).agg(
        (F.grouping("display_name") == 1).alias("all_names"),
        (F.grouping("name") == 1).alias("all_types"),
        F.count_distinct("external_object_id").alias("n_posts"),
        *totals,
    )


def post_daily_totals(snapshot: DataFrame) -> DataFrame:
    """Per (post, day) of the snapshot: its row count and null-propagating BIGINT sums.

    Tied latest readings are summed the way the daily totals count them, so summing this
    result per day gives the daily totals.
    """
    metrics = ("engagement", "impressions", "reach", "saved", "video_views")
    return snapshot.groupBy("external_object_id", "stats_dt").agg(
        F.count(F.lit(1)).alias("n_rows"), *[null_propagating_sum(m).alias(m) for m in metrics]
    )


def weekly_totals(
    daily: DataFrame,
    keys: Sequence[str] = ("display_name",),
    totals: Sequence[str] = TOTALS,
    skip_nulls: bool = False,
) -> DataFrame:
    """Monday-start weekly sums of daily totals; null if any daily total of the week is null.

    Rows without a day are dropped.  ``n_days`` counts the days with a row in the week.
    ``skip_nulls=True`` sums the daily values present instead (null only if none is).
    """
    total = F.sum if skip_nulls else null_propagating_sum
    return (
        daily.where(F.col("stats_dt").isNotNull())
        .withColumn("week_start", F.trunc("stats_dt", "week"))
        .groupBy("week_start", *keys)
        .agg(F.count(F.lit(1)).alias("n_days"), *[total(t).alias(t) for t in totals])
    )


def catalog_increments(
    increments: DataFrame,
    catalog: DataFrame,
    key: str,
    metrics: Sequence[str] = COUNTERS,
    period: str = "stats_dt",
) -> DataFrame:
    """Per (``period``, catalog ``key``), the summed counter changes of the catalogued posts.

    ``increments`` holds one row per (post, period) with ``<metric>_change`` columns, as made by
    :func:`postpulse.operators.series.daily_increments` or ``weekly_gains``.  Each change counts once
    per distinct ``key`` of its post, however often the catalog repeats it; posts outside the
    catalog drop out.
    Sums cover the changes that are known (a post missing a value on either day adds nothing
    to that metric) and are null when none is; ``n_posts`` counts the posts paired with their
    previous day, which have one row each.

    The increments leave their window hash-partitioned by post, so the join on post shuffles
    only the catalog; the final aggregate is partial on the map side.
    """
    c = catalog.select(F.col("external_id").alias("external_object_id"), key).distinct()
    joined = increments.join(c, "external_object_id", "inner")
    return joined.groupBy(period, key).agg(
        F.count(F.lit(1)).alias("n_posts"),
        *[F.sum(f"{m}_change").alias(f"{m}_change") for m in metrics],
    )


def account_daily_increments(increments: DataFrame, catalog: DataFrame, metrics: Sequence[str] = COUNTERS) -> DataFrame:
    """Per (day, account display name), the summed daily counter changes of its catalogued posts."""
    return catalog_increments(increments, catalog, "display_name", metrics)


def post_type_daily_increments(increments: DataFrame, catalog: DataFrame, metrics: Sequence[str] = COUNTERS) -> DataFrame:
    """Per (day, content type name), the summed daily counter changes of its catalogued posts."""
    return catalog_increments(increments, catalog, "name", metrics)
