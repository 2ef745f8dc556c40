"""Chart-ready series and day-over-day pairing.

The original analysis drew each metric as a line over a daily axis with labels on one day.
Here the chart becomes its data: a row per series and calendar day that tells an absent day
(``has_row`` false) from a day whose total is missing (``value`` null), never filling zeros.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import day_label


def account_series(totals: DataFrame, account: str) -> DataFrame:
    """One display name's daily totals (exact match), with ``start_date`` = the day, ``end_date`` = the day before."""
    return totals.where(F.col("display_name") == F.lit(account)).withColumns(
        {"start_date": F.col("stats_dt"), "end_date": F.date_sub("stats_dt", 1)}
    )


def trend_series(long: DataFrame, label_day: dt.date, keys: Sequence[str] = ("variable",)) -> DataFrame:
    """A row per series and calendar day from the series' first to its last day.

    ``value`` comes from ``long`` (null when the day is absent), ``has_row`` says whether
    ``long`` has the day, ``day_label`` is the English 'Mon dd' and ``label`` names the variable
    on ``label_day``.  Rows of ``long`` without a day are dropped; null keys form their own
    series.  ``long`` holds at most one row per series and day, as totals do.

    One aggregate per series gathers its days into a map, whose size is bounded by the days of
    the range, and the calendar is looked up in it.  Without a join back, the input (and the
    snapshot under it) is computed once.
    """
    keys = list(keys)
    per_series = (
        long.where(F.col("stats_dt").isNotNull())
        .groupBy(*keys)
        .agg(
            F.min("stats_dt").alias("first_dt"),
            F.max("stats_dt").alias("last_dt"),
            F.map_from_entries(F.collect_list(F.struct("stats_dt", "value"))).alias("by_day"),
        )
    )
    calendar = per_series.select(*keys, "by_day", F.explode(F.sequence("first_dt", "last_dt")).alias("stats_dt"))
    return calendar.select(
        *[k for k in keys if k != "variable"],
        "variable",
        "stats_dt",
        F.try_element_at("by_day", F.col("stats_dt")).alias("value"),
        F.map_contains_key("by_day", F.col("stats_dt")).alias("has_row"),
        day_label("stats_dt").alias("day_label"),
        F.when(F.col("stats_dt") == F.lit(label_day), F.col("variable")).alias("label"),
    )


def chart_order(series_df: DataFrame, keys: Sequence[str] = ("variable",)) -> DataFrame:
    """Series rows sorted by ``keys`` and then day, missing values last, as a chart draws them.

    Meant for final series only, whose size is bounded by days times series; the sort is a
    range shuffle of those few rows.
    """
    return series_df.orderBy(*[F.asc_nulls_last(k) for k in (*keys, "stats_dt")])


def day_over_day(long: DataFrame, keys: Sequence[str] = ("display_name", "variable")) -> DataFrame:
    """Each series day beside the previous calendar day's value.

    Rows without a day are dropped; null keys form their own series.  A ``lag`` over each
    series ordered by day, kept only where the previous row is exactly one day earlier, equals
    a self-join on ``stats_dt - 1`` when days are unique per series (true for totals).  Each
    window partition holds one series, so its size is bounded by the number of days.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("stats_dt")
    paired = (
        long.where(F.col("stats_dt").isNotNull())
        .withColumns({"prev_dt": F.lag("stats_dt").over(w), "prev_value": F.lag("value").over(w)})
        .where(F.datediff("stats_dt", "prev_dt") == 1)
    )
    return paired.select(*keys, "stats_dt", "value", "prev_dt", "prev_value")


def daily_increments(
    readings: DataFrame,
    metrics: Sequence[str] = ("engagement", "impressions", "reach", "saved", "video_views"),
    key: str = "external_object_id",
) -> DataFrame:
    """Change of each cumulative counter since the previous calendar day, per post.

    ``readings`` holds one row per (post, day), such as the unique daily reading.  A day is
    paired only with the day right before it; ``<metric>_change`` is null when either value is.
    Each window partition holds one post's days, so its size is bounded by the calendar.
    """
    w = Window.partitionBy(key).orderBy("stats_dt")
    lagged = readings.select(
        key,
        "stats_dt",
        F.lag("stats_dt").over(w).alias("prev_dt"),
        *[(F.col(m) - F.lag(m).over(w)).alias(f"{m}_change") for m in metrics],
    )
    return lagged.where(F.datediff("stats_dt", "prev_dt") == 1)


def weekly_gains(
    readings: DataFrame,
    start: dt.date,
    metrics: Sequence[str] = ("engagement", "impressions", "reach", "saved", "video_views"),
    key: str = "external_object_id",
) -> DataFrame:
    """Rise of each cumulative counter per post and Monday-start week, also across unread days.

    ``readings`` holds usable readings (see :func:`postpulse.operators.snapshots.usable_readings`).
    ``<metric>_change`` is the last known value of the week minus the last known one before it; a post
    first read in the week counts from its first value.  Days before ``start`` only give earlier values.
    Each window partition holds one post's weeks.
    """
    week = F.when(F.col("reading_dt") >= F.lit(start), F.trunc("reading_dt", "week"))
    known = {m: F.when(F.col(m).isNotNull(), F.struct("reading_dt", "stats_ts", m)) for m in metrics}
    per_week = readings.groupBy(key, week.cast("date").alias("week_start")).agg(
        *[F.max(v)[m].alias(m) for m, v in known.items()], *[F.min(v)[m].alias(f"first_{m}") for m, v in known.items()]
    )
    earlier = Window.partitionBy(key).orderBy(F.asc_nulls_first("week_start")).rowsBetween(Window.unboundedPreceding, -1)
    before = {m: F.coalesce(F.last(m, ignorenulls=True).over(earlier), F.col(f"first_{m}")) for m in metrics}
    changes = per_week.select(key, "week_start", *[(F.col(m) - v).alias(f"{m}_change") for m, v in before.items()])
    return changes.where(F.col("week_start").isNotNull())


def account_trend_series(long: DataFrame, label_day: dt.date) -> DataFrame:
    """Chart data for an account series in long form: one row per (name, metric, calendar day)."""
    return trend_series(long, label_day, ["display_name", "variable"])
