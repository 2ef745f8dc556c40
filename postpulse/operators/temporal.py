"""Joins on time: the value last known at a moment, and the spans that hold it.

Both match day by day, so that a key holding a large share of the rows is spread over as many tasks as it has
days, and neither compares a row with more than those of its key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    df: DataFrame,
    known: DataFrame,
    by: Sequence[str],
    time: str,
    values: Sequence[str],
    into: str = "known",
    forward: bool = False,
) -> DataFrame:
    """``df`` with the struct ``into``: ``known``'s time and values as of each row's time, however long ago.

    A value known at the row's own time counts.  Of several at one time the greatest is taken.  ``forward`` looks for
    the next known value instead, and then takes the least.  Rows without a key or a match get null.

    Within a day, a running maximum finds the value.  Where the day has none before the row, it is taken from the
    last day that has one; for this only one row for each key and day is looked through.
    """
    best, direction = (F.min, F.desc) if forward else (F.max, F.asc)
    value = F.struct(time, *values).alias("value")
    changes = known.dropna(subset=[*by, time]).select(*by, time, value)
    rows = df.select(*by, time, F.struct(*df.columns).alias("row"))
    events = rows.withColumn("value", F.lit(None).cast(changes.schema["value"].dataType)).unionByName(
        changes.withColumn("row", F.lit(None).cast(rows.schema["row"].dataType))
    )
    events = events.withColumn("day", F.to_date(time))
    until_now = Window.partitionBy(*by, "day").orderBy(direction(time)).rangeBetween(Window.unboundedPreceding, 0)
    # The days with rows, each beside the values that the days before it end with.
    asked = df.select(*by, F.to_date(time).alias("day")).distinct().withColumn("value", F.lit(None).cast(changes.schema["value"].dataType))
    days = changes.groupBy(*by, F.to_date(time).alias("day")).agg(best("value").alias("value"))
    number = F.unix_date("day") * (-1 if forward else 1)
    earlier_days = Window.partitionBy(*by).orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    carried = asked.unionByName(days).withColumn("carried", best("value").over(earlier_days)).where("value IS NULL").drop("value")
    found = events.withColumn("value", best("value").over(until_now)).where("row IS NOT NULL")
    joined = found.join(carried, [*by, "day"], "left")
    return joined.select("row.*", F.coalesce("value", "carried").alias(into))


def within_spans(df: DataFrame, spans: DataFrame, by: Sequence[str], time: str, start: str, end: str) -> DataFrame:
    """Rows of ``df`` beside each of their key's ``spans`` that holds their time, the spans' ends excluded.

    A span is listed under each of its days, so the join is on key and day.
    """
    days = F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day")
    listed = spans.where(F.col(start) < F.col(end)).select("*", days)
    inside = (F.col(time) > F.col(start)) & (F.col(time) < F.col(end))
    return df.withColumn("day", F.to_date(time)).join(listed, [*by, "day"]).where(inside).drop("day")


def unread_spans(readings: DataFrame, key: str, time: str, longest: str = "24 hours") -> DataFrame:
    """``gap_start, gap_end`` of each stretch longer than ``longest`` between two successive readings of a key.

    ``longest`` is a day or more, so a gap always ends on a later day than it starts.  Hence the first and the last
    reading of each day tell all gaps.
    """
    days = readings.groupBy(key, F.to_date(time).alias("day")).agg(F.min(time).alias("gap_end"), F.max(time).alias("last"))
    gap_start = F.lag("last").over(Window.partitionBy(key).orderBy("day"))
    long = F.col("gap_end") > F.col("gap_start") + F.expr(f"INTERVAL '{longest}'")
    return days.withColumn("gap_start", gap_start).where(long).select(key, "gap_start", "gap_end")


def unusual_days(
    daily: DataFrame, key: str, value: str, day: str = "stats_dt", past_days: int = 28, least: int = 7, width: float = 3.0
) -> DataFrame:
    """Days on which ``value`` rose or fell far more than on the ``past_days`` calendar days before.

    ``daily`` has a row per key and day read.  A gain is the change since the calendar day before, so there is none
    after an unread day.  Reported are gains further than ``width`` standard deviations from the mean of at least
    ``least`` past gains.  The frame covers calendar days, read or not.
    """
    series = Window.partitionBy(key).orderBy("day")
    yesterday = F.lag("day").over(series) == F.col("day") - 1
    gain = F.when(yesterday, F.col(value) - F.lag(value).over(series))
    gains = daily.withColumn("day", F.unix_date(day)).withColumn("gain", gain)
    past = series.rangeBetween(-past_days, -1)
    stats = {
        "n_past": F.count("gain").over(past),
        "mean_gain": F.avg("gain").over(past),
        "sd_gain": F.stddev_samp("gain").over(past),
    }
    far = F.abs(F.col("gain") - F.col("mean_gain")) > width * F.col("sd_gain")
    return gains.withColumns(stats).where((F.col("n_past") >= least) & far).select(key, day, "gain", *stats)


def filled_between(
    wanted: DataFrame, known: DataFrame, by: Sequence[str], time: str, value: str
) -> DataFrame:
    """``wanted`` with ``value`` filled from the nearest known ones before and after: in proportion to the time between
    both, or the only one there is.

    ``wanted`` has the columns ``by`` and ``time``, at times without a known value.
    """
    sides = as_of_join(as_of_join(wanted, known, by, time, [value], "before"), known, by, time, [value], "after", forward=True)
    micros = "timestampdiff(MICROSECOND, before.{0}, {1})"
    share = F.expr(micros.format(time, time)) / F.expr(micros.format(time, f"after.{time}"))
    rise = F.col(f"after.{value}") - F.col(f"before.{value}")
    between = F.col(f"before.{value}") + share * rise
    return sides.withColumn(value, F.coalesce(between, f"before.{value}", f"after.{value}")).drop("before", "after")
