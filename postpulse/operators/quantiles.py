"""Exact medians by distributed selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.joins import bounded_broadcast
from postpulse.session import shared_dir

#: Parts into which each round divides the values still in question.
BINS = 1024

#: Groups up to which the bounds of a round are broadcast.
GROUPS_BROADCAST_ROWS = 100_000


def exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys`` and ``median_value``, the exact median of the whole numbers in ``value``, a mean if two are in the middle.

    No group is sorted or gathered in a task.  Each round counts the values in question in ``BINS`` even bins and keeps
    the bin that holds the middle, so the rounds are as many as the range of values has powers of ``BINS``.  Missing
    values do not count, null keys form groups, and a group without values has no row.
    """
    shared_dir(df.sparkSession)
    # Null keys are equal inside a struct.
    group = F.struct(*keys).alias("group")
    values = df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).cast("bigint").alias("value"))
    values = values.agg(F.count(F.lit(1)).alias("n")).checkpoint()
    middle = F.array_distinct(F.array(F.expr("(total - 1) div 2"), F.expr("total div 2")))
    sought = (
        values.groupBy("group")
        .agg(F.sum("n").alias("total"), F.min("value").alias("low"), F.max("value").alias("high"))
        .select("group", F.explode(middle).alias("place"), "low", "high", F.lit(0).cast("bigint").alias("below"))
    )
    while not (sought := sought.checkpoint()).where("low < high").isEmpty():
        sought = _narrowed(values, sought)
    return sought.groupBy("group").agg(F.avg("low").alias("median_value")).select("group.*", "median_value")


def _narrowed(values: DataFrame, sought: DataFrame) -> DataFrame:
    """The bin that holds each place sought; ``below`` counts the values under it."""
    step = F.expr(f"greatest((high - low) div {BINS} + 1, 1)")
    bounds = bounded_broadcast(sought.withColumn("step", step), GROUPS_BROADCAST_ROWS)
    inside = values.join(bounds, "group").where("value BETWEEN low AND high")
    bins = inside.groupBy("group", "place", "low", "high", "step", "below", F.expr("(value - low) div step").alias("bin"))
    until = Window.partitionBy("group", "place").orderBy("bin")
    counted = bins.agg(F.sum("n").alias("n")).withColumn("until", F.col("below") + F.sum("n").over(until))
    held = counted.where("place < until AND place >= until - n")
    low = F.expr("low + bin * step")
    return held.select("group", "place", low.alias("low"), F.least("high", low + F.col("step") - 1).alias("high"), F.expr("until - n").alias("below"))
