"""Audits of readings and snapshots: repeated keys, missing values, reading cadence, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import is_missing, report_day


def duplicate_key_audit(df: DataFrame, keys: Sequence[str] = ("external_object_id", "stats_dt")) -> DataFrame:
    """Keys occurring on more than one row, with their ``count``.  Reports only; removes nothing."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def missing_value_profile(df: DataFrame) -> DataFrame:
    """``column_name, n_missing`` for every column, zero counts included.

    One pass: a conditional count per column in a single aggregate, then unpivoted.
    NaN counts as missing on floating-point columns.
    """
    counts = df.agg(
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields]
    )
    return counts.unpivot([], list(df.columns), "column_name", "n_missing")


def late_reading_profile(post_stats: DataFrame) -> DataFrame:
    """Per report day: readings, null reading times, and readings taken on a later or earlier day."""
    late = F.col("taken_dt") > F.col("stats_dt")
    return (
        post_stats.where(F.col("stats_date").isNotNull())
        .select(report_day("stats_date").alias("stats_dt"), report_day("stats_ts").alias("taken_dt"))
        .groupBy("stats_dt")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count_if(F.col("taken_dt").isNull()).alias("n_null_ts"),
            F.count_if(late).alias("n_late"),
            F.count_if(F.col("taken_dt") < F.col("stats_dt")).alias("n_early"),
            F.max(F.when(late, F.datediff("taken_dt", "stats_dt"))).alias("max_late_days"),
        )
    )


def readings_per_post_day(post_stats: DataFrame) -> DataFrame:
    """Reading cadence per (post, report day) over the whole table.

    Two aggregates: readings are first counted per (post, day, reading time), which spreads
    a busy post over many groups, then rolled up per (post, day) with a partial aggregate.
    """
    per_time = (
        post_stats.where(F.col("external_object_id").isNotNull() & F.col("stats_date").isNotNull())
        .groupBy("external_object_id", report_day("stats_date").alias("stats_dt"), "stats_ts")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_time.groupBy("external_object_id", "stats_dt").agg(
        F.sum("n").alias("n_readings"),
        F.count("stats_ts").alias("n_timestamps"),
        F.min("stats_ts").alias("first_ts"),
        F.max("stats_ts").alias("last_ts"),
        F.coalesce(F.max_by("n", "stats_ts"), F.lit(0)).cast("bigint").alias("n_at_last"),
    )
