"""Results kept current from a :class:`~postpulse.plans.snapshot_store.SnapshotStore`.

After a batch is merged into the store, only the report days it touched are recomputed
and rewritten: the daily totals, the account totals and the duplicate-key audit of those
days.  Days a batch did not change keep their stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators import quality, totals
from postpulse.plans.snapshot_store import SnapshotStore
from postpulse.plans.storage import overwrite_days, read_days_table

DAILY_TOTALS_SCHEMA = T.StructType(
    [T.StructField("stats_dt", T.DateType())] + [T.StructField(t, T.DoubleType()) for t in totals.TOTALS]
)
ACCOUNT_TOTALS_SCHEMA = T.StructType(
    [T.StructField("stats_dt", T.DateType()), T.StructField("display_name", T.StringType())]
    + [T.StructField(t, T.DoubleType()) for t in totals.TOTALS]
)
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("external_object_id", T.StringType()),
        T.StructField("stats_dt", T.DateType()),
        T.StructField("count", T.LongType()),
    ]
)


def _days_of(store: SnapshotStore, days: list[dt.date]) -> DataFrame:
    return store.snapshot().where(F.col("stats_dt").isin(days))


def refresh_daily_totals(store: SnapshotStore, days: list[dt.date], path: str) -> None:
    """Rewrite the daily totals of ``days`` from the store's snapshot."""
    if days:
        overwrite_days(totals.daily_totals(_days_of(store, days)), path, days)


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    return read_days_table(spark, path, DAILY_TOTALS_SCHEMA)


def refresh_account_totals(store: SnapshotStore, days: list[dt.date], catalog: DataFrame, path: str) -> None:
    """Rewrite the account totals of ``days`` and the null-date group of unread catalogued posts.

    Per day, catalog rows pair with that day's snapshot rows (an inner join: the day-less rows
    are kept separately).  The null-date group holds one row per display name with catalogued
    posts that have no snapshot row on any day; its totals are null.  It is written even when
    ``days`` is empty, as before the first reading.
    """
    cat = catalog.withColumnRenamed("external_id", "external_object_id")
    per_day = totals.account_daily_totals(cat.join(_days_of(store, days), "external_object_id", "inner"))
    seen = store.snapshot().select("external_object_id").distinct()
    unread = cat.join(seen, "external_object_id", "left_anti")
    null_day = unread.select(
        F.lit(None).cast(T.DateType()).alias("stats_dt"),
        "display_name",
        *[F.lit(None).cast(T.DoubleType()).alias(t) for t in totals.TOTALS],
    ).distinct()
    overwrite_days(per_day.unionByName(null_day), path, [*days, None])


def read_account_totals(spark: SparkSession, path: str) -> DataFrame:
    return read_days_table(spark, path, ACCOUNT_TOTALS_SCHEMA)


def refresh_duplicate_audit(store: SnapshotStore, days: list[dt.date], path: str) -> None:
    """Rewrite the (post, day) keys holding several rows for ``days``; emptied days are cleared."""
    if days:
        overwrite_days(quality.duplicate_key_audit(_days_of(store, days)), path, days)


def read_duplicate_audit(spark: SparkSession, path: str) -> DataFrame:
    return read_days_table(spark, path, AUDIT_SCHEMA)
