"""A stored latest-daily-snapshot table kept current from batches of new readings.

The store holds two tables under one folder, each partitioned by a day and a small number:

* ``history``: every usable reading of the range, by the day of its reading time (``ts_dt``) and
  by a hash of the batch that delivered it (``slice``).  Batches share slices, so the number of
  folders does not grow with the number of batches.
* ``snapshot``: the latest daily snapshot, by report day (``stats_dt``) and by a hash of the post
  (``slice``), with the reading time of each row.

Applying a batch touches the (post, day) keys whose latest time may change:

1. keys that receive a reading at or after their stored latest time (their new latest time
   is the batch's),
2. stored keys whose latest time equals the time of a batch reading filed under another day
   (a tie that now gains a reading), and
3. if the batch had been applied before with other readings: keys whose latest time is that of
   a reading which it no longer holds.

The touched keys are found first and written down.  The rows of each are then rebuilt from ``history``
by (post, latest time).  Unless the batch replaces readings, these times lie within the batch's own, so
only that stretch of ``history`` is read.  Only partitions with changes are rewritten.  Their new
content, of both tables, is first written to ``staging``, so the rewrite never reads the files it
replaces.  What is staged is noted in ``pending`` until it is in place; a job that dies between
deleting and writing a partition finishes that step when the next batch comes.  The result after any
sequence of batches, in any order, equals the snapshot computed over the readings that each batch
held when last applied.
"""

from __future__ import annotations

import datetime as dt
import zlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import ntz_literal, report_day
from postpulse.operators import snapshots
from postpulse.operators.joins import not_among, possibly_among
from postpulse.plans.storage import child, overwrite_table, read_days_table, read_table_or_empty
from postpulse.session import shared_dir

ID, TS = snapshots.ID, snapshots.TS
METRICS = snapshots.READING_METRICS

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(ID, T.StringType()),
        T.StructField(TS, T.TimestampNTZType()),
        *[T.StructField(m, T.LongType()) for m in METRICS],
        T.StructField("reading_dt", T.DateType()),
        T.StructField("ts_dt", T.DateType()),
        T.StructField("batch", T.StringType()),
        T.StructField("slice", T.IntegerType()),
    ]
)

STORED_SCHEMA = T.StructType(
    [
        T.StructField(ID, T.StringType()),
        *[T.StructField(m, T.LongType()) for m in METRICS],
        T.StructField(TS, T.TimestampNTZType()),
        T.StructField("reading_dt", T.DateType()),
        T.StructField("stats_dt", T.DateType()),
        T.StructField("slice", T.IntegerType()),
    ]
)

# Touched keys with their new latest time, null if no reading is left.
KEYS_SCHEMA = T.StructType([STORED_SCHEMA[c] for c in (ID, "stats_dt", TS, "slice")])

# Without a slice: a day of the snapshot with staged rows.  With one: a partition left without rows.
PENDING_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("slice", T.IntegerType()),
    ]
)
# The stored tables with their day columns.
DAY_COLUMNS = {"history": "ts_dt", "snapshot": "stats_dt"}
SCHEMAS = {"history": HISTORY_SCHEMA, "snapshot": STORED_SCHEMA}
READING = [c for c in HISTORY_SCHEMA.fieldNames() if c not in ("batch", "slice")]


class SnapshotStore:
    """The latest daily snapshot of ``start..end``, stored under ``root``.

    Each day of both tables is stored in ``slices`` slices; a store keeps the number it was begun with.
    """

    def __init__(self, spark: SparkSession, root: str, start: dt.date, end: dt.date, slices: int = 8):
        self.spark = spark
        self.root = root
        self.start = start
        self.end = end
        self.slices = slices
        self.history_path = child(root, "history")
        self.snapshot_path = child(root, "snapshot")
        self.staging_path = child(root, "staging")
        self.pending_path = child(root, "pending")

    # Reading ---------------------------------------------------------------------------
    def stored(self) -> DataFrame:
        """Stored rows with their reading time and the report day they were filed under."""
        return read_days_table(self.spark, self.snapshot_path, STORED_SCHEMA)

    def snapshot(self) -> DataFrame:
        """The current latest daily snapshot, in the usual seven columns."""
        return self.stored().select(*snapshots.SNAPSHOT_COLUMNS)

    def history(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.history_path, HISTORY_SCHEMA)

    # Writing ---------------------------------------------------------------------------
    def staged(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(child(self.staging_path, name))

    def note_pending(self, steps: Iterable[tuple[str, dt.date, int | None]]) -> None:
        rows = F.array(*[F.struct(*map(F.lit, step)) for step in steps])
        noted = F.inline(rows.cast(T.ArrayType(PENDING_SCHEMA)))
        overwrite_table(self.spark.range(0, 1, 1, 1).select(noted), self.pending_path)

    def pending(self) -> list[tuple[str, dt.date, int | None]]:
        # At most one row for each partition of the two tables.
        return [tuple(r) for r in read_table_or_empty(self.spark, self.pending_path, PENDING_SCHEMA).collect()]

    def put_in_place(self) -> None:
        """Replace the partitions that are staged or noted as empty; doing it twice changes nothing."""
        # A batch alone in its slice is written as it was read.  Batches that share one are joined in few files.
        shared = self.staged("history").agg(F.min("batch") != F.max("batch")).first()[0]
        for name, day in DAY_COLUMNS.items():
            staged = self.staged(name)
            if name == "snapshot" or shared:
                staged = staged.hint("rebalance", day, "slice")
            (
                staged.sortWithinPartitions(day, "slice", *["batch"] * (name == "history"), TS)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(day, "slice")
                .parquet(child(self.root, name))
            )
        for name, date, number in self.pending():
            if number is not None:
                nothing = self.staged(name).drop(DAY_COLUMNS[name], "slice").limit(0)
                overwrite_table(nothing, child(self.root, name, f"{DAY_COLUMNS[name]}={date}", f"slice={number}"))
        self.note_pending([])

    def finish_pending(self) -> set[dt.date]:
        """Put in place what an interrupted run had staged; return the report days it changes."""
        steps = self.pending()
        if steps:
            self.put_in_place()
        return {day for name, day, _ in steps if name == "snapshot"}

    def apply(self, batch: DataFrame, batch_key: str) -> list[dt.date]:
        """Merge one batch of raw readings; return the report days whose rows were replaced.

        ``batch_key`` names the batch.  Applying a batch again under its key replaces the readings it
        had delivered before; the same readings again change nothing.  Days that an interrupted run
        had left unfinished are returned too.
        """
        finished = self.finish_pending()
        number = zlib.crc32(batch_key.encode()) % self.slices
        of_slice = self.history().where(F.col("slice") == number)
        before = of_slice.where(F.col("batch") == batch_key)
        replaces = not before.isEmpty()
        usable = (
            snapshots.usable_readings(batch, self.start, self.end)
            .withColumns({"ts_dt": report_day(TS), "batch": F.lit(batch_key), "slice": F.lit(number)})
            .select(*HISTORY_SCHEMA.fieldNames())
        )
        overwrite_table(usable, child(self.staging_path, "history"))
        fresh = self.staged("history").where(F.col("batch") == batch_key)
        # The batch's reading-time range and report days (one small row); ties can only sit at those times.
        bounds = fresh.agg(
            F.min(TS).alias("lo"),
            F.max(TS).alias("hi"),
            F.collect_set("reading_dt").alias("days"),
            F.collect_set("ts_dt").alias("read_days"),
        ).first()
        if bounds.lo is None and not replaces:
            return sorted(finished)
        # What other batches hold in the partitions that this one replaces.
        replaced = set(bounds.read_days)
        if replaces:
            replaced.update(r.ts_dt for r in before.select("ts_dt").distinct().collect())
        others = of_slice.where((F.col("batch") != batch_key) & F.col("ts_dt").isin(list(replaced)))
        others.write.mode("append").parquet(child(self.staging_path, "history"))
        stored = self.stored()
        readings = self.history().where(F.col("batch") != batch_key).unionByName(fresh).select(*READING)

        # Every row of a stored key carries the key's latest time, so filtering rows to the
        # batch's time range (pushed to the scan) keeps exactly the keys that can tie.
        in_range = F.lit(False) if bounds.lo is None else F.col(TS).between(ntz_literal(bounds.lo), ntz_literal(bounds.hi))
        # Only the days the batch files readings under can advance.
        may_change = stored.where(F.col("stats_dt").isin(bounds.days) | in_range)
        # Advanced and tied keys alike have a latest time at which the batch holds a reading of the post.
        latest = (
            fresh.withColumnRenamed("reading_dt", "stats_dt")
            .select(ID, "stats_dt", TS)
            .unionByName(may_change.select(ID, "stats_dt", TS))
            .groupBy(ID, "stats_dt")
            .agg(F.max(TS).alias(TS))
            .join(fresh.select(ID, TS), [ID, TS], "left_semi")
        )
        if replaces:
            withdrawn = before.select(*READING).exceptAll(fresh.select(*READING)).select(ID, TS).distinct()
            shaken = stored.join(withdrawn, [ID, TS], "left_semi").select(ID, "stats_dt").distinct()
            left = readings.withColumnRenamed("reading_dt", "stats_dt").join(shaken, [ID, "stats_dt"], "left_semi")
            left_latest = left.groupBy(ID, "stats_dt").agg(F.max(TS).alias(TS))
            latest = latest.join(shaken, [ID, "stats_dt"], "left_anti").unionByName(
                shaken.join(left_latest, [ID, "stats_dt"], "left")
            )
        else:
            readings = readings.where(in_range & F.col("ts_dt").between(F.lit(bounds.lo.date()), F.lit(bounds.hi.date())))
        of_post = F.pmod(F.xxhash64(ID), F.lit(self.slices)).cast("int").alias("slice")
        keys_path = child(self.staging_path, "keys")
        overwrite_table(latest.select(ID, "stats_dt", TS, of_post), keys_path)
        keys = self.spark.read.schema(KEYS_SCHEMA).parquet(keys_path)
        # The history grows with every batch; only its readings at a changed key's time are shuffled.
        readings = possibly_among(readings, keys, ID, TS)
        rebuilt = keys.withColumn("ts_dt", report_day(TS)).join(readings, [ID, TS, "ts_dt"])
        # Partitions: bounded by the number of days in the range.
        touched = keys.select("stats_dt", "slice").distinct()
        partitions = [(r.stats_dt, r.slice) for r in touched.collect()]
        in_touched = F.concat_ws("/", "stats_dt", "slice").isin([f"{day}/{number}" for day, number in partitions])
        kept = not_among(stored.where(in_touched), keys, ID, "stats_dt")
        rows = kept.unionByName(rebuilt.select(*STORED_SCHEMA.fieldNames()))
        overwrite_table(rows, child(self.staging_path, "snapshot"))

        steps = [("snapshot", day, None) for day in sorted({day for day, _ in partitions})]
        if replaces:
            for name, changed in (("history", before.select("ts_dt", "slice")), ("snapshot", touched)):
                by = [DAY_COLUMNS[name], "slice"]
                emptied = changed.distinct().join(self.staged(name), by, "left_anti")
                steps += [(name, *r) for r in emptied.select(*by).collect()]
        self.note_pending(steps or [("history", self.start, None)])
        self.put_in_place()
        return sorted(finished | {day for name, day, _ in steps if name == "snapshot"})


def store_root(spark: SparkSession, name: str) -> str:
    return child(shared_dir(spark), "postpulse", "stores", name)
