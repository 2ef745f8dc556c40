"""Writing and reading result tables in a shared folder.

* :func:`overwrite_table` replaces a whole table (a rerun gives the same table, not a doubled one).
* :func:`overwrite_days` replaces only the day partitions it is given.  Spark's dynamic
  partition overwrite only replaces partitions that receive rows, so the rows of each day are
  counted during the write, and the files of a day without any are replaced by an empty one.
* :class:`Ledger` records finished steps of a resumable job in a small Parquet table.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folder name that Spark gives to the partition of null keys.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def overwrite_days(
    df: DataFrame, path: str, days: Iterable[dt.date | None], day_column: str = "stats_dt"
) -> None:
    """Replace the partitions of ``days`` (null allowed) with the rows of ``df`` for those days."""
    days = list(days)
    if not days:
        return
    written = Observation()
    counts = [
        F.count_if(F.col(day_column).eqNullSafe(F.lit(day).cast("date"))).alias(f"n{i}") for i, day in enumerate(days)
    ]
    (
        df.observe(written, *counts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .parquet(path)
    )
    n_rows = written.get
    nothing = df.drop(day_column).limit(0)
    for i, day in enumerate(days):
        if not n_rows[f"n{i}"]:
            overwrite_table(nothing, child(path, f"{day_column}={day or NULL_PARTITION}"))


def read_days_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a table written by :func:`overwrite_days`, in ``schema`` order."""
    return read_table_or_empty(spark, path, schema).select(*schema.fieldNames())


def input_mark(*tables: DataFrame) -> str:
    """A short text that changes when a file with rows of the tables is added, removed or rewritten.

    Each row of a table read straight from files, perhaps filtered, carries its file's name, size and
    time; the tasks reduce these to one number, so no list of files is passed around.  Other tables,
    such as unions, are known by the list of their files, and have no mark if they read none.
    """
    states = []
    for i, df in enumerate(tables):
        try:
            files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
            state = F.xxhash64(F.lit(i), "file_path", "file_size", F.unix_micros("file_modification_time"))
            states.append(files.select(state.alias("state")))
        except AnalysisException:
            names = sorted(set(df.inputFiles()))
            if names:
                listed = df.sparkSession.read.format("binaryFile").load(names)
                state = F.xxhash64(F.lit(i), "path", "length", F.unix_micros("modificationTime"))
                states.append(listed.select(state.alias("state")))
    if not states:
        return ""
    n, mark = reduce(DataFrame.unionByName, states).agg(F.count("state"), F.bit_xor("state")).first()
    return f"{n}-{(mark or 0) % (1 << 64):x}"


class Ledger:
    """Finished steps of a resumable job: one row per step with a row count."""

    SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("n_rows", T.LongType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def done(self) -> dict[str, int]:
        df = read_table_or_empty(self.spark, self.path, self.SCHEMA)
        # The ledger holds one small row per finished step.
        return {r.step: r.n_rows for r in df.collect()}

    def record(self, step: str, n_rows: int) -> None:
        self.record_many([(step, n_rows)])

    def record_many(self, steps: list[tuple[str, int]]) -> None:
        rows = [(step, int(n)) for step, n in steps]
        self.spark.createDataFrame(rows, self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def child(root: str, *names: str) -> str:
    return posixpath.join(root, *names)
