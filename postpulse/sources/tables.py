"""Read the input tables with their declared schemas."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postpulse.sources.schemas import READINGS_SCHEMA, SCHEMAS


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema, so nothing is inferred from the files."""
    return spark.read.schema(schema).format(fmt).load(path)


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


@dataclass(frozen=True)
class Tables:
    post_stats: DataFrame
    posts: DataFrame
    accounts: DataFrame
    post_types: DataFrame


def load_tables(spark: SparkSession, tables_dir: str, readings_path: str | None = None) -> Tables:
    """The four project tables stored as ``<name>.parquet`` under ``tables_dir``.

    With ``readings_path``, readings come from an ingested table partitioned by ``stats_dt``
    instead of the raw export, so day-range filters prune whole partitions.
    """
    frames = {name: read_table(spark, table_path(tables_dir, name), schema) for name, schema in SCHEMAS.items()}
    if readings_path is not None:
        frames["post_stats"] = read_table(spark, readings_path, READINGS_SCHEMA)
    return Tables(**frames)


def register_views(spark: SparkSession, tables_dir: str) -> Tables:
    """Register the four tables as temporary views named after them, for SQL users."""
    tables = load_tables(spark, tables_dir)
    for name in SCHEMAS:
        getattr(tables, name).createOrReplaceTempView(name)
    return tables
