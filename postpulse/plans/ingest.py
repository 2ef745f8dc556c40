"""Loading raw exports into tables.

Readings are written partitioned by report day (``stats_dt``), so every later job that
filters a day range reads only those partitions.  Rows that can never match a post and day
(null id, report day or reading time) go unchanged to a quarantine table.  Both tables are
replaced as a whole, so rerunning over the same files yields the same tables.  Spark's writer
sorts each task's rows by the partition column, so no shuffle is needed to write by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import report_day
from postpulse.plans.storage import child, overwrite_table
from postpulse.session import job_dir
from postpulse.sources import load_tables
from postpulse.sources.schemas import POST_STATS_SCHEMA, READINGS_SCHEMA

KEY_COLUMNS = {"posts": "external_id", "accounts": "id", "post_types": "id"}


def accepted_condition():
    return F.col("external_object_id").isNotNull() & F.col("stats_date").isNotNull() & F.col("stats_ts").isNotNull()


def split_readings(post_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with ``stats_dt``, quarantined rows as read).  Together they are the input."""
    ok = accepted_condition()
    accepted = post_stats.where(ok).withColumn("stats_dt", report_day("stats_date"))
    quarantined = post_stats.where(~ok)
    return accepted, quarantined


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The ingested readings table, day-partitioned, with its declared schema."""
    return spark.read.schema(READINGS_SCHEMA).parquet(path).select(*READINGS_SCHEMA.fieldNames())


def ingest_post_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``readings`` (partitioned by ``stats_dt``) and ``quarantine``; return the readings."""
    root = out_dir or job_dir(spark, "ingest_post_stats", tables_dir)
    accepted, quarantined = split_readings(load_tables(spark, tables_dir).post_stats)
    # Rows of a day are brought together, so that not every task writes a file for every day.
    overwrite_table(accepted.hint("rebalance", "stats_dt"), child(root, "readings"), partition_by=["stats_dt"])
    overwrite_table(quarantined, child(root, "quarantine"))
    return read_readings(spark, child(root, "readings"))


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(POST_STATS_SCHEMA).parquet(child(out_root, "quarantine"))


def key_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct non-null keys, keys on several rows and null keys of one table."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(key).alias("n_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("n_repeated_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
    )


def ingest_dimensions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write posts, accounts and post_types unchanged; return one key profile row per table."""
    root = out_dir or job_dir(spark, "ingest_dimensions", tables_dir)
    t = load_tables(spark, tables_dir)
    profiles = []
    for name, df in (("posts", t.posts), ("accounts", t.accounts), ("post_types", t.post_types)):
        path = child(root, name)
        overwrite_table(df, path)
        written = spark.read.schema(df.schema).parquet(path)
        profiles.append(key_profile(written, name, KEY_COLUMNS[name]))
    result = profiles[0].unionByName(profiles[1]).unionByName(profiles[2])
    return result.select("table_name", "n_rows", "n_keys", "n_repeated_keys", "n_null_keys")


# Reference SQL (DuckDB dialect) over views named after the input tables.
INGEST_POST_STATS_SQL = """
SELECT *, CAST(stats_date AS DATE) AS stats_dt FROM post_stats
WHERE external_object_id IS NOT NULL AND stats_date IS NOT NULL AND stats_ts IS NOT NULL"""
INGEST_DIMENSIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT {key}) AS n_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))
         AS n_repeated_keys,
       count(*) FILTER (WHERE {key} IS NULL) AS n_null_keys FROM {table}"""
    for table, key in KEY_COLUMNS.items()
)
