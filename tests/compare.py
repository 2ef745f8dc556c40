"""Helpers to compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("post_stats", "posts", "accounts", "post_types", "account_stats")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Round to 9 significant digits: sums of doubles may differ in the last bits by order.
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, int, dt.date)):
        return int(v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> int:
    """Assert the Spark DataFrame and the SQL return the same rows (column order of Spark)."""
    cols, ref = duckdb_rows(tables_dir, sql)
    spark_cols = spark_df.columns
    assert sorted(cols) == sorted(spark_cols), (cols, spark_cols)
    idx = [cols.index(c) for c in spark_cols]
    ref = [tuple(r[i] for i in idx) for r in ref]
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(ref)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}"
        )
    return sum(got.values())
