"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Bounds under which a dimension is broadcast.  The type list is a fixed handful of rows;
# accounts grow with the data, so beyond the bound they take a shuffle join, where adaptive
# execution splits the partition of an account owning a large share of the posts.  The byte
# bound keeps every executor's copy small whatever the length of the names.
TYPES_BROADCAST_ROWS = 10_000
ACCOUNTS_BROADCAST_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Most bits of the bitmap that tells which rows can find a partner in a join: 16 MiB.
BITMAP_BITS = 1 << 27

# Estimated bytes a row costs beyond its text: a fixed header plus eight bytes per column.
_ROW_OVERHEAD_BYTES = 16
_FIXED_COLUMN_BYTES = 8


def _row_bytes(df: DataFrame) -> Column:
    size = F.lit(_ROW_OVERHEAD_BYTES + _FIXED_COLUMN_BYTES * len(df.columns))
    for f in df.schema.fields:
        if isinstance(f.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
    return size


def table_size(df: DataFrame) -> DataFrame:
    """One row: ``n`` rows and ``bytes``, their text length plus a fixed cost per value."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).cast("bigint").alias("bytes"))


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    The check is one aggregate over ``df`` (see :func:`table_size`).  It is partial in every
    task, so only one row per partition moves and no task ever receives the table's rows; its
    cost is one scan of the columns the join reads anyway.
    """
    size = table_size(df).first()
    return size["n"] <= max_rows and (size["bytes"] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` hinted for broadcast if it passes :func:`fits_broadcast`; beyond either bound it is
    returned unhinted and Spark plans a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def _marked(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with ``_possible``, which is false only where ``columns`` are surely not in ``keys``.

    The keys set bits of a bitmap by their hash.  It has 16 or more bits for each key, but no more than
    ``BITMAP_BITS``, so it is small enough to broadcast whatever the number of keys.
    """
    size = min(1 << max(keys.count() * 16, 1 << 15).bit_length(), BITMAP_BITS)
    bit = F.pmod(F.xxhash64(*columns), F.lit(size))
    bucket, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bitmap = keys.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    marked = rows.withColumns({"_bucket": bucket, "_place": place}).join(F.broadcast(bitmap), "_bucket", "left")
    byte = F.conv(F.hex(F.substring("_bits", F.expr("int(_place div 8) + 1"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, F.expr("int(_place % 8)")) == 1
    return marked.select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("_possible"))


def possibly_among(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``rows`` without most of those whose ``columns`` are not in ``keys``; none of the others is lost."""
    return _marked(rows, keys, *columns).where("_possible").drop("_possible")


def not_among(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``rows`` whose ``columns`` are not in ``keys``.  Only rows that may be among them are shuffled."""
    marked = _marked(rows, keys, *columns)
    doubtful = marked.where("_possible").join(keys, list(columns), "left_anti")
    return marked.where("NOT _possible").unionByName(doubtful).drop("_possible")
