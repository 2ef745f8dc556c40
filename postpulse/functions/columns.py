"""Column builders.  All return JVM-side expressions that stay inside whole-stage codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def report_day(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp (the timestamps hold UTC time without a zone)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def ntz_literal(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so it never depends on a time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def in_day_range(ts: Column | str, start: dt.date | None, end: dt.date | None) -> Column:
    """``start <= date(ts) <= end`` written as a half-open timestamp range.

    The comparison is on the raw column, so it reaches the Parquet scan as a pushed filter
    and can skip row groups.  A missing bound is open; a null timestamp never matches.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= ntz_literal(start))
    if end is not None:
        cond = cond & (c < ntz_literal(end + dt.timedelta(days=1)))
    return cond


def null_propagating_sum(c: str) -> Column:
    """Sum that is null as soon as one summed value is null (and for an all-null group).

    Spark's ``sum`` skips nulls; comparing the non-null count with the row count keeps the
    aggregate partial (map-side combinable) while giving the propagating result.
    """
    return F.when(F.count(F.col(c)) == F.count(F.lit(1)), F.sum(F.col(c)))


def numeric(c: str, data_type: T.DataType | None = None) -> Column:
    """A metric as a number: text metrics are parsed, and unparseable text becomes null."""
    if isinstance(data_type, T.StringType):
        return F.col(c).try_cast(T.DoubleType())
    return F.col(c)


def metric_total(
    c: str, skip_nulls: bool = False, alias: str | None = None, data_type: T.DataType | None = None
) -> Column:
    """A metric total as a double.

    Integer metrics are summed exactly as BIGINT and cast once, so the result does not depend
    on partition order.  ``skip_nulls`` sums the non-null values (null only when all are null).
    """
    value = numeric(c, data_type)
    if skip_nulls:
        summed = F.sum(value)
    else:
        summed = F.when(F.count(value) == F.count(F.lit(1)), F.sum(value))
    return summed.cast(T.DoubleType()).alias(alias or f"total_{c}")


def is_missing(c: str, data_type: T.DataType) -> Column:
    """Null, or NaN on floating-point columns (NaN cannot occur in other types)."""
    missing = F.col(c).isNull()
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        missing = missing | F.isnan(F.col(c))
    return missing


def day_label(day: Column | str) -> Column:
    """English month and day, such as 'Dec 05'."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "MMM dd")
