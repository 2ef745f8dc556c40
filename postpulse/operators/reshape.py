"""Wide-to-long reshaping of metric tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def metrics_long(df: DataFrame, ids: Sequence[str], measures: Sequence[str] | None = None) -> DataFrame:
    """One row per input row and measure: the id columns, ``variable`` and ``value``.

    Every non-id column is a measure unless ``measures`` is given.  Null values stay as rows,
    so the row count is exactly the input's times the number of measures.  ``unpivot`` is an
    ``Expand`` inside whole-stage codegen; it never shuffles.
    """
    ids = list(ids)
    measures = [c for c in df.columns if c not in ids] if measures is None else list(measures)
    cast = df.select(*ids, *[F.col(m).cast(T.DoubleType()).alias(m) for m in measures])
    return cast.unpivot(ids, measures, "variable", "value")


def account_metrics_long(series: DataFrame) -> DataFrame:
    """An account series in long form with six variables: four totals plus its two dates.

    ``start_date`` and ``end_date`` become measures holding days since 1970-01-01 as doubles,
    the way the original analysis melted them together with the totals.
    """
    as_numbers = series.withColumns(
        {
            "start_date": F.unix_date("start_date").cast(T.DoubleType()),
            "end_date": F.unix_date("end_date").cast(T.DoubleType()),
        }
    )
    return metrics_long(as_numbers, ["stats_dt", "display_name"])
