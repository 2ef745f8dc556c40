"""What changed between two versions of a table without keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def revised_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that occur a different number of times in two tables of the same columns.

    ``n_before`` and ``n_after`` say how often; a changed row thus gives two, one only before and one only after.
    Nulls are equal.  Both tables meet in one aggregation, whose partial counts leave one row per distinct row
    and task to move, however often it is repeated.
    """
    tagged = before.withColumn("n_before", F.lit(1)).unionByName(after.withColumn("n_before", F.lit(0)))
    counts = tagged.groupBy(*before.columns).agg(
        F.sum("n_before").alias("n_before"), F.sum(1 - F.col("n_before")).alias("n_after")
    )
    return counts.where("n_before <> n_after")
