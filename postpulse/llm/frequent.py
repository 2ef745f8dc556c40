"""The most frequent words of a table of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, n: str, limit: int) -> list[Row]:
    """The rows with the largest positive ``n``, at most ``limit`` of them, largest first.

    A histogram of the counts tells from which count on no more than ``limit`` rows are left, so only
    those come to the driver, however many tasks there are.  Rows that tie at that bound stay out together.
    """
    level = F.floor(F.log2(F.col(n)) * 32)
    rows, least = 0, None
    for step in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        rows += step["count"]
        if rows > limit:
            break
        least = step["level"]
    if least is None:
        return []
    first = counts.columns[0]
    return sorted(counts.where(level >= least).collect(), key=lambda r: (-r[n], r[first]))
