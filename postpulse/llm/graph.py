"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; the root is the component's least node.

    Rounds of star contraction: first each node's larger neighbours, then its smaller ones, are linked
    to the least node it knows.  The number of links never grows, and long chains shrink by half or
    more a round.  Each round is checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    stars, mark = _settled(stars)
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Stored, since Spark splits the rows of a node with very many links only if no aggregate stands before the join.
        least = least.checkpoint()
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars, now = _settled(small.union(least).distinct())
        if now == mark:
            roots = stars.select(F.col("v").alias("node")).distinct()
            return stars.toDF("node", "root").union(roots.select("node", F.col("node").alias("root")))
        mark = now


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links, stored, and a mark that changes when they do."""
    links = links.checkpoint()
    return links, tuple(links.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first())
