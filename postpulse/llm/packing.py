"""Shards of near-equal size whose equal texts stay together, by best-fit-decreasing bin packing.

A group holds all documents of one text and is never divided.  Groups are taken from the largest to the
smallest, and each enters the shard with the least room that still holds it.  Groups of equal size are
interchangeable, so the packing works on counts of sizes: one step fills a shard with as many groups of
a size as fit, which gives the same shards as taking the groups one by one.

Only these counts come to the driver.  Sizes are told apart by their first ``SIZE_BITS`` binary digits, which
bounds the counts to about 400,000 whatever the corpus holds.  Which of a size's groups enter which shard, and
the places of the documents in a shard, are numbered by Spark in parts, so that no task takes a whole
shard or all groups of a size.

* A null text counts as an empty one; empty texts are a group like any other.
* Repeated rows each take their own place.
* A group above a shard's even share has a shard of its own, and the others share the rest evenly.
* An empty table gives an empty table.
"""

from __future__ import annotations

import posixpath
import random
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import shared_dir

#: Leading binary digits that tell sizes apart; sizes below 2 ** SIZE_BITS are exact.
SIZE_BITS = 14

#: Parts in which the members of a group are numbered.
PARTS = 1024


class Rooms:
    """Shards ordered by the room left in them, in a balanced search tree (a treap)."""

    def __init__(self) -> None:
        self._root: list | None = None  # [(room, shard), priority, left, right]
        self._priority = random.Random(0).random

    def add(self, room: int, shard: int) -> None:
        small, large = self._split(self._root, (room, shard))
        self._root = self._merge(self._merge(small, [(room, shard), self._priority(), None, None]), large)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        small, large = self._split(self._root, (size, -1))
        if large is None:
            self._root = small
            return None
        first = large
        while first[2]:
            first = first[2]
        _, rest = self._split(large, (first[0][0], first[0][1] + 1))
        self._root = self._merge(small, rest)
        return first[0]

    def _split(self, node: list | None, key: tuple) -> tuple[list | None, list | None]:
        """The nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, a: list | None, b: list | None) -> list | None:
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b


#: (size, groups of that size), largest first, and (size, groups, shard) in the same order.
Sizes = list[tuple[int, int]]
Packed = list[tuple[int, int, int]]


def best_fit(sizes: Sizes, capacity: int, limit: int | None = None) -> Packed | None:
    """Pack groups into shards of ``capacity``; None if that takes more than ``limit`` shards."""
    rooms, opened, packed = Rooms(), 0, []
    for size, count in sizes:
        while count:
            room, shard = rooms.take_tightest(size) or (max(capacity, size), opened)
            if shard == opened:
                if opened == limit:
                    return None
                opened += 1
            fit = min(count, room // size)
            rooms.add(room - fit * size, shard)
            packed.append((size, fit, shard))
            count -= fit
    return packed


def even_fit(sizes: Sizes, shards: int) -> Packed:
    """Pack groups into ``shards`` shards of the least capacity that best fit finds."""
    left = sum(size * count for size, count in sizes)
    sizes, own = list(sizes), []
    while sizes and sizes[0][0] * (shards - len(own)) > left and len(own) < shards - 1:
        size, count = sizes.pop(0)
        own.append((size, 1, shards - 1 - len(own)))
        left -= size
        if count > 1:
            sizes.insert(0, (size, count - 1))
    if not sizes:
        return own
    free = shards - len(own)
    low = -(-left // free)
    # With room for an even share and one more group, some shard always has space.
    high = low + sizes[0][0]
    best = best_fit(sizes, low, free)
    while best is None:
        middle = (low + high) // 2
        if high - low <= max(left // free >> 12, 1):
            best = best_fit(sizes, high, free)
        elif best_fit(sizes, middle, free):
            high = middle
        else:
            low = middle
    return own + best


def numbered(rows: DataFrame, group: str, order: list[str], into: str) -> DataFrame:
    """``rows`` with ``into``: 0, 1, 2 ... within each group, in no given order.

    Parts of a group are numbered apart and then moved behind one another.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    parts = rows.groupBy(group, "part").count()
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    placed = rows.withColumn("place", place).join(parts, [group, "part"])
    return placed.withColumn(into, F.col("before") + F.col("place")).drop("part", "place", "before")


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    text: str = "text",
    keep: list[str] | None = None,
    row_bytes: int = 8,
) -> DataFrame:
    """Documents with ``size``, ``shard`` and their place ``slot`` in it.

    A document's size is that of its text in UTF-8 plus ``row_bytes``.  Give either the number of ``shards``,
    which then hold nearly the same, or the ``capacity`` of a shard in bytes, of which as few as best fit
    finds are filled.  ``keep`` names the columns to return beside the new ones, all by default; a column that
    has the name of a new one is replaced.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    spark = docs.sparkSession
    root = posixpath.join(shared_dir(spark), "postpulse", "packing", uuid.uuid4().hex)
    names = [c for c in (docs.columns if keep is None else keep) if c not in ("size", "shard", "slot")]
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    # The user's columns travel in one struct, so that no name clashes with those used here.
    kept = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    size = (F.octet_length(body) + row_bytes).cast("bigint").alias("size")
    # Stored once, so that the ids stay with their rows.
    rows = docs.select(kept, size, F.xxhash64(body).alias("key"), F.monotonically_increasing_id().alias("id"))
    rows.write.parquet(posixpath.join(root, "rows"))
    rows = spark.read.parquet(posixpath.join(root, "rows"))

    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"))
    digits = F.greatest(F.length(F.bin("bytes")) - SIZE_BITS, F.lit(0))
    leading = F.call_function("shiftright", "bytes", digits)
    groups = groups.withColumn("about", F.call_function("shiftleft", leading, digits))
    counted = groups.groupBy("about").agg(F.count("key").alias("n"), F.sum("bytes").alias("bytes")).collect()
    sizes = sorted(((-(-r.bytes // r.n), r.n, r.about) for r in counted), reverse=True)
    of = {size: about for size, _, about in sizes}
    pairs = [(size, n) for size, n, _ in sizes]
    packed = even_fit(pairs, shards) if shards else best_fit(pairs, capacity)

    ranges, done = [], dict.fromkeys(of, 0)
    for size, n, shard in packed:
        ranges.append((of[size], done[size], done[size] + n, shard))
        done[size] += n
    table = spark.createDataFrame(ranges, "about bigint, first bigint, after bigint, shard int")
    ranked = numbered(groups, "about", ["key"], "rank")
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("after"))
    # At most one row for each size and shard.
    homes = ranked.join(F.broadcast(table), "about").where(inside).select("key", "shard")
    rows.join(homes, "key").write.parquet(posixpath.join(root, "assigned"))
    placed = numbered(spark.read.parquet(posixpath.join(root, "assigned")), "shard", ["id"], "slot")
    return placed.select(*[F.col(f"row.`{c}`") for c in names], "size", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write documents with ``shard`` and ``slot`` as Parquet, a folder for each shard, in order of their slots."""
    assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
