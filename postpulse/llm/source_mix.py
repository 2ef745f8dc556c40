"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order.  A document's virtual finish time is the
source's size up to and with that document, divided by the source's target, so at any time every
source has given the same share of its target.  A source whose target is larger than itself starts
its queue again.  Sorted by finish time over all sources, the copies make one queue, and the mix is what
this queue holds up to the total budget.

The budget is the size of the whole corpus.  Sources share it by weight, up to ``max_repeats`` times
their own size; what is above that goes to the others by weight.

All of it is built-in DataFrame work.  A source of any size is spread over many slices of its
shuffled order, and the common queue over ranges of time; only the range in which the budget ends is sorted to
find the cut.  Null texts have size 0; documents of size 0 are never needed and are taken 0 times.
Documents without a source form a source of their own, the last.  Rows that agree in id, source and
size end together and are taken equally often.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import shared_dir

#: Slices of each source's shuffled order; sums of sizes are taken per slice first.
SLICES = 4096

#: Ranges of the common queue in one unit of time, in which every source gives its target, and the last time told apart.
RANGES = 1 << 16
LAST_TIME = 4

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Each source's target, from one row per source with ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn.  A source reaches its bound
    before others when its bound per weight is smaller, so one pass in that order finds the level at
    which the rest of the budget meets the rest of the weights.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    rows = sizes.withColumn("_weight", weight).withColumn("_bound", F.col("source_size") * float(max_repeats))
    order = Window.orderBy(F.col("_bound") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_bound").over(before), F.lit(0.0))
    levelled = rows.withColumn("_level", left / F.sum("_weight").over(after))
    level = F.max("_level").over(everything)
    return levelled.select("source", "source_size", F.least("_bound", level * F.col("_weight")).alias("target"))


def plan_mix(
    docs: DataFrame,
    size: Column | None = None,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, repeats, taken, finish``.

    ``repeats`` tells how often the mix takes the document, ``taken`` is that times its size, and
    ``finish`` is the virtual time at which its first copy ends.
    """
    size = word_count(F.col("text").cast("string")) if size is None else size
    shuffled = F.xxhash64(F.col("doc_id"), F.lit(seed))
    spark, path = docs.sparkSession, posixpath.join(shared_dir(docs.sparkSession), "postpulse", "source_mix", uuid.uuid4().hex)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(posixpath.join(path, name))
        return spark.read.parquet(posixpath.join(path, name))

    # Words are counted once.
    rows = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    rows = rows.select("*", shuffled.alias("_place"), F.pmod(shuffled, F.lit(SLICES)).alias("_slice"))
    slices = rows.groupBy("source", "_slice").agg(F.sum("size").alias("_slice_size"))
    order = Window.partitionBy("source").orderBy("_slice")
    whole = Window.partitionBy("source")
    slices = slices.select(
        F.col("source").alias("_source"),
        F.col("_slice").alias("_of"),
        (F.sum("_slice_size").over(order) - F.col("_slice_size")).alias("_before"),
        F.sum("_slice_size").over(whole).alias("source_size"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).select(F.col("source").alias("_named"), "target")
    slices = slices.join(targets, F.col("_source").eqNullSafe(F.col("_named"))).drop("_named")

    # Rows that agree in all of these end together.
    within = Window.partitionBy("source", "_slice").orderBy("_place", "doc_id", "size")
    queued = rows.withColumn("_end", F.sum("size").over(within))
    queued = queued.join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_of")))
    end, total, target, size = F.col("_before") + F.col("_end"), F.col("source_size"), F.col("target"), F.col("size")
    queued = queued.withColumn("_end", end)
    end = F.col("_end")

    queued = queued.select("doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "_end")
    queued = stored(queued, "queued")

    # The common queue: copy number e of a document ends at (e * source size + end) / target.
    copies = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda e: (e * F.col("source_size") + F.col("_end")) / F.col("target")
    )
    queued = queued.withColumn("_ends", F.when((F.col("size") > 0) & (F.col("target") > 0), copies))

    def time_range(end: Column) -> Column:
        return F.floor(F.least(end, F.lit(float(LAST_TIME))) * RANGES)

    queue = queued.select("size", "source", F.explode("_ends").alias("_at")).withColumn("_range", time_range(F.col("_at")))
    in_order = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = queue.groupBy("_range").agg(F.sum("size").alias("_held")).withColumn("_until", F.sum("_held").over(in_order))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    # The range in which the budget ends, and what the queue holds before it.
    cut = ranges.where(F.col("_until") > budget).orderBy("_range").first()
    last, before = (cut["_range"], cut["_until"] - cut["_held"]) if cut else (LAST_TIME * RANGES + 1, 0)
    place = F.struct("_at", F.col("source").isNull().alias("_none"), F.coalesce("source", F.lit("")).alias("_name"))
    running = before + F.sum("size").over(Window.orderBy("_place"))
    within = queue.where(F.col("_range") == last).select("size", place.alias("_place")).withColumn("_until", running)
    stop = within.where(F.col("_until") <= budget).agg(F.max("_place").alias("stop")).first().stop

    def fits(end: Column) -> Column:
        if stop is None:  # not even the first copy of the last range
            return F.lit(False)
        at, none, name = map(F.lit, stop)
        own = F.struct(F.col("source").isNull(), F.coalesce("source", F.lit("")))
        return (end < at) | (end == at) & (own <= F.struct(none, name))

    taken = F.filter("_ends", lambda end: (time_range(end) < last) | (time_range(end) == last) & fits(end))
    repeats = F.coalesce(F.size(taken), F.lit(0)).cast("bigint")
    repeats = F.when(F.col("_ends").isNull(), F.lit(0).cast("bigint")).otherwise(repeats)
    planned = queued.withColumn("repeats", repeats).withColumn("taken", F.col("repeats") * F.col("size"))
    finish = F.try_divide("_end", "target").alias("finish")
    return planned.select("doc_id", "source", "size", "source_size", "target", "repeats", "taken", finish)


def apply_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The mix in order of the common queue: ``docs`` with each row as often as it is taken.

    Rows without words stay once, before the others.
    """
    plan = plan_mix(docs, weights=weights, max_repeats=max_repeats, seed=seed).where("size > 0 and repeats > 0")
    # Equal rows have equal plans.
    plan = plan.dropDuplicates(["doc_id", "source", "size"])
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("doc_id").alias("_id"),
        F.col("source").cast("string").alias("_source"),
        word_count(F.col("text").cast("string")).alias("_size"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    times = F.when(F.col("_size") == 0, 1).otherwise(F.coalesce("repeats", F.lit(0))).cast("int")
    copies = rows.join(plan, same, "left").where(times > 0)
    copies = copies.select("row", "finish", F.try_divide("source_size", "target").alias("round"), F.explode(F.sequence(F.lit(0), times - 1)).alias("copy"))
    return copies.orderBy(F.col("finish") + F.col("copy") * F.col("round")).select("row.*")
