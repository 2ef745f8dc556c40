"""Hard negatives: for each anchor and positive, the nearest rows of another label that are not too near.

Scores are inner products of vectors with integer components.  An anchor's positives are its best rows of
the same label.  The negatives of a positive are the best rows of other labels whose score lies within a window
given in percent of the positive's score.

Both are searched by threshold joins in the manner of L2AP, of blocks of anchors with all rows:

1. Coordinates are taken in the order of their weight in the anchors.  A row's last coordinates stay out of the
   inverted index as long as their norm alone cannot bring any anchor of the block to its threshold.
2. Scores are accumulated over the index.  A pair whose score and remaining norms together stay below the
   threshold is dropped; the others are completed with the coordinates left out, which makes them exact.
3. Thresholds begin where a sixteenth of the rows lets one expect enough results.  Where they leave a list short, the
   search is repeated with the threshold that fills it for certain, at last the lower end of the window.

Each task keeps the best rows of a list only, so equal vectors in any number take no more room than others.  Anchors
come to the driver in blocks of about ``BLOCK_ANCHORS``, and nothing else of the table does.

* Rows with a null id or label, a null vector, or a null or non-finite component take no part.
* Vectors of different lengths are compared as if zeros followed the shorter one.
* Equal scores are ordered by id.  Rows with an anchor's id are never its positives or negatives; repeated anchors
  give repeated results.
* An anchor without positives, and a positive without negatives, has no row; an empty table gives an empty table.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import shared_dir

#: Anchors that are searched for at a time, and that one product of matrices takes.
BLOCK_ANCHORS = 2048
_CHUNK = 256

#: Groups of coordinates that a row's index takes or leaves out together.
_GROUPS = 8

#: One row in so many gives the first thresholds.
SAMPLE = 16

RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix, cut or filled with zeros to ``width``."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    if len(sizes) and (sizes == width).all():
        return values[offsets[0] : offsets[-1]].reshape(-1, width)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    for i, (start, size) in enumerate(zip(offsets, np.minimum(sizes, width))):
        out[i, :size] = values[start : start + size]
    return out


def _rest_norms(rows: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Norms of what is left of each row from each cut on, zero at the end."""
    squares = np.add.reduceat(rows.astype(np.float64) ** 2, cuts, axis=1)
    rest = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([rest, np.zeros((len(rows), 1))], axis=1))


def pairs_above(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (row, anchor, score) whose score reaches the anchor's ``least``, exactly."""
    width = anchors.shape[1]
    order = np.argsort(-(anchors.astype(np.float64) ** 2).sum(axis=0), kind="stable")
    cuts = np.unique(np.linspace(0, width, min(_GROUPS, width), endpoint=False).astype(int))
    ends = np.append(cuts[1:], width)
    rows, anchors = rows[:, order], anchors[:, order]
    rest, anchor_rest = _rest_norms(rows, cuts), _rest_norms(anchors, cuts)
    # Every partial sum is at most the product of the norms; whole numbers below these bounds are exact.
    most = rest[:, 0].max(initial=0) * anchor_rest[:, 0].max(initial=0)
    kind = np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64

    # Groups of coordinates that each row's index takes: the rest alone stays below every threshold.
    reach = (least / np.maximum(anchor_rest[:, 0], 1e-9)).min() * (1 - 1e-6)
    taken = (rest[:, :-1] >= reach).sum(axis=1) if reach > 0 else np.full(len(rows), len(cuts))
    by_length = np.argsort(-taken, kind="stable")
    rows, rest, taken = rows[by_length].astype(kind), rest[by_length], taken[by_length]
    found = np.zeros((len(rows), len(anchors)), dtype=kind)
    anchors = anchors.astype(kind)
    for group, (start, end) in enumerate(zip(cuts, ends)):
        posted = int(np.searchsorted(-taken, -group))
        found[:posted] += rows[:posted, start:end] @ anchors[:, start:end].T
    left_out = rest[np.arange(len(rows)), taken]
    possible = found + left_out[:, None] * anchor_rest.T[taken] * (1 + 1e-6) + (left_out > 0)[:, None] >= least
    possible[taken == 0] = False
    row, anchor = np.nonzero(possible)
    score = found[row, anchor]
    open_pairs = np.flatnonzero(taken[row] < len(cuts))
    for some in np.array_split(open_pairs, len(open_pairs) // 65536 + 1):
        missing = np.arange(width) >= np.append(cuts, width)[taken[row[some]]][:, None]
        score[some] += np.einsum("ij,ij->i", np.where(missing, rows[row[some]], 0), anchors[anchor[some]])
    score = score.astype(np.int64)
    kept = score >= least[anchor]
    return by_length[row[kept]], anchor[kept], score[kept]


@dataclass
class _Block:
    """Anchors with lists to fill: ``low`` and ``high`` bound the scores of each anchor's lists."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    low: np.ndarray
    high: np.ndarray
    size: int

    def cut(self, lists: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``size`` rows of each list."""
        order = np.lexsort((ids, -scores, lists))
        lists = lists[order]
        first = np.searchsorted(lists, lists)
        order = order[np.arange(len(lists)) - first < self.size]
        return np.sort(lists[np.arange(len(lists)) - first < self.size]), ids[order], scores[order]

    def search(self, least: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of each list among the batches, from the thresholds ``least`` on."""
        n_lists = self.low.shape[1]
        best = (np.zeros(0, np.int64),) * 3
        # Anchors with like thresholds share an index; those without a list to fill are left out.
        floor = least.min(axis=1)
        wanted = np.flatnonzero(floor < np.inf)
        wanted = wanted[np.argsort(-floor[wanted], kind="stable")]
        for batch in batches:
            ids = batch.column(0).to_numpy()
            labels = batch.column(1).to_numpy()
            rows = _matrix(batch.column(2), self.vectors.shape[1])
            for start in range(0, len(wanted), _CHUNK):
                some = wanted[start : start + _CHUNK]
                row, anchor, score = pairs_above(rows, self.vectors[some], floor[some])
                anchor = some[anchor]
                fits = (labels[row] == self.labels[anchor]) == self.same_label
                fits &= ids[row] != self.ids[anchor]
                row, anchor, score = row[fits], anchor[fits], score[fits]
                found = [best]
                for i in range(n_lists):
                    inside = (score >= least[anchor, i]) & (score <= self.high[anchor, i])
                    found.append((anchor[inside] * n_lists + i, ids[row[inside]], score[inside]))
                best = self.cut(*map(np.concatenate, zip(*found)))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best], ["list", "id", "score"])

    def best_of(self, rows: DataFrame, least: np.ndarray) -> DataFrame:
        """``list, id, score, rank`` over all of ``rows``."""
        found = rows.mapInArrow(lambda batches: self.search(least, batches), "list bigint, id bigint, score bigint")
        rank = F.row_number().over(Window.partitionBy("list").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= self.size)

    def fill(self, rows: DataFrame, sample: DataFrame, path: str) -> DataFrame:
        """Write and return the best rows of every list, lowering thresholds until the lists are full."""
        spark = rows.sparkSession
        sampled = np.full((*self.low.shape, self.size), -np.inf)
        for r in self.best_of(sample, self.low).collect():  # at most a full list each
            sampled[*divmod(r.list, self.low.shape[1]), r.rank - 1] = r.score
        short = self.low < np.inf
        # More than a full list is expected above the sample's first rows, and a full one is sure above its last.
        for step, place in enumerate((self.size // 8, self.size - 1)):
            least = np.where(short, np.maximum(sampled[:, :, place], self.low), np.inf)
            part = posixpath.join(path, f"step={step}")
            self.best_of(rows, least).write.parquet(part)
            counts = np.zeros(self.low.size, np.int64)
            for r in spark.read.parquet(part).groupBy("list").count().collect():
                counts[r["list"]] = r["count"]
            short &= (counts.reshape(self.low.shape) < self.size) & (least > self.low)
            if not short.any():
                break
        last = F.max("step").over(Window.partitionBy("list"))
        return spark.read.parquet(path).withColumn("last", last).where("step = last").drop("step", "last")


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """The hard negatives of each anchor's positives, numbered from 1 by ``rank``.

    ``is_anchor`` marks the rows to mine for.  A component ``x`` counts as ``floor(scale * x)``; ``window`` gives the
    least and the greatest score of a negative in percent of the positive's.
    """
    spark = rows.sparkSession
    root = posixpath.join(shared_dir(spark), "postpulse", "hard_negatives", uuid.uuid4().hex)
    v = F.col(f"`{vector}`").cast("array<double>")
    usable = F.col(f"`{vec_id}`").isNotNull() & F.col(f"`{label}`").isNotNull() & v.isNotNull()
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    stored = rows.where(usable & finite).select(
        F.col(f"`{vec_id}`").cast("bigint").alias("id"),
        F.xxhash64(F.col(f"`{label}`")).alias("label"),
        F.transform(v, lambda x: F.floor(x * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    stored.write.parquet(posixpath.join(root, "rows"))
    stored = spark.read.parquet(posixpath.join(root, "rows"))
    all_rows = stored.select("id", "label", "vector")
    all_rows.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0).write.parquet(posixpath.join(root, "sample"))
    sample = spark.read.parquet(posixpath.join(root, "sample"))
    anchors = stored.where("is_anchor")
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(blocks, 1))).cast("int"))
    anchors.write.partitionBy("block").parquet(posixpath.join(root, "anchors"))

    spark.createDataFrame([], RESULT).write.parquet(posixpath.join(root, "found", "block=-1"))
    for i in range(blocks):
        table = spark.read.parquet(posixpath.join(root, "anchors")).where(F.col("block") == i).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        column = table["vector"].chunk(0)
        vectors = _matrix(column, max(int(np.diff(column.offsets.to_numpy()).max()), 1))
        every = np.full((len(ids), 1), -np.inf)
        block = _Block(ids, labels, vectors, True, every, -every, positives)
        found = block.fill(all_rows, sample, posixpath.join(root, "positives", str(i))).collect()

        low = np.full((len(ids), positives), np.inf)
        high = -low
        pairs = []
        for r in found:
            least, most = -(-window[0] * r.score // 100), window[1] * r.score // 100
            if least <= most:
                low[r.list, r.rank - 1], high[r.list, r.rank - 1] = least, most
                pairs.append((r.list * positives + r.rank - 1, int(ids[r.list]), r.id, r.score))
        if not pairs:
            continue
        block = _Block(ids, labels, vectors, False, low, high, negatives)
        found = block.fill(all_rows, sample, posixpath.join(root, "negatives", str(i)))
        # One row for each positive of the block.
        of = spark.createDataFrame(pairs, "list bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
        named = found.join(F.broadcast(of), "list").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        named.write.parquet(posixpath.join(root, "found", f"block={i}"))
    return spark.read.schema(RESULT).parquet(posixpath.join(root, "found")).drop("block")
