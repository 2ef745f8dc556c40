"""Fingerprints that tell how much two versions of a text differ: invertible Bloom lookup sketches.

A text is cut into paragraphs at line breaks, and long ones further after words that a hash selects,
so the cuts stay in place when other parts change.  Each paragraph's digest is added to three cells of
a small table, which keep the number, the sum and a check sum of their digests.  Subtracting two tables
cancels what the texts share.  Cells with one digest left give it away; taking it out of its other cells
uncovers more, until every differing digest is known.  If that gets stuck, both tables are made again
with twice the cells.

The likeness of two texts is the share of their paragraphs, repeats counted, that they have in common:
1 for equal texts, two empty ones included.  Null counts as empty.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import SLICE_BYTES
from postpulse.llm.textscan import SpanHasher, Words, mix, slices

#: Cells of each of the three parts of a fingerprint's table.
CELLS = 8

#: One in so many words ends a paragraph, besides line breaks.
WORDS_PER_CUT = 8


def digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and digest of every paragraph; the second of two equal ones has another digest."""
    words = Words(pa.array(texts, pa.large_string()))
    data, at = words.data, words.offsets
    chosen = words.ends[words.hashes % np.uint64(WORDS_PER_CUT) == 0]
    cuts = np.unique(np.concatenate([at, chosen, np.flatnonzero(data == 10) + 1]))
    starts, ends = cuts[:-1], cuts[1:]
    doc = np.searchsorted(at, starts, side="right") - 1
    found = SpanHasher(np.frombuffer(b"".join(t.encode() for t in texts), np.uint8)).spans(starts, ends)
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    number = np.arange(len(doc)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(doc) else np.zeros(0, np.int64)
    return doc, mix(found + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Tables:
    """One table of ``3 * cells`` cells for each of ``n`` texts."""

    def __init__(self, n: int, cells: int):
        self.cells = cells
        self.count = np.zeros((n, 3 * cells), dtype=np.int64)
        self.sum = np.zeros((n, 3 * cells), dtype=np.uint64)
        self.check = np.zeros((n, 3 * cells), dtype=np.uint64)

    def add(self, doc: np.ndarray, digest: np.ndarray, sign: np.ndarray | int = 1) -> None:
        check = mix(digest + np.uint64(1))
        sign = np.broadcast_to(np.asarray(sign, dtype=np.int64), doc.shape)
        factor = sign.astype(np.uint64)  # -1 wraps around, as the sums do
        for part in range(3):
            cell = (digest >> np.uint64(20 * part)) % np.uint64(self.cells)
            at = doc * (3 * self.cells) + part * self.cells + cell.astype(np.int64)
            np.add.at(self.count.reshape(-1), at, sign)
            np.add.at(self.sum.reshape(-1), at, digest * factor)
            np.add.at(self.check.reshape(-1), at, check * factor)

    def minus(self, other: Tables, own: np.ndarray, others: np.ndarray) -> Tables:
        out = Tables(0, self.cells)
        out.count = self.count[own] - other.count[others]
        out.sum = self.sum[own] - other.sum[others]
        out.check = self.check[own] - other.check[others]
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row and digest of all that could be recovered, and which rows were recovered in full."""
        rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        while True:
            digest = self.sum * self.count.astype(np.uint64)
            single = np.abs(self.count) == 1
            row, cell = np.nonzero(single)
            value, sign = digest[row, cell], self.count[row, cell]
            right = self.check[row, cell] * sign.astype(np.uint64) == mix(value + np.uint64(1))
            row, value, sign = row[right], value[right], sign[right]
            if not len(row):
                clean = (self.count == 0).all(axis=1) & (self.sum == 0).all(axis=1) & (self.check == 0).all(axis=1)
                return np.concatenate(rows), np.concatenate(found), clean
            order = np.lexsort((value, row))
            row, value, sign = row[order], value[order], sign[order]
            first = np.ones(len(row), dtype=bool)
            first[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
            row, value, sign = row[first], value[first], sign[first]
            self.add(row, value, -sign)
            rows.append(row), found.append(value)

    def text(self, i: int) -> str:
        raw = self.count[i].astype("<u4").tobytes() + self.sum[i].tobytes() + self.check[i].astype("<u4").tobytes()
        return base64.b64encode(raw).decode()


def likeness(doc: np.ndarray, digest: np.ndarray, n: int, pairs: np.ndarray, small: Tables) -> np.ndarray:
    """The share of common paragraphs for each row of ``pairs``, two text numbers."""
    out = np.ones(len(pairs))
    sizes = np.bincount(doc, minlength=n)
    total = sizes[pairs].sum(axis=1)
    open_pairs, cells, tables = np.arange(len(pairs)), small.cells, small
    starts = np.searchsorted(doc, np.arange(n + 1))
    while len(open_pairs):
        if cells != small.cells:
            # Only texts that are still compared get larger tables.
            used, place = np.unique(pairs[open_pairs], return_inverse=True)
            lengths = sizes[used]
            ends = np.cumsum(lengths)
            at = np.arange(ends[-1]) + np.repeat(starts[used] - (ends - lengths), lengths)
            tables = Tables(len(used), cells)
            tables.add(np.repeat(np.arange(len(used)), lengths), digest[at])
            left, right = place.reshape(-1, 2).T
        else:
            left, right = pairs[open_pairs].T
        row, _, clean = tables.minus(tables, left, right).peel()
        differing = np.bincount(row, minlength=len(open_pairs))
        done = open_pairs[clean]
        out[done] = 1 - differing[clean] / np.maximum(total[done], 1)
        open_pairs, cells = open_pairs[~clean], 2 * cells
    return out


def _with_neighbours(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` in ``parts`` ranges of descending ``_id``; each range ends with a copy of the next one's first row.

    Only the bounds of the ranges and the first id in each come to the driver.
    """
    order = F.coalesce(F.col("_id"), F.lit(-(1 << 63)))
    bounds = rows.select(order.cast("double").alias("o")).approxQuantile("o", [i / parts for i in range(1, parts)], 0.2 / parts)
    edges = np.unique(np.array(bounds, dtype=np.float64))[::-1]

    @F.pandas_udf("int")
    def part_of(ids):
        return ids.__class__(np.searchsorted(-edges, -ids.to_numpy(dtype=np.float64), side="left").astype(np.int32))

    first = rows.select(order.alias("o")).withColumn("p", part_of(F.col("o").cast("double")))
    heads = {r.p: r.o for r in first.groupBy("p").agg(F.max("o").alias("o")).collect()}
    filled = sorted(heads)
    before = {heads[p]: filled[i - 1] for i, p in enumerate(filled)}
    previous = np.array(sorted(before.items()), dtype=np.int64).reshape(-1, 2)

    @F.pandas_udf("int")
    def also_in(ids):
        at = np.searchsorted(previous[:, 0], ids.to_numpy()).clip(0, max(len(previous) - 1, 0))
        return ids.__class__(np.where(previous[at, 0] == ids.to_numpy(), previous[at, 1], -1).astype(np.int32))

    if not filled:
        return rows.withColumn("_copy", F.lit(False))
    placed = rows.withColumn("_o", order).withColumns({"_p": part_of(F.col("_o").cast("double")), "_q": also_in("_o")})
    own, copy = F.struct(F.col("_p").alias("p"), F.lit(False).alias("c")), F.struct(F.col("_q").alias("p"), F.lit(True).alias("c"))
    placed = placed.withColumn("_to", F.explode(F.when(F.col("_q") >= 0, F.array(own, copy)).otherwise(F.array(own))))
    dealt = placed.select(*rows.columns, F.col("_to.c").alias("_copy"), F.col("_to.p").alias("_part"), "_o")
    dealt = dealt.repartitionById(parts, F.col("_part")).sortWithinPartitions("_copy", F.desc("_o"), "_text")
    return dealt.drop("_part", "_o")


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited version, and the likeness of the text to it and to the next text.

    Texts are taken by descending id, null last; after the last comes the first.  The edited version ends
    with the beginning of the next text in place of its own last third.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[str] = []
        ended = False
        for part in slices(batches, "_text", SLICE_BYTES // 4):
            if ended:
                continue
            copies = part.column(1).to_pylist()
            n = copies.index(True) + 1 if True in copies else len(copies)
            ended = True in copies
            ids += part.column(0).to_pylist()[:n]
            texts += part.column(2).to_pylist()[:n]
            if len(ids) > 1:
                yield _compared(ids, texts)
                ids, texts = ids[-1:], texts[-1:]

    return _with_neighbours(rows, parts).select("_id", "_copy", "_text").mapInArrow(
        run, f"{schema}, near_edited double, near_next double"
    )


def _compared(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """Results of all texts but the last, which is only the neighbour of the one before it."""
    n = len(ids) - 1
    edited = []
    for own, following in zip(texts, texts[1:]):
        third = len(own) // 3
        edited.append(own[: len(own) - third] + following[:third])
    doc, digest = digests(texts + edited)
    tables = Tables(2 * n + 1, CELLS)
    tables.add(doc, digest)
    own = np.arange(n)
    pairs = np.concatenate([np.stack([own, own + n + 1], axis=1), np.stack([own, own + 1], axis=1)])
    near = likeness(doc, digest, 2 * n + 1, pairs, tables)
    columns = [
        pa.array(ids[:-1], pa.int64()),
        pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
        pa.array([tables.text(i) for i in range(n)]),
        pa.array([tables.text(i) for i in range(n + 1, 2 * n + 1)]),
        pa.array(near[:n]),
        pa.array(near[n:]),
    ]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return pa.RecordBatch.from_arrays(columns, names)
