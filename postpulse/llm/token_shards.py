"""Token ids of a corpus in grammar-compressed shards.

Documents are encoded in ascending order of their id, each followed by an end id, and written in
blocks.  Each block is compressed by Re-Pair: frequent pairs of neighbouring ids are replaced by new
symbols, again and again, until no pair pays for its rule.  A rule stores its two symbols and the
number of ids that it expands to, and no rule reaches across documents, so one document, or a part of
it, can be decoded without the rest of its block.

The files are Parquet, one row per block:

* ``shard``, ``shard_start``: the range of document ids it belongs to, and ids in that shard before it;
* ``doc_ids``, ``n_tokens``, ``n_symbols``: its documents, their ids and their symbols after compression;
* ``rules``: left symbol, right symbol and expanded length of each rule, little-endian unsigned 32-bit;
* ``symbols``: the compressed ids; symbols from ``first_rule`` on stand for rules.

Null and empty texts hold the end id alone.  Documents without an id come first.  Repeated ids stay
as they are, one after another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.chunk_encoder import shared_encoder, tokenizer_path
from postpulse.llm.textscan import slices

#: Token ids of a block; a longer document has a block of its own.
BLOCK_IDS = 1 << 20

#: Uses from which a pair pays for its rule, which takes three numbers and saves one per use.
LEAST_USES = 4

#: Binary digits of the hash by which many pairs are looked up at once.
BUCKET_BITS = 22

_SCHEMA = (
    "shard bigint, shard_start bigint, doc_ids array<bigint>, n_tokens array<bigint>, n_symbols array<bigint>, "
    "first_rule bigint, rules binary, symbols binary"
)
_ARROW = pa.schema(
    [
        ("shard", pa.int64()),
        ("shard_start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("n_symbols", pa.list_(pa.int64())),
        ("first_rule", pa.int64()),
        ("rules", pa.binary()),
        ("symbols", pa.binary()),
    ]
)


def _every_other(follows: np.ndarray) -> np.ndarray:
    """Whether each item is the first, third, ... of its run; ``follows`` tells which ones go on with a run."""
    out = np.ones(len(follows), dtype=bool)
    later = np.flatnonzero(follows)
    second = np.diff(later, prepend=-2) > 1
    place = np.arange(len(later))
    out[later] = (place - np.maximum.accumulate(np.where(second, place, 0))) % 2 == 1
    return out


def _places(frequent: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The place of each pair in the sorted ``frequent``, -1 if it is not there."""
    if len(pairs) < 1 << 16:
        place = np.minimum(np.searchsorted(frequent, pairs), len(frequent) - 1)
        return np.where(frequent[place] == pairs, place, -1)

    def bucket(pairs: np.ndarray) -> np.ndarray:
        return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)

    own, buckets = bucket(frequent), bucket(pairs)
    slots = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    slots[own] = np.arange(len(frequent), dtype=np.int32)
    place = slots[buckets]
    place[frequent[place] != pairs] = -1
    # Frequent pairs whose bucket went to another one are few, and looked up by themselves.
    lost = np.flatnonzero(slots[own] != np.arange(len(frequent)))
    if len(lost):
        slots.fill(0)
        slots[own[lost]] = 1
        rest = np.flatnonzero((place < 0) & (slots[buckets] == 1))
        found = np.minimum(np.searchsorted(frequent[lost], pairs[rest]), len(lost) - 1)
        hit = frequent[lost][found] == pairs[rest]
        place[rest[hit]] = lost[found[hit]]
    return place


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Rules, symbols, symbols per document and the first rule's symbol.

    ``ends`` holds the position after each document's last id.  Each round replaces all pairs that are frequent;
    where two overlap, the one with more uses wins, so the most frequent pair always gets its rule.  A pair that is too
    rare stays so until one of its symbols is replaced, so a round looks only at pairs that are new or still frequent.
    """
    first = int(ids.max()) + 1 if len(ids) else 0
    seq = ids.astype(np.uint32)
    sizes, known = np.ones(2 * first + 1, dtype=np.uint32), first
    closing = np.zeros(len(seq), dtype=bool)
    closing[ends - 1] = True
    kept = np.ones(len(seq), dtype=bool)
    following, before = np.arange(1, len(seq) + 1), np.arange(-1, len(seq))
    rules: list[np.ndarray] = []
    at = np.flatnonzero(~closing)
    while len(at) >= LEAST_USES:
        pairs = (seq[at].astype(np.uint64) << np.uint64(32)) | seq[following[at]]
        follows = np.zeros(len(at), dtype=bool)
        follows[1:] = following[at[:-1]] == at[1:]
        # In a row of one id, every other pair overlaps the one before and is no use of its own.
        same = follows.copy()
        same[1:] &= pairs[1:] == pairs[:-1]
        use = _every_other(same)
        ordered = np.sort(pairs[use])
        starts = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])
        uses = np.diff(starts, append=len(ordered))
        frequent, uses = ordered[starts[uses >= LEAST_USES]], uses[uses >= LEAST_USES]
        if not len(frequent):
            break
        rule = _places(frequent, pairs)
        found = rule >= 0
        follows[1:] &= found[:-1]
        at, rule, follows, use = at[found], rule[found], follows[found], use[found]
        rank = np.empty(len(frequent) + 1, dtype=np.int32)
        rank[np.argsort(-uses, kind="stable")] = np.arange(len(frequent))
        rank = np.where(use, rank[rule], len(frequent))
        chosen = use
        behind = rank[1:] > rank[:-1]
        chosen[1:] &= ~(follows[1:] & behind)
        chosen[:-1] &= ~follows[1:] | behind | (rank[1:] == rank[:-1])
        # Pairs that lost most of their uses to overlaps wait for another round.
        paid = np.bincount(rule[chosen], minlength=len(frequent)) >= LEAST_USES
        chosen &= paid[rule]
        where, symbol = at[chosen], known + np.cumsum(paid) - 1
        frequent = frequent[paid]
        left, right = (frequent >> np.uint64(32)).astype(np.uint32), frequent.astype(np.uint32)
        total = sizes[left] + sizes[right]
        if known + len(total) > len(sizes):
            sizes = np.concatenate([sizes, np.ones(len(sizes) + len(total), np.uint32)])
        sizes[known : known + len(total)] = total
        rules.append(np.stack([left, right, total], axis=1))
        known += len(total)
        gone = following[where]
        seq[where] = symbol[rule[chosen]].astype(np.uint32)
        closing[where] = closing[gone]
        kept[gone] = False
        following[where] = following[gone]
        before[following[where]] = where
        ahead = before[where]
        if len(at) > len(seq) >> 4:
            new = np.zeros(len(seq), dtype=bool)
            new[at] = True
            new[ahead[ahead >= 0]] = True
            at = np.flatnonzero(new & kept & ~closing)
        else:
            at = np.sort(np.concatenate([at, ahead[ahead >= 0]]), kind="stable")
            at = at[(np.diff(at, prepend=-1) > 0) & kept[at] & ~closing[at]]
    table = np.concatenate(rules) if rules else np.zeros((0, 3), np.uint32)
    per_doc = np.diff(np.flatnonzero(closing[kept]) + 1, prepend=0)
    return table, seq[kept], per_doc, first


class Grammar:
    """Decodes symbols of one block."""

    def __init__(self, rules: np.ndarray, first: int):
        self.first = first
        rules = rules.reshape(-1, 3)
        sizes = np.concatenate([np.ones(first, np.int64), rules[:, 2].astype(np.int64)])
        self.sizes = sizes
        starts = np.concatenate([np.arange(first), first + np.cumsum(rules[:, 2], dtype=np.int64) - rules[:, 2]])
        self.starts = starts.astype(np.int64)
        flat = np.empty(first + int(rules[:, 2].sum()), dtype=np.uint32)
        flat[:first] = np.arange(first)
        # A rule's symbols are older than itself; rules of one expanded depth are filled together.
        depth = np.zeros(len(sizes), dtype=np.int64)
        for i, (left, right, _) in enumerate(rules.tolist(), first):
            depth[i] = 1 + max(depth[left], depth[right])
        for level in range(1, int(depth.max(initial=0)) + 1):
            which = np.flatnonzero(depth == level)
            left, right = rules[which - first, 0], rules[which - first, 1]
            both = np.stack([left, right], axis=1).ravel()
            to = np.stack([starts[which], starts[which] + sizes[left]], axis=1).ravel()
            flat[_ranges(to, sizes[both])] = flat[_ranges(starts[both], sizes[both])]
        self.flat = flat

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        return self.flat[_ranges(self.starts[symbols], self.sizes[symbols])]

    def part(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a document, expanding only the symbols that hold them."""
        ends = np.cumsum(self.sizes[symbols])
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        before = int(ends[a - 1]) if a else 0
        return self.expand(symbols[a:b])[start - before : stop - before]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def write_shards(
    docs: DataFrame,
    path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    end_id: int = 2,
) -> None:
    """Encode all documents and write them to ``path`` in ascending order of their id."""
    file = tokenizer or tokenizer_path("byte_bpe_50k.json")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, written = shared_encoder(file), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def block() -> pa.RecordBatch:
            nonlocal written, size
            n = np.array([len(x) // 4 for x in held], dtype=np.int64)
            ids = np.frombuffer(b"".join(held), "<u4")
            rules, symbols, per_doc, first = compress(ids, np.cumsum(n))
            row = [shard, written, list(names), n, per_doc, first]
            row += [rules.astype("<u4").tobytes(), symbols.astype("<u4").tobytes()]
            written, size = written + len(ids), 0
            names.clear(), held.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ARROW)], schema=_ARROW)

        for part in slices(batches, "_text"):
            for name, value in zip(part.column(0).to_pylist(), part.column(1)):
                ids = encoder.encode(value.as_py() or "") + end
                if held and size + len(ids) > 4 * BLOCK_IDS:
                    yield block()
                names.append(name), held.append(ids)
                size += len(ids)
        if held:
            yield block()

    rows = docs.select(F.col(doc_id).cast("bigint").alias("_id"), F.col(text).cast("string").alias("_text"))
    ordered = rows.repartitionByRange(parts, "_id", F.octet_length("_text")).sortWithinPartitions("_id", "_text")
    ordered.mapInArrow(encode, _SCHEMA).write.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``ids_crc32`` is taken over the document's ids as little-endian unsigned 32-bit integers, with the
    end id.  ``with_ids`` adds the ids as an array.
    """
    blocks = spark.read.parquet(path)
    fields = [("shard", "bigint"), ("doc_id", "bigint"), ("within", "bigint"), ("n_tokens", "bigint")]
    fields += [("ids_crc32", "bigint"), *[("ids", "array<bigint>")] * with_ids]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}
                n = row["n_tokens"].values.to_numpy()
                grammar = Grammar(np.frombuffer(row["rules"].as_buffer(), "<u4"), row["first_rule"].as_py())
                ids = grammar.expand(np.frombuffer(row["symbols"].as_buffer(), "<u4")).astype("<u4")
                ends = np.cumsum(n)
                raw = memoryview(ids.tobytes())
                crc = [zlib.crc32(raw[4 * (e - k) : 4 * e]) for e, k in zip(ends.tolist(), n.tolist())]
                out = [pa.array(np.full(len(n), row["shard"].as_py())), row["doc_ids"].values]
                out += [pa.array(row["shard_start"].as_py() + ends - n), pa.array(n), pa.array(crc, pa.int64())]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(out, names=[name for name, _ in fields])

    docs = blocks.mapInArrow(decode, ", ".join(f"{n} {t}" for n, t in fields))
    sizes = blocks.groupBy("shard").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("size")
    )
    # One row per shard: as many as there were tasks.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return docs.join(starts, "shard").select(
        "doc_id", (F.col("within") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
