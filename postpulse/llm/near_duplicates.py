"""Near-duplicate documents by an inverted join on MinHash coordinates, with exact confirmation.

Words are runs of bytes between ASCII white space, with A-Z lower-cased.  A document's set holds its
distinct runs of ``shingle`` words, or its whole sequence if that is shorter.  Two documents are
linked when their sets' Jaccard similarity reaches ``similarity``.

1. Every distinct set gets a signature of 32 MinHash coordinates.  A linked pair shares at least
   ``least_matches`` of them but for a chance of about one in 100,000, so it also shares one of the first
   ``32 - least_matches + 1``: only this prefix is posted.
2. Sets posted under the same coordinate and value meet in one task, which counts the coordinates that
   they share.  A search from set to set skips those already reached, so a group of any number of
   copies costs one link each, not one per pair.
3. The connected groups are candidates.  The same search, now on the full sets, confirms the links.

Lists and groups above ``GROUP_ROWS`` members, or ``GROUP_SHINGLES`` shingles, are dealt into blocks, and
each pair of blocks is a task of its own.  No pair is left out.

Texts without words are linked with nothing.  Documents with equal sets are always in one component.
A component is named by its least document id, null if no member has one.
"""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import with_text_column
from postpulse.llm.graph import components
from postpulse.llm.textscan import Words, mix, text_bytes
from postpulse.operators.joins import possibly_among as _possibly_among
from postpulse.session import shared_dir

COORDINATES = 32

#: Members of a list or group that one task compares, and shingles that these have together.
GROUP_ROWS = 8192
GROUP_SHINGLES = 1 << 21

_MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)

SET = "struct<size:bigint, digest:binary, coordinates:array<int>>"


def least_matches(similarity: float, miss: float = 1e-5) -> int:
    """Coordinates that sets of this similarity share at least, but for the chance ``miss``."""
    below = 0.0
    for matches in range(COORDINATES + 1):
        below += math.comb(COORDINATES, matches) * similarity**matches * (1 - similarity) ** (COORDINATES - matches)
        if below > miss:
            return matches
    return COORDINATES


def shingle_sets(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word runs of a batch, and the bounds of each text's runs; runs may repeat."""
    counts = words.counts
    runs = np.where(counts >= shingle, counts - shingle + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], runs)
    length = np.repeat(np.minimum(counts, shingle), runs)
    out = np.zeros(bounds[-1], dtype=np.uint64)
    hashes = np.append(words.hashes, np.zeros(shingle, np.uint64))
    for k in range(shingle):
        out = np.where(k < length, mix(out + hashes[at + k]), out)
    return out, bounds


def _signed(docs: DataFrame, text: str, shingle: int, keep: list[str]) -> DataFrame:
    """``docs`` with ``_set``: size, digest and signature of each text's set; null without words."""

    def start():
        def run(part: pa.RecordBatch):
            runs, bounds = shingle_sets(Words(part.column(part.num_columns - 1)), shingle)
            filled = np.flatnonzero(np.diff(bounds))
            if not len(filled):
                return [None] * part.num_rows
            least = [np.minimum.reduceat((runs * m) >> np.uint64(32), bounds[filled]) for m in _MULTIPLIERS]
            signs = np.stack(least, axis=1).astype(np.uint32).view(np.int32)
            out: list[dict | None] = [None] * part.num_rows
            for i, sign in zip(filled.tolist(), signs):
                own = np.unique(runs[bounds[i] : bounds[i + 1]])
                digest = np.array([own.sum(), mix(own).sum()], dtype="<u8").tobytes()
                out[i] = {"size": len(own), "digest": digest, "coordinates": sign}
            return out

        return run

    return with_text_column(docs, text, "_set", SET, start, keep=keep)


def _dealt(rows: DataFrame, group: Column, member: Column, large: DataFrame) -> DataFrame:
    """``rows`` with ``_group``; a group that ``large`` gives ``_blocks`` becomes one group per pair of these."""
    rows = rows.withColumn("_of", group)
    if large.isEmpty():
        return rows.withColumn("_group", F.xxhash64("_of")).drop("_of")
    rows = rows.join(large, "_of", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    own = F.pmod(F.xxhash64(member, F.lit(3)), F.col("_blocks"))
    rows = rows.withColumn("_own", own).withColumn("_other", F.explode(F.expr("sequence(0, _blocks - 1)")))
    pair = F.xxhash64("_of", F.least("_own", "_other"), F.greatest("_own", "_other"))
    return rows.withColumn("_group", pair).drop("_of", "_blocks", "_own", "_other")


def _large(members: DataFrame, group: Column, *loads: Column) -> DataFrame:
    """``_of, _blocks`` of the groups that are too large for one task; ``loads`` tell how many tasks' share they are."""
    blocks = F.greatest(*[F.ceil(x) for x in loads], F.lit(1)).cast("int").alias("_blocks")
    return members.groupBy(group.alias("_of")).agg(blocks).where("_blocks > 1")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of two or more rows that agree in the first column, from batches in its order."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held:
            same = int(np.searchsorted(batch.column(0).to_numpy(), held[0].column(0)[0].as_py(), side="right"))
            held.append(batch.slice(0, same))
            if same == batch.num_rows:
                continue
            whole = pa.concat_batches(held)
            if whole.num_rows > 1:
                yield whole
            batch = batch.slice(same)
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
        for i in np.flatnonzero(np.diff(cuts[:-1]) > 1):
            yield batch.slice(cuts[i], cuts[i + 1] - cuts[i])
        held = [batch.slice(cuts[-2])]
    if held:
        whole = pa.concat_batches(held)
        if whole.num_rows > 1:
            yield whole


def _reach(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect 0 .. n - 1 like all similar pairs do; ``similar`` filters candidates of one."""
    left = np.arange(n)
    while len(left) > 1:
        frontier, left = [int(left[0])], left[1:]
        while frontier and len(left):
            one = frontier.pop()
            near = similar(one, left)
            if len(near):
                yield from ((one, int(other)) for other in near)
                frontier += near.tolist()
                left = np.setdiff1d(left, near, assume_unique=True)


def _links(rows: DataFrame, find: Callable[[pa.RecordBatch], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links between the nodes (second column) of each ``_group`` (first column)."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a: list[bytes] = []
        b: list[bytes] = []
        for group in _groups(batches):
            nodes = group.column(1)
            for one, other in find(group):
                a.append(nodes[one].as_py()), b.append(nodes[other].as_py())
            if len(a) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])

    return rows.repartition(parts, "_group").sortWithinPartitions("_group").mapInArrow(run, "a binary, b binary")


def _same_coordinates(least: int) -> Callable[[pa.RecordBatch], Iterator[tuple[int, int]]]:
    def find(group: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        signs = text_bytes(group.column(2))[0].reshape(group.num_rows, COORDINATES)
        return _reach(len(signs), lambda one, left: left[(signs[left] == signs[one]).sum(axis=1) >= least])

    return find


def _same_shingles(shingle: int, similarity: float) -> Callable[[pa.RecordBatch], Iterator[tuple[int, int]]]:
    """Confirms links on full sets; percentages are compared as integers."""
    percent = round(similarity * 100)

    def find(group: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        runs, bounds = shingle_sets(Words(group.column(2)), shingle)
        own = [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:])]
        sizes = np.array([len(s) for s in own])
        shared, column, count = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        kept = np.cumsum(count > 1) - 1
        n = int(kept[-1]) + 1
        starts = np.concatenate([[0], np.cumsum(sizes)])
        of = [kept[c[count[c] > 1]] for c in (column[a:b] for a, b in zip(starts, starts[1:]))]

        def common(one: int, left: np.ndarray) -> np.ndarray:
            if bits is None:
                mark = np.zeros(n, dtype=bool)
                mark[of[one]] = True
                return np.array([np.count_nonzero(mark[of[i]]) for i in left], dtype=np.int64)
            return np.bitwise_count(bits[left] & bits[one]).sum(axis=1, dtype=np.int64)

        bits = None
        if len(own) > 8 and len(own) * n <= 8 * (64 << 20):
            bits = np.zeros((len(own), n // 64 + 1), dtype=np.uint64)
            for i, c in enumerate(of):
                row = np.zeros(64 * (n // 64 + 1), dtype=bool)
                row[c] = True
                bits[i] = np.packbits(row).view(np.uint64)

        def similar(one: int, left: np.ndarray) -> np.ndarray:
            small, large = np.minimum(sizes[left], sizes[one]), np.maximum(sizes[left], sizes[one])
            left = left[100 * small >= percent * large]
            if not len(left):
                return left
            both = common(one, left)
            return left[100 * both >= percent * (sizes[left] + sizes[one] - both)]

        return _reach(len(own), similar)

    return find


def near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 5, similarity: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """The documents' sets and their components.

    The first table has a row per document: ``doc_id, size, digest`` (null without words).  The second
    has a row per distinct set: ``digest, component_id, first``; ``first`` tells whether the set is that
    of the component's document with the least id.
    """
    spark = docs.sparkSession
    root = posixpath.join(shared_dir(spark), "postpulse", "near_duplicates", uuid.uuid4().hex)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("_body"))
    signed = _signed(rows, "_body", shingle, ["doc_id"])
    signed.select("doc_id", "_set.*").write.parquet(posixpath.join(root, "sets"))
    sets = spark.read.parquet(posixpath.join(root, "sets"))
    members = sets.select("doc_id", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), "digest")

    # A posting carries one byte of each coordinate to count matches with.
    least = least_matches(similarity)
    distinct = sets.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("coordinates").alias("coordinates")
    )
    short = F.unhex(F.array_join(F.transform("coordinates", lambda c: F.lpad(F.hex(c.bitwiseAND(255)), 2, "0")), ""))
    prefix = F.slice("coordinates", 1, COORDINATES - least + 1)
    posted = distinct.select("digest", short.alias("_signature"), F.posexplode(prefix).alias("_place", "_value"))
    entry = F.xxhash64("_place", "_value")
    posted = _dealt(posted, entry, F.col("digest"), _large(posted, entry, F.count("digest") / GROUP_ROWS))
    candidates = components(_links(posted.select("_group", "digest", "_signature"), _same_coordinates(least)))

    # One text of each distinct set in a candidate group comes to that group's task.
    wanted = candidates.join(distinct.select(F.col("digest").alias("node"), "doc_id", "size"), "node")
    wanted.withColumnRenamed("node", "digest").write.parquet(posixpath.join(root, "wanted"))
    wanted = spark.read.parquet(posixpath.join(root, "wanted"))
    large = _large(wanted, F.col("root"), F.count("digest") / GROUP_ROWS, F.sum("size") / GROUP_SHINGLES)
    texts = _signed(_possibly_among(rows, wanted, "doc_id"), "_body", shingle, ["doc_id", "_body"])
    texts = texts.select(F.col("doc_id").alias("_id"), "_body", F.col("_set.digest").alias("_digest"))
    same = (F.col("_digest") == F.col("digest")) & F.col("_id").eqNullSafe(F.col("doc_id"))
    texts = texts.join(wanted, same).select("digest", "root", "_body")
    texts = _dealt(texts, F.col("root"), F.col("digest"), large)
    confirmed = components(_links(texts.select("_group", "digest", "_body"), _same_shingles(shingle, similarity)))

    rooted = distinct.join(confirmed.withColumnRenamed("node", "digest"), "digest", "left")
    rooted = rooted.select("digest", F.coalesce("root", "digest").alias("root"), "doc_id")
    # Null ids sort last here, so that they name a component only if it has no other.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    named = rooted.groupBy("root").agg(F.min(order).alias("_min"))
    found = rooted.join(named, "root").select(
        "digest", F.col("_min.doc_id").alias("component_id"), (F.col("digest") == F.col("_min.digest")).alias("first")
    )
    return members, found


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 5, similarity: float = 0.8
) -> DataFrame:
    """One document of each component, the one with the least id, and every text without words."""
    _, found = near_duplicates(docs, text, doc_id, shingle, similarity)
    first = found.where("first").select(F.col("digest").alias("first_digest"), "component_id")
    # The columns travel in one struct, so that their names clash with none used here.
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{doc_id}`").alias("id"),
        F.col(f"`{text}`").cast("string").alias("body"),
    )
    signed = _signed(rows, "body", shingle, ["row", "id"]).select("row", "id", "_set.digest")
    same = (F.col("digest") == F.col("first_digest")) & F.col("id").eqNullSafe(F.col("component_id"))
    kept = signed.where("digest is not null").join(first, same).dropDuplicates(["digest"])
    return kept.select("row.*").union(signed.where("digest is null").select("row.*"))
