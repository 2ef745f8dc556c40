"""Removes passages that occur more than once in a corpus, byte for byte.

A byte goes if any string of ``length`` bytes that covers it also starts at another place, in the same
document or another.  Overlaps count, and strings are judged on the input.

Equal strings must meet to be compared.  Each string is sent by the least hash among its 32-byte pieces,
which is the same wherever the string occurs.  Neighbouring strings mostly share it and travel together,
so a text is sent about three times over, not ``length`` times.

Where strings meet, bucket-pointer refinement sorts out which are equal, as in building a suffix array.
Positions are put into buckets by their first bytes.  The buckets are then refined by the bucket of the
position as many bytes further on, which doubles the number of bytes that agree; the refined buckets are
used for the next step.  Positions alone in their bucket are left out from then on.

A passage that a great many documents share would send all strings around it to one task.  A small
sample of the documents therefore finds common pieces first.  Strings are sent by the least hash among
their other pieces.  Those made of common pieces alone are known to be repeated if the sample holds them
often, and go by their own hash if not.  The sample only decides where strings are compared; the result is
the same whatever it holds.

Null and empty texts, and texts shorter than ``length``, lose nothing.  Repeated long texts lose
everything.  The rows of ``docs`` must come in the same order when read twice, as they do from files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import SLICE_BYTES, with_text_column
from postpulse.llm.textscan import SpanHasher, slices, text_bytes

PIECE = 32

#: Bytes of text that one task refines, about, and positions that it refines at a time.
PART_BYTES, AT_ONCE = 12 << 20, 1 << 19

#: Pieces that occur more often than ``COMMON`` times, by a sample of one in ``SAMPLED`` documents, are common.
#: In very large corpora the bound rises so that at most 2 ** 24 pieces are.
COMMON, SAMPLED = 1 << 15, 1 << 10

_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_NONE = np.zeros(0, np.uint64)

_SPAN = np.dtype([("row", "<u8"), ("first", "<u4"), ("last", "<u4")])
_RUN = np.dtype([("key", "<u4"), ("size", "<u4"), ("start", "<u4"), ("row", "<u8")])

RESULT = "struct<n_bytes:bigint, n_removed:bigint, n_spans:bigint, kept_sha256:string, kept:binary>"


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _fitting(at: np.ndarray, n: int, length: int) -> np.ndarray:
    """For each of ``n`` positions, whether a string of ``length`` bytes from there stays in its text."""
    change = np.zeros(n + 1, dtype=np.int64)
    long = np.diff(at) >= length
    np.add.at(change, at[:-1][long], 1)
    np.add.at(change, (at[1:] - length + 1)[long], -1)
    return np.cumsum(change)[:-1] > 0


def _among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Indexes of the values that are among ``chosen``, which is sorted."""
    if not len(chosen):
        return np.zeros(0, np.int64)
    # The upper bits rule out nearly all values before the search.
    possible = np.zeros(1 << 16, dtype=bool)
    possible[chosen >> np.uint64(48)] = True
    where = np.flatnonzero(possible[values >> np.uint64(48)])
    place = np.minimum(np.searchsorted(chosen, values[where]), len(chosen) - 1)
    return where[chosen[place] == values[where]]


def common_strings(docs: DataFrame, text: str, length: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the pieces, and of the strings of ``length`` bytes, that are common in a sample."""
    sizes = (min(PIECE, length), length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text", SLICE_BYTES):
            data, at = text_bytes(part.column(0))
            hasher = SpanHasher(data)
            for whole, size in enumerate(sizes):
                starts = np.flatnonzero(_fitting(at, len(data), size))
                found, n = np.unique(hasher.spans(starts, starts + size), return_counts=True)
                columns = [pa.array(np.full(len(n), whole, np.int32)), pa.array(found.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["whole", "string", "n"])

    # Two occurrences in the sample already prove that a string is repeated.
    least = max(2, max(COMMON, total >> 24) // SAMPLED)
    sample = docs.select(F.col(text).alias("_text")).sample(1 / SAMPLED, seed=1)
    counted = sample.mapInArrow(count, "whole int, string bigint, n bigint").groupBy("whole", "string").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") >= least).select("whole", "string").toArrow()
    whole, string = found["whole"].to_numpy(), found["string"].to_numpy().astype(np.int64).view(np.uint64)
    return np.sort(string[whole == 0]), np.sort(string[whole == 1])


def string_runs(
    data: np.ndarray, at: np.ndarray, length: int, common: np.ndarray = _NONE, known: np.ndarray = _NONE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each run of neighbouring strings that share their key, and the keys.

    ``at`` holds the bounds of the texts in ``data``.  ``common`` pieces make no key.  The last array holds
    the starts of ``known`` strings, which are in no run.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none.astype(np.uint64), none
    piece = min(PIECE, length)
    hasher = SpanHasher(data)
    pieces = hasher.windows(piece)
    pieces[_among(pieces, common)] = _NEVER
    least = _sliding_least(pieces, length - piece + 1)
    inside = _fitting(at, len(data), length)[: len(least)]
    keyless = np.flatnonzero(inside & (least == _NEVER))
    least[keyless] = hasher.spans(keyless, keyless + length)
    repeated = keyless[_among(least[keyless], known)]
    inside[repeated] = False
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    begins = at[:-1][np.diff(at) >= length]
    new[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= new[1:] | ~inside[1:]
    first = np.flatnonzero(new)
    return first, np.flatnonzero(last), least[first], repeated


def _may_repeat_itself(data: np.ndarray, start: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """Whether a run may hold one string twice; never false for one that does."""
    more = size - length
    out = more > 0
    if length < 3 * PIECE:
        return out
    # Strings that start less than a piece apart and are equal make the bytes that all strings share periodic.
    near = np.flatnonzero(out & (more < PIECE))
    shared = data[(start[near] + more[near])[:, None] + np.arange(PIECE + 8)]
    periodic = np.zeros(len(near), dtype=bool)
    for period in range(1, PIECE):
        periodic |= (shared[:, :8] == shared[:, period : period + 8]).all(axis=1)
    out[near] = periodic
    return out


def repeated_starts(text: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Positions in ``text`` where a string of ``length`` bytes starts that starts elsewhere in it too.

    ``text`` is a row of strings of the given sizes; no string of ``length`` bytes crosses their bounds.
    """
    ends = np.repeat(np.cumsum(sizes), sizes)
    order = length
    while order > 8 and order % 2 == 0:
        order //= 2
    room = ends - np.arange(len(text))
    where = np.flatnonzero(room >= order)
    bucket = np.zeros(len(text), dtype=np.uint64)
    keys = SpanHasher(text).spans(where, where + order)
    while True:
        sort = np.argsort(keys)
        ordered = keys[sort]
        new = np.ones(len(ordered), dtype=bool)
        new[1:] = ordered[1:] != ordered[:-1]
        alone = new.copy()
        alone[:-1] &= new[1:]
        bucket[:] = 0  # stands for positions alone in their bucket
        bucket[where[sort]] = np.where(alone, 0, np.cumsum(new))
        if order == length:
            return np.flatnonzero(bucket)
        step = min(order, length - order)
        where = np.flatnonzero(bucket)
        where = where[room[where] >= order + step]
        where = where[bucket[where + step] > 0]
        keys = (bucket[where] << np.uint64(32)) | bucket[where + step]
        order += step


def repeated_spans(docs: DataFrame, text: str, row: str, length: int) -> DataFrame:
    """``row, first, last``: bytes of each row's text that repeated strings cover; spans may touch or overlap."""
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // PART_BYTES + 1)
    common, known = common_strings(docs, text, length, total)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for part in slices(batches, "_text", SLICE_BYTES):
            data, at = text_bytes(part.column(1))
            rows = part.column(0).to_numpy()
            first, last, keys, repeated = string_runs(data, at, length, common, known)
            if len(repeated):
                doc = np.searchsorted(at, repeated, side="right") - 1
                begin = np.flatnonzero((np.diff(repeated, prepend=-2) != 1) | (np.diff(doc, prepend=-1) != 0))
                end = np.append(begin[1:], len(repeated)) - 1
                spans = np.zeros(len(begin), dtype=_SPAN)
                spans["row"], spans["first"] = rows[doc[begin]], repeated[begin] - at[doc[begin]]
                spans["last"] = repeated[end] - at[doc[begin]] + length
                # A payload of no runs holds finished spans, for any task to pass on.
                payload = np.array([0, spans.nbytes], "<u8").tobytes() + codec.compress(spans.tobytes(), asbytes=True)
                to = pa.array([int(spans["row"][0]) % parts], pa.int32())
                yield pa.RecordBatch.from_arrays([to, pa.array([payload], pa.binary())], ["part", "payload"])
            if not len(first):
                continue
            to = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(to, kind="stable")
            to, first, last, keys = to[order], first[order], last[order], keys[order]
            doc = np.searchsorted(at, first, side="right") - 1
            runs = np.zeros(len(first), dtype=_RUN)
            runs["key"], runs["size"] = keys >> np.uint64(32), last - first + length
            runs["start"], runs["row"] = first - at[doc], rows[doc]
            cuts = np.flatnonzero(np.diff(to, prepend=-1, append=-1))
            payload = []
            for a, b in zip(cuts, cuts[1:]):
                own = runs[a:b]
                raw = own.tobytes() + data[_ranges(first[a:b], own["size"].astype(np.int64))].tobytes()
                head = np.array([len(own), len(raw)], "<u8").tobytes()
                payload.append(head + codec.compress(raw, asbytes=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(to[cuts[:-1]], pa.int32()), pa.array(payload, pa.binary())], ["part", "payload"]
            )

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        runs, texts = [], []
        for batch in batches:
            for value in batch.column(1):
                raw = memoryview(value.as_buffer())
                n, size = np.frombuffer(raw[:16], "<u8").tolist()
                plain = codec.decompress(raw[16:], size, asbytes=True)
                if not n:
                    spans = np.frombuffer(plain, _SPAN)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(spans[c].astype(np.int64)) for c in ("row", "first", "last")], ["row", "first", "last"]
                    )
                    continue
                runs.append(np.frombuffer(plain, _RUN, n))
                texts.append(np.frombuffer(plain, np.uint8, offset=n * _RUN.itemsize))
        if not runs:
            return
        run, data = np.concatenate(runs), np.concatenate(texts)
        del runs, texts
        size = run["size"].astype(np.int64)
        start = np.cumsum(size) - size
        order = np.argsort(run["key"], kind="stable")
        key = run["key"][order]
        cuts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        # A run whose key no other run has holds no repeated string, unless it repeats one itself.
        alone = np.repeat(np.diff(cuts) == 1, np.diff(cuts))
        alone[alone] = ~_may_repeat_itself(data, start[order[alone]], size[order[alone]], length)
        order, key = order[~alone], key[~alone]
        new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.zeros(0, bool)
        # Whole keys are refined together, as many as make up AT_ONCE positions.
        chunk = np.cumsum(size[order]) // AT_ONCE
        chunk = np.maximum.accumulate(np.where(new, chunk, 0))
        for a, b in zip(*(lambda c: (c[:-1], c[1:]))(np.flatnonzero(np.diff(chunk, prepend=-1, append=-1)))):
            own = order[a:b]
            sizes = size[own]
            found = repeated_starts(data[_ranges(start[own], sizes)], sizes, length)
            begins = np.cumsum(sizes) - sizes
            of = np.searchsorted(begins, found, side="right") - 1
            new_span = np.ones(len(found), dtype=bool)
            new_span[1:] = (found[1:] != found[:-1] + 1) | (of[1:] != of[:-1])
            first = np.flatnonzero(new_span)
            last = np.append(first[1:], len(found))[: len(first)] - 1
            at = run["start"][own[of[first]]].astype(np.int64) - begins[of[first]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(run["row"][own[of[first]]].astype(np.int64)),
                    pa.array(found[first] + at),
                    pa.array(found[last] + at + length),
                ],
                ["row", "first", "last"],
            )

    rows = docs.select(F.col(row).alias("_row"), F.col(text).alias("_text"))
    sent = rows.mapInArrow(send, "part int, payload binary").repartitionById(parts, F.col("part"))
    return sent.mapInArrow(refine, "row bigint, first bigint, last bigint")


def remove_repeats(
    docs: DataFrame, text: str = "text", length: int = 200, into: str = "repeats", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with a column ``into``: sizes, the number of removed spans, and the bytes that are left."""
    names = [c for c in (docs.columns if keep is None else keep) if c != into]
    # The columns travel in one struct, so that their names clash with none used here.
    numbered = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("kept"),
        F.monotonically_increasing_id().alias("id"),
        F.col(f"`{text}`").cast("string").alias("body"),
    )
    spans = repeated_spans(numbered, "body", "id", length)
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
    joined = numbered.join(spans, F.col("id") == F.col("row"), "left").select("kept", "spans", "body")

    def start():
        def run(part: pa.RecordBatch) -> list[dict]:
            out = []
            for spans, value in zip(part.column(part.num_columns - 2).to_pylist(), part.column(part.num_columns - 1)):
                raw = (value.as_py() or "").encode()
                kept, end, n = [], 0, 0
                for span in spans or ():
                    if span["first"] > end or not n:
                        kept.append(raw[end : span["first"]])
                        n += 1
                    end = max(end, span["last"])
                kept.append(raw[end:])
                left = b"".join(kept)
                digest = hashlib.sha256(left).hexdigest()
                out.append({"n_bytes": len(raw), "n_removed": len(raw) - len(left), "n_spans": n, "kept_sha256": digest, "kept": left})
            return out

        return run

    found = with_text_column(joined, "body", "made", RESULT, start, keep=["kept", "spans"])
    return found.select("kept.*", F.col("made").alias(into))
