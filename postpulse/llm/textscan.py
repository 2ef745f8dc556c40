"""Vectorised word boundaries and hashes over the byte buffers of Arrow text columns.

The operators of this package work on UTF-8 bytes.  One numpy pass over a batch finds every word
and its 64-bit hash, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and the five ASCII controls from tab to carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

#: Bytes outside words made of digits, ASCII letters and non-ASCII characters only.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: Maps A-Z to a-z and leaves every other byte alone.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit of the input."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, by doubling."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


class SpanHasher:
    """Hashes of many spans of one buffer in constant time each, equal for equal bytes."""

    _up = _powers(_BASE, 1)
    _down = _powers(_BASE_INVERSE, 1)

    def __init__(self, data: np.ndarray):
        cls = type(self)
        if len(cls._up) <= len(data):
            cls._up, cls._down = _powers(_BASE, len(data) + 1), _powers(_BASE_INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        # One is added to each byte so that zero bytes count.
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * cls._up[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hashes of the spans of ``size`` bytes from every position, without arrays of their bounds."""
        raw = self.sums[size:] - self.sums[: len(self.sums) - size]
        raw *= self._down[: len(raw)]
        raw += np.uint64(size)
        return mix(raw)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the offsets between them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # no chunk at all
        column = pa.array([], pa.large_string())
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


class Words:
    """The words of a batch of texts: bounds, hashes, and where each text's words begin."""

    def __init__(self, column: pa.Array, separators: bytes = WHITE_SPACE):
        data, self.offsets = text_bytes(column)
        self.data = ASCII_LOWER[data]
        n = len(data)
        inside = np.ones(256, dtype=bool)
        inside[list(separators)] = False
        word = np.zeros(n + 1, dtype=bool)
        word[:n] = inside[data]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        # A text's bounds also bound its words.
        inner = self.offsets[1:-1]
        inner = inner[(inner > 0) & (inner < n)]
        begins[inner] |= word[inner]
        ends[inner - 1] |= word[inner - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self._hashes: np.ndarray | None = None

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = SpanHasher(self.data).spans(self.starts, self.ends)
        return self._hashes


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each slice take about ``max_bytes``; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(text_bytes(batch.column(batch.schema.get_field_index(column)))[1])
        start, total = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if i > start and total + size > max_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        yield batch.slice(start)
