"""Benchmark passages inside documents, found by Wu-Manber search over words.

A document word is an unbroken run of digits, ASCII letters and non-ASCII characters, with A-Z
lower-cased.  Every window of ten consecutive benchmark words is a pattern.  The search moves a
window along a document: a shift table over blocks of two words tells how far it may jump without
missing a pattern, and where the jump is zero the patterns that end in this block are compared word
by word.

Null and empty texts have no words and no hits.  Repeated benchmark texts report every item that
has them; an item without an id still marks words but is not listed.  Repeated documents each get
their own result.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import with_text_column
from postpulse.llm.textscan import NOT_ALPHANUMERIC

_LOWER = bytes(range(256)).lower().translate(bytes(32 if b in NOT_ALPHANUMERIC else b for b in range(256)))
_BLOCK = 2

#: One or more of the bytes between words, for Spark's ``split``.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows that travel in one row while the benchmark is dealt into blocks.
_PASSAGE = 1000

RESULT = "struct<n_words:bigint, spans:array<struct<first:bigint, last:bigint>>, items:array<string>>"


def split_words(text: str | bytes | None) -> list[bytes]:
    raw = text.encode() if isinstance(text, str) else text or b""
    return raw.translate(_LOWER).split()


def windows(words: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """All runs of ``size`` words; a shorter text is one run, an empty one none."""
    if words:
        for i in range(max(1, len(words) - size + 1)):
            yield tuple(words[i : i + size])


class PatternTable:
    """Shift and suffix tables for patterns of one length in words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(_BLOCK, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.jump), length - end)
            self.ending.setdefault(pattern[length - self.block :], {})[pattern] = items

    def search(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        end, n, size, jump, shift = self.length, len(words), self.block, self.jump, self.shift
        while end <= n:
            block = tuple(words[end - size : end])
            step = shift.get(block, jump)
            if not step:
                items = self.ending[block].get(tuple(words[end - self.length : end]))
                if items is not None:
                    yield end - self.length, end, items
                step = 1
            end += step


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Touching and overlapping (first, last + 1) spans as maximal runs."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def in_blocks(benchmark: DataFrame, item: str, text: str, size: int, limit: int) -> tuple[DataFrame, int]:
    """The benchmark's texts, cut into passages and dealt into blocks of about ``limit`` windows.

    Returns a table (item, passage, block) and the number of blocks.  Passages of one text overlap, so
    that each of its windows lies in exactly one of them; an item may have passages in several blocks.
    """
    words = F.filter(F.split(F.col(f"`{text}`").cast("string"), _GAP), lambda w: w != "")
    items = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), words.alias("words"))
    n_windows = F.greatest(F.size("words") - (size - 1), F.lit(1))
    items = items.where(F.size("words") > 0).withColumn("n_windows", n_windows)
    total = items.agg(F.sum("n_windows")).first()[0] or 0
    n_blocks = max(1, -(-total // limit))
    step = min(_PASSAGE, limit)
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), "n_windows", F.lit(step))))
    passage = F.array_join(F.slice("words", F.col("start"), F.lit(step + size - 1)), " ")
    block = F.pmod(F.xxhash64("item", "start", "passage"), F.lit(n_blocks))
    return starts.withColumn("passage", passage).select("item", "passage", block.alias("block")), n_blocks


def pattern_tables(passages: DataFrame, size: int) -> list[PatternTable]:
    """The search tables of one block, whose size is bounded."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for row in passages.select("item", "passage").toLocalIterator():
        for window in windows(split_words(row.passage), size):
            items = patterns.setdefault(len(window), {}).setdefault(window, set())
            if row.item is not None:
                items.add(row.item)
    return [PatternTable(n, p) for n, p in patterns.items()]


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    patterns_at_once: int = 500_000,
    into: str = "passages",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with a column ``into``: word count, hit spans in words, and ids of the items found.

    A benchmark of more than ``patterns_at_once`` windows is searched for in several blocks, one
    pass over the documents each, so every pattern counts whatever the benchmark's size.  Each pass
    is stored in the checkpoint folder before the next block is loaded: the driver and the workers
    hold one block at a time.
    """

    def searcher(tables: list[PatternTable]):
        def start():
            def run(part):
                out = []
                for value in part.column(part.num_columns - 1):
                    words = split_words(value.as_py())
                    found = [hit for table in tables for hit in table.search(words)]
                    items = set().union(*(x for _, _, x in found))
                    merged = [{"first": a, "last": b - 1} for a, b in merge_spans([(a, b) for a, b, _ in found])]
                    out.append({"n_words": len(words), "spans": merged, "items": sorted(items)})
                return out

            return run

        return start

    kept = [c for c in (docs.columns if keep is None else keep) if c != into]
    passages, n_blocks = in_blocks(benchmark, item, item_text, window, patterns_at_once)
    out = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*kept, text])])
    before = unused(out, f"{into}_before")
    for i in range(n_blocks):
        if i:
            out = out.checkpoint().withColumnRenamed(into, before)
        tables = pattern_tables(passages.where(F.col("block") == i), window)
        now = kept if i == n_blocks - 1 else list(dict.fromkeys([*kept, text]))
        out = with_text_column(out, text, into, RESULT, searcher(tables), keep=[*now, *[before] * bool(i)])
        if i:
            out = out.withColumn(into, _merged(F.col(before), F.col(into))).drop(before)
    return out


def _merged(a, b):
    """Both results of one document: the union of their items and of their hit spans."""
    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    joined = F.aggregate(
        spans,
        F.expr("cast(array() as array<struct<first:bigint, last:bigint>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["first"] <= F.try_element_at(done, F.lit(-1))["last"] + 1),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.struct(
                        F.try_element_at(done, F.lit(-1))["first"].alias("first"),
                        F.greatest(F.try_element_at(done, F.lit(-1))["last"], s["last"]).alias("last"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    items = F.array_sort(F.array_union(a["items"], b["items"]))
    return F.struct(a["n_words"].alias("n_words"), joined.alias("spans"), items.alias("items"))


def n_hit(passages):
    """Number of document words inside any benchmark window."""
    return F.aggregate(passages["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    into = unused(docs, "_passages")
    found = find_passages(docs, benchmark, into=into, **options)
    return found.where(F.size(F.col(into)["spans"]) == 0).drop(into)
