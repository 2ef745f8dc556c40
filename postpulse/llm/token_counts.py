"""Token counts of whole texts by a two-tier lookup on the map side.

The first tier is a table of the corpus's most frequent words with their token counts, broadcast to
every task.  The second is each worker's cache, which encodes a word when it first meets it.  Words
are never shuffled; only each task's few frequent words with their frequencies are, to choose the
table.  The table bears on speed alone: every count is the tokenizer's own.

Null and empty texts have no tokens.  Repeated documents are counted each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrow import with_text_column
from postpulse.llm.chunk_encoder import ChunkEncoder, tokenizer_path
from postpulse.llm.frequent import most_frequent

#: Entries of the broadcast table: at most a few megabytes.
TABLE_SIZE = 1 << 15


def frequent_words(docs: DataFrame, text: str = "text", table_size: int = TABLE_SIZE) -> list[str]:
    """The words that make up the largest shares of all texts, at most ``table_size`` of them.

    A word with at least 1 / table_size of all words has that share in some task too, so each task
    reports only such words.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for value in batch.column(0):
                words = (value.as_py() or "").split()
                total += len(words)
                seen.update(words)
            if len(seen) > 20 * table_size:
                # Words far below the share that counts make room; they can come back later.
                least = total / table_size / 4
                seen = Counter({w: n for w, n in seen.items() if n >= least})
        often = [(w, n) for w, n in seen.items() if n * table_size >= total and len(w) < 64]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())], ["word", "n"]
        )

    counted = docs.select(F.col(text).cast("string")).mapInArrow(report, "word string, n bigint")
    return [row.word for row in most_frequent(counted.groupBy("word").agg(F.sum("n").alias("n")), "n", table_size)]


def with_token_count(
    docs: DataFrame,
    text: str = "text",
    into: str = "n_tokens",
    tokenizer: str | None = None,
    table_size: int = TABLE_SIZE,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with each text's number of tokens; ``tokenizer`` is a file of the tokenizers library."""
    path = tokenizer or tokenizer_path("byte_bpe_50k.json")
    first = ChunkEncoder(path)
    table = docs.sparkSession.sparkContext.broadcast(
        {word: first.lengths[word] for word in frequent_words(docs, text, table_size)}
    )

    def start():
        encoder = _worker_encoder(path, table)

        def run(part: pa.RecordBatch) -> pa.Array:
            return pa.array([encoder.count(v.as_py() or "") for v in part.column(part.num_columns - 1)], pa.int64())

        return run

    return with_text_column(docs, text, into, "bigint", start, keep=keep)


_ENCODERS: dict[tuple[str, int], ChunkEncoder] = {}


def _worker_encoder(path: str, table) -> ChunkEncoder:
    """This worker's encoder for the table, kept from task to task."""
    key = (path, table._jbroadcast.id() if getattr(table, "_jbroadcast", None) else id(table))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ChunkEncoder(path, known=table.value)
    return _ENCODERS[key]
