"""Adding a computed column to a DataFrame from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType, _parse_datatype_string

from postpulse.llm.textscan import slices

#: Text bytes that one numpy pass holds at a time.
SLICE_BYTES = 4 << 20


def with_text_column(
    df: DataFrame,
    text: str,
    into: str,
    kind: str | DataType,
    compute: Callable[[], Callable[[pa.RecordBatch], list | pa.Array]],
    keep: Sequence[str] | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with the column ``into`` computed from slices of whole rows.

    ``compute()`` runs once per task and returns the function for each slice, in which the text
    column is named ``_text``.  ``keep`` names the columns to return beside the new one, all by
    default.  A column of ``df`` that is already named ``into`` is replaced.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c != into]
    kind = _parse_datatype_string(kind) if isinstance(kind, str) else kind
    arrow = to_arrow_type(kind)
    read = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("_text"))
    schema = StructType([*(f for f in read.schema.fields[:-1]), StructField(into, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = compute()
        for part in slices(batches, "_text", slice_bytes):
            made = work(part)
            made = made if isinstance(made, pa.Array) else pa.array(made, arrow)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], names=[*kept, into])

    return read.mapInArrow(run, schema)
