"""Adding columns computed from a text column, one bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Text handled at once in a task.  Working arrays take some tens of bytes per
# byte of text; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most SLICE_BYTES of text, or one row."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < len(texts):
        before = int(ends[low - 1]) if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield low, high
        low = high


def with_text_columns(docs: DataFrame, text: str, fields: StructType,
                      compute: Callable[[pa.Array, pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``docs`` and the columns ``fields``, which ``compute`` derives from a slice
    of texts (nulls already empty) and the rows they stand in.  Input columns
    named like a new one are replaced."""
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema if f.name.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(text), "")
            for low, high in text_slices(texts):
                rows = batch.slice(low, high - low)
                made = compute(texts.slice(low, high - low), rows)
                yield pa.RecordBatch.from_arrays([rows.column(f.name) for f in kept] + made,
                                                 names=[f.name for f in kept] + fields.names)

    return docs.mapInArrow(run, StructType(kept + fields.fields))
