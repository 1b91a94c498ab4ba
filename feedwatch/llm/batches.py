"""Helpers shared by the text operators: bounded slices of Arrow batches and
checkpoints on shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.session import checkpoint_root

# Bytes of text that a task holds as Python objects at a time. One longer text is
# still processed whole, on its own.
SLICE_BYTES = 4_000_000


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``max_bytes`` of text in
    each piece (or one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column as Python strings, null as the empty string."""
    return [text or "" for text in batch.column(column).to_pylist()]


def hashed_sample(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """At most ``size`` of the rows, the same ones every time: those with the smallest hashes
    of ``columns``. Only about as many are sorted, however many there are."""
    place = F.pmod(F.xxhash64(*columns), F.lit(2**40)) / 2.0**40
    share = size / max(1, rows.count()) * (1 + 6 / size**0.5)  # a few more, since hashes scatter
    few = rows.filter(place < share) if share < 1 else rows
    return few.orderBy(place, *columns).limit(size)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that neither
    its lineage nor an executor's loss makes later steps compute it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
