"""Helpers for functions that read texts in Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that one call of a batch function gets, one row at least.
SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes (or list items) of ``column``."""
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        read = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, read + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    df: DataFrame,
    column: str,
    added: T.StructType,
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Append columns computed from ``column``.

    ``make`` runs once per task and returns the function that turns a slice
    of ``column``, about ``limit`` bytes or list items, into one array for
    each field of ``added``.  Columns of ``df`` with the name of an added one
    (in any case) are replaced.
    """
    new = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in new]
    reads_dropped = column.lower() in new
    source = df.select(*[f"`{f.name}`" for f in kept], *([f"`{column}`"] if reads_dropped else []))
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in slices(batch, column, limit):
                arrays = [part.column(i) for i in range(len(names))] + function(part.column(column))
                yield pa.RecordBatch.from_arrays(arrays, names + [f.name for f in added])
        # The worker stays alive for later tasks and need not hold on to free memory.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, T.StructType(kept + list(added)))


#: Bytes that belong to a word: lower-case ASCII letters and all of UTF-8's multi-byte characters.
LETTER = np.zeros(256, bool)
LETTER[ord("a") : ord("z") + 1] = True
LETTER[128:] = True


class ByteWords:
    """The lower-cased words of many texts, as spans of one byte buffer.

    ``starts`` and ``ends`` give the words in order; those of text ``i`` are
    ``first[i]`` up to ``first[i + 1]``.  A null text has no words.
    """

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").lower().encode("utf-8", "replace") for t in texts]
        buffer = np.frombuffer(b" " + b" ".join(parts) + b" " * 8, np.uint8)
        begins = 1 + np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)
        letter = LETTER[buffer]
        edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, begins)
        self.bytes = np.where(letter, buffer, 32).astype(np.uint8)
        self.letter = letter

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def per_text(reduce: np.ufunc, values: np.ndarray, first: np.ndarray, empty: float) -> np.ndarray:
    """``reduce`` over the last axis from ``first[i]`` to ``first[i + 1]``; ``empty`` where nothing is there."""
    out = np.full((*values.shape[:-1], len(first) - 1), empty, values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[..., full] = reduce.reduceat(values[..., : first[-1]], first[:-1][full], axis=-1)
    return out
