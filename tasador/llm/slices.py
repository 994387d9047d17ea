"""Arrow batches cut so that a task works on a bounded amount of text at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, ``limit`` bytes of text at a time; a longer text
    comes alone. Null texts are empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, batch.column(at).fill_null(""))
        ends, first = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(), dtype=np.int64), 0
        while first < batch.num_rows:
            before = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def row_of_each(lists: pa.ListArray) -> np.ndarray:
    """For each value of a list column, the row it belongs to; a null list has none."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy())
