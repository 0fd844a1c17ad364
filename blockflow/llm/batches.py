"""Handling Arrow batches inside tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

BYTES_PER_SLICE = 1 << 19


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than ``limit`` plus their last element."""
    share = (np.cumsum(weights) - weights) // limit
    starts = np.flatnonzero(np.diff(share, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of ``text``. No text is cut and no batch is empty."""
    for batch in batches:
        for rows in slice_by_weight(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as one list each."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows as tuples. Only a slice of a batch is held as Python objects at a time."""
    for batch in batches:
        step = max(1, len(batch) * BYTES_PER_SLICE // max(batch.nbytes, 1))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def map_rows(
    frame: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition through a function from tuples to tuples, moving them as Arrow batches of bounded size."""
    return frame.mapInArrow(
        lambda batches: _rows_to_batches(function(iter_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def batch_of(held: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([list(column) for column in zip(*held)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(
            8 + len(cell) if isinstance(cell, (str, bytes)) else 8 for cell in row
        )
        if size >= BYTES_PER_SLICE:
            yield batch_of(held)
            held, size = [], 0
    if held:
        yield batch_of(held)
