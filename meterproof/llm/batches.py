"""Arrow and NumPy helpers for processing a task's data in bounded-size batches."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 1024 * 1024
ROW_OVERHEAD_BYTES = 128
MIN_CHUNK_ROWS = 4
PAIRS_PER_BATCH = 1 << 18


def rechunk_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into chunks that each hold about ``max_bytes`` of a text column.

    Each row adds ``ROW_OVERHEAD_BYTES`` to the size estimate. The per-row estimate is capped so
    that ``MIN_CHUNK_ROWS`` rows always fit in a chunk, regardless of their length.
    """
    pending, remaining = [], max_bytes
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        ends = np.minimum(
            sizes + ROW_OVERHEAD_BYTES, max_bytes // MIN_CHUNK_ROWS
        ).cumsum()
        start, consumed = 0, 0
        while (last := np.searchsorted(ends, consumed + remaining)) < len(ends):
            yield pa.concat_batches([*pending, batch[start : last + 1]])
            pending = []
            remaining = max_bytes
            start = last + 1
            consumed = ends[last]
        if start < len(ends):
            pending.append(batch[start:])
            remaining -= ends[-1] - consumed
    if pending:
        yield pa.concat_batches(pending)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows already sorted by an integer column, yielding ``(key, batches)`` for each key."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            splits = np.flatnonzero(np.diff(batch[column].to_numpy())) + 1
            yield from (
                batch[start:stop] for start, stop in pairwise([0, *splits, len(batch)])
            )

    return groupby(split_by_key(), lambda chunk: chunk[column][0].as_py())


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, for consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def range_pairs(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all ``(i, j)`` with ``starts[i] <= j < stops[i]``, about ``PAIRS_PER_BATCH`` at a time."""
    lengths = np.maximum(stops - starts, 0)
    splits = np.flatnonzero(np.diff(lengths.cumsum() // PAIRS_PER_BATCH)) + 1
    for rows in np.split(np.arange(len(lengths)), splits):
        counts = lengths[rows]
        yield np.repeat(rows, counts), np.repeat(
            starts[rows], counts
        ) + positions_within_runs(counts)


def batch_from_rows(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from one or more tuples whose values are in schema order."""
    return pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def list_array(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    """Build a list array from flat values and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a byte buffer and the end offset of each value."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), buffers)
