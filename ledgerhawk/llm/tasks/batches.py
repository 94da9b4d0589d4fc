"""Helpers for slicing a partition's Arrow batches by size or by key."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The memory needed to process a slice is proportional to its text size.
SLICE_BYTES = 4 << 20


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``SLICE_BYTES`` of ``text`` each; a single text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        for start, stop in _run_bounds(slice_ids[:, None]):
            yield batch.slice(start, stop - start)
    _release_unused_memory()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], Iterator[pa.RecordBatch]]]:
    """Lazily yield (key values, rows) per group. Input must be sorted by the integer ``keys``."""

    def iter_keyed_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            for start, stop in _run_bounds(key_values):
                yield key_values[start].tolist(), batch.slice(start, stop - start)

    for group_key, slices in groupby(iter_keyed_slices(), itemgetter(0)):
        yield group_key, map(itemgetter(1), slices)
    _release_unused_memory()


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a binary column to a list; much faster than ``to_pylist`` for short values."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _release_unused_memory() -> None:
    """Release unused Arrow memory, so a reused worker does not retain each pool's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _run_bounds(values: np.ndarray) -> Iterable[tuple[int, int]]:
    boundaries = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
    return pairwise([0, *boundaries.tolist(), len(values)]) if len(values) else ()
