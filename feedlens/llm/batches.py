"""Executor-side helpers for processing Arrow batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_values(values: pa.Array) -> Iterator:
    """Lazily convert elements to Python objects to avoid copying the whole batch."""
    return (value.as_py() for value in values)


def split_batch(batch: pa.RecordBatch, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices that exceed ``target_bytes`` by at most one non-null ``text``."""
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
    _, starts = np.unique((sizes.cumsum() - sizes) // target_bytes, return_index=True)
    for start, stop in pairwise([*starts.tolist(), len(batch)]):
        yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow would otherwise retain all allocated memory.
        pa.default_memory_pool().release_unused()
