"""Embedding columns as numpy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix of doubles) for each vector length in a batch's list column.

    Vectors that are null or empty, or hold a null or non-finite entry, are left out.
    """
    sizes = np.nan_to_num(pc.list_value_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    entries = pc.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        matrix = entries[starts[rows, None] + np.arange(size)]
        usable = np.isfinite(matrix).all(axis=1)
        if usable.any():
            yield rows[usable], matrix[usable]
