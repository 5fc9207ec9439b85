"""Reading vectors out of Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def finite_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(row numbers, matrix in double precision)`` for each vector length in a list
    column, without the vectors that are NULL, empty or hold a NULL or non-finite value."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        matrix = values.astype(np.float64).reshape(-1, length)
        good = np.isfinite(matrix).all(axis=1)
        yield rows[good], matrix[good]
