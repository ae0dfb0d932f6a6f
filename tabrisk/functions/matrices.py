"""Convert between Arrow list columns and NumPy matrices inside a task, without per-row objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    return to_lists(pa.array(matrix.ravel()), np.full(num_rows, num_cols))


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each row of a float64 matrix to raw bytes."""
    row_type = pa.binary(8 * matrix.shape[1])
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def from_binary(rows: pa.ChunkedArray) -> np.ndarray:
    """Deserialise a non-empty column produced by :func:`to_binary` into a matrix."""
    fixed_size_rows = rows.combine_chunks().cast(pa.binary(len(rows[0].as_py())))
    num_cols = fixed_size_rows.type.byte_width // 8
    values = np.frombuffer(
        fixed_size_rows.buffers()[1],
        count=(fixed_size_rows.offset + len(fixed_size_rows)) * num_cols,
    )
    return values.reshape(-1, num_cols)[fixed_size_rows.offset :]


def to_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
