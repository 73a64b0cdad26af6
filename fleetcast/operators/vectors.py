"""Rows of numbers as one binary column, which Spark moves whole instead of value by value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(rows: np.ndarray) -> pa.Array:
    """One binary value for each row: its numbers as doubles, one after the other."""
    rows = np.ascontiguousarray(rows, dtype=np.float64)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (8 * rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a packed column, or of an array column whose arrays are equally long; NULL numbers as NaN."""
    if not len(column):
        return np.zeros((0, 0))
    if not pa.types.is_binary(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]].view(np.float64).reshape(len(column), -1)
