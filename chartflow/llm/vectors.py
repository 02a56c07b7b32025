"""Embedding vectors as whole numbers, whose products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 1024


def is_finite(vector: str) -> Column:
    """Whether a vector is there and holds neither null nor NaN nor an infinite component."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def whole_numbers(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component; vectors shorter than ``size`` are filled up with 0."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    numbers = np.zeros((len(vectors), size), np.int64)
    numbers[np.arange(size) < lengths[:, None]] = np.floor(values * scale)
    return numbers


def to_binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of an array."""
    width = rows.shape[1] * rows.dtype.itemsize
    content = pa.py_buffer(np.ascontiguousarray(rows).tobytes())
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, content]).cast(pa.binary())


def from_binary(values: pa.Array | pa.ChunkedArray, size: int, kind: type) -> np.ndarray:
    """The rows that ``to_binary`` stored."""
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(len(values), size)


def products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two arrays of whole numbers.

    Floats multiply much faster and are exact while no sum can reach 2**53.
    """
    most = float(np.abs(one).max(initial=0)) * float(np.abs(two).max(initial=0)) * one.shape[1]
    if most < 2 ** 53:
        return (one.astype(np.float64) @ two.astype(np.float64).T).astype(np.int64)
    return one @ two.T


def squared_distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between all rows of two arrays of whole numbers."""
    return (one * one).sum(1)[:, None] + (two * two).sum(1) - 2 * products(one, two)
