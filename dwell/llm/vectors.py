"""Vectors of whole numbers and their exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Doubles hold all whole numbers up to here.
EXACT = float(2**53)


def is_usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def whole_parts(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x), kept as doubles, which no finite component overflows."""
    # Doubles from 2**53 on are whole already, and too large for floor's long result.
    return F.transform(
        vector,
        lambda x: F.when(F.abs(x.cast("double") * scale) < EXACT, F.floor(x.cast("double") * scale).cast("double")).otherwise(
            x.cast("double") * scale
        ),
    )


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows, filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def inner_products(left: np.ndarray, right: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Exact inner products of rows with rows where they are wanted, as 64-bit whole numbers.

    Where the lengths of two vectors allow a product beyond 2**53, it is summed
    in Python's own numbers.  A product that no long can hold is an error.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        products = left @ right.T
        large = ~(np.outer(np.abs(left).sum(axis=1), np.abs(right).max(axis=1, initial=0)) < EXACT)
    if not large.any():
        return products.astype(np.int64)
    products[large] = 0
    exact = products.astype(np.int64)
    for row, column in zip(*np.nonzero(large & wanted), strict=True):
        total = sum(int(x) * int(y) for x, y in zip(left[row], right[column], strict=True))
        if not -(2**63) < total < 2**63:
            raise OverflowError(f"the inner product of two vectors is {total}, which is too large for a long")
        exact[row, column] = total
    return exact
