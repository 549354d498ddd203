"""Embedding vectors as integers, and what a whole table of them needs to be known for."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
# Components up to this size give inner products that a double holds exactly, for up to 512 of them.
LARGEST = 1 << 22


def usable(vector: Column) -> Column:
    """Whether a vector is there and has no component that is null, infinite or not a number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def as_integers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))


def matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """A column of integer vectors as one array of doubles; vectors shorter than ``size`` are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a scaled vector component exceeds {LARGEST}: scores would not be exact")
    if len(values) == len(lengths) * size:
        return values.reshape(-1, size)
    filled = np.zeros((len(lengths), size))
    filled[np.arange(size) < lengths[:, None]] = values
    return filled


def moments(vectors: DataFrame, column: str, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sum, and the sum of their outer products, over the whole table."""

    def add_up(batches):
        total = np.zeros((size + 1, size))
        rows = 0
        for batch in batches:
            values = matrix(batch.column(0), size)
            total[0] += values.sum(0)
            total[1:] += values.T @ values
            rows += len(values)
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "x": total.ravel(), "n": np.full(total.size, rows)})

    sums = vectors.select(column).mapInArrow(add_up, "i long, j long, x double, n long").groupBy("i", "j")
    total, rows = np.zeros((size + 1, size)), 0
    for row in sums.agg(F.sum("x").alias("x"), F.sum("n").alias("n")).collect():  # (size + 1) x size rows
        total[row.i, row.j], rows = row.x, row.n
    return rows, total[0], total[1:]
