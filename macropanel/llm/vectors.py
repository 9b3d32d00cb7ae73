"""Embedding columns as numpy matrices, and tables of scaled integer vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.executor_code import ship_by_value

# Scaled components up to this size keep sums over a table and inner products within 64 bits.
LARGEST = 2**28


def common_length(vectors: DataFrame, column: str = "embedding") -> int:
    """Number of components most vectors have, the greater of equally frequent ones; 0 without vectors."""
    sizes = vectors.filter(F.col(column).isNotNull()).groupBy(F.size(column).alias("size")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return first["size"] if first else 0


def scaled_vectors(vectors: DataFrame, factor: int, column: str = "embedding") -> DataFrame:
    """``vec_id, x`` with ``floor(factor * component)`` of every usable vector, packed as 64-bit integers.

    Left out are vectors that are null, hold a null or non-finite component or
    one beyond ``LARGEST`` after scaling, or differ in length from most others.
    """
    size = common_length(vectors, column)

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("x")
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(lists), size), False))
            values = batch.column("x").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            scaled = np.floor(factor * values.reshape(batch.num_rows, size))
            usable = (np.abs(scaled) <= LARGEST).all(axis=1)  # false for NaN, which nulls become
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(usable)), packed(scaled[usable].astype(np.int64))], ["vec_id", "x"]
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", F.col(column).alias("x")).mapInArrow(scale, f"vec_id {kind}, x binary")


def packed(matrix: np.ndarray) -> pa.Array:
    """Each row's bytes as one value."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * (matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(ends), pa.py_buffer(matrix.tobytes())])


def unpacked(column: pa.Array) -> np.ndarray:
    """The matrix whose rows :func:`packed` turned into values."""
    if not len(column):
        return np.zeros((0, 0), np.int64)
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


ship_by_value(__name__)
