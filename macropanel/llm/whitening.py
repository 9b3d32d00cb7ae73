"""Whitening of embeddings: directions without correlation, each of variance one.

Equal vectors are grouped first.  Means, covariance and the whitened values are
computed once per distinct vector, with its number of copies or one as weight,
and then joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.executor_code import ship_by_value
from macropanel.llm.frames import stored
from macropanel.llm.hot_keys import join_by_key
from macropanel.llm.vectors import scaled_vectors, unpacked
from macropanel.sources.tables import read_table

# Components count as multiples of 1 / SCALE, so that sums over all vectors are exact.
SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
KEY = ["key_a", "key_b"]


def _totals(table: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all batches of ``measure``, an array of fixed shape, as one flat array.

    Each task sends one row per element, so the driver gets as many numbers as the array has.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch).ravel() for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "part"])

    parts = table.mapInArrow(add, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("total"))
    rows = sorted(parts.collect())
    return np.array([row.total for row in rows])


def _weights(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("weight").to_numpy()


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` per row and component.

    ``x`` is ``floor(SCALE * component) + OFFSET``.  The principal directions of
    the distinct ``x``, or with ``weigh_copies`` of all rows, are numbered from 1
    by falling variance; ``whitened`` is a row's place along one, in standard
    deviations from the mean, and ``explained`` its share of all variance.
    ``n`` is the total weight and ``deviation`` the exact squared distance from
    the mean times ``n`` squared, null where a long can't hold it.
    ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity matrix.

    Vectors that :func:`scaled_vectors` leaves out have no rows.  Directions
    without variance have null ``whitened`` values, so a single distinct vector
    gives only nulls.  Rows may repeat or lack ``vec_id``.
    """
    keyed = scaled_vectors(vectors, SCALE).select(
        "vec_id", "x", F.xxhash64("x").alias(KEY[0]), F.xxhash64(F.lit(1), "x").alias(KEY[1])
    )
    copies = F.count(F.lit(1)).alias("copies")
    distinct = keyed.groupBy("x", *KEY).agg(copies).withColumn("weight", F.col("copies") if weigh_copies else F.lit(1))
    distinct = stored(distinct.withColumn("weight", F.col("weight").cast("long")), "distinct-vectors")

    sums = _totals(distinct, lambda b: _weights(b) @ np.insert(unpacked(b.column("x")) + OFFSET, 0, 1, axis=1), "long")
    n, sums = (int(sums[0]), sums[1:]) if len(sums) else (1, sums)
    size = len(sums)

    def from_mean(batch: pa.RecordBatch) -> np.ndarray:
        """``n`` times the distance from the mean, exact."""
        return n * (unpacked(batch.column("x")) + OFFSET) - sums

    def squares(batch: pa.RecordBatch) -> np.ndarray:
        centred = from_mean(batch) / n
        return (centred * _weights(batch)[:, None]).T @ centred

    covariance = _totals(distinct, squares, "double").reshape(size, size) / n
    variances, directions = np.linalg.eigh(covariance) if size else (np.zeros(0), np.zeros((0, 0)))
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    spread = variances > 1e-12 * max(np.trace(covariance), 1e-300)
    scales = np.where(spread, 1 / np.sqrt(np.where(spread, variances, 1)), np.nan)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = from_mean(batch)
            fits = (away.astype(float) ** 2).sum(axis=1) < 2**63
            places = (away / n) @ directions * scales
            ends = np.arange(len(places) + 1, dtype=np.int32) * places.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(places.ravel(), from_pandas=True))
            deviation = pa.array((away**2).sum(axis=1), mask=~fits)
            kept = [batch.column(c) for c in [*KEY, "copies", "weight"]]
            yield pa.RecordBatch.from_arrays([*kept, deviation, lists], [*KEY, "copies", "weight", "deviation", "places"])

    fields = "key_a long, key_b long, copies long, weight long, deviation long, places array<double>"
    whitened = stored(distinct.mapInArrow(whiten, fields), "whitened-vectors")

    def whitened_squares(batch: pa.RecordBatch) -> np.ndarray:
        places = batch.column("places").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        return (places * _weights(batch)[:, None]).T @ places

    identity = _totals(whitened, whitened_squares, "double").reshape(len(variances), len(variances)) / n
    error = np.abs(identity - np.eye(len(variances)))[np.ix_(spread, spread)].max(initial=0)
    shares = F.array(*[F.lit(float(v)) for v in variances / max(np.trace(covariance), 1e-300)])

    rows = join_by_key(stored(keyed.select("vec_id", *KEY), "vector-keys"), whitened, KEY, "copies")
    return rows.select("vec_id", "deviation", F.posexplode("places").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares.cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen widest whitened directions of all embeddings, fitted on each distinct vector once."""
    return whiten_vectors(read_table(spark, data_dir, "embeddings"))


ship_by_value(__name__)
