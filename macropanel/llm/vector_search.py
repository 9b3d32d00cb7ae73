"""Exact nearest vectors by inner product, with ball trees.

Every task groups its vectors into shards and builds a ball tree over each.
A query's inner product with any vector of a ball is at most its product with
the centre plus its length times the radius.  Balls are visited by falling
bound and skipped once the bound is below the query's current k-th score,
which a task carries from shard to shard.

Queries come in blocks of bounded size that every task holds.  Each block
first searches a sixteenth of the vectors; its k-th scores there are shared
with the search of all others, which then return few rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.executor_code import ship_by_value
from macropanel.llm.frames import stored
from macropanel.llm.vectors import scaled_vectors, unpacked
from macropanel.sources.tables import read_table

# Components count as multiples of 1 / SCALE, so that scores are whole numbers.
SCALE = 1024
QUERY_BLOCK = 16_384
SHARD_ROWS = 65_536
LEAF_ROWS = 512
FIRST_SHARE = 16
NO_SCORE = np.iinfo(np.int64).min


class BallTree:
    """Vectors halved again and again along their widest direction; each node is a ball around its mean."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order, spans, self.children = np.arange(len(ids)), [(0, len(ids))], []
        centres, radii = [], []
        for first, last in spans:  # grows while it is read
            part = vectors[order[first:last]]
            centre = part.mean(axis=0)
            far = np.linalg.norm(part - centre, axis=1)
            centres.append(centre)
            radii.append(far.max())
            self.children.append(None)
            if last - first > leaf_rows:
                middle = (last - first) // 2
                along = part @ (part[far.argmax()] - centre)
                order[first:last] = order[first:last][np.argpartition(along, middle)]
                self.children[-1] = (len(spans), len(spans) + 1)
                spans += [(first, first + middle), (first + middle, last)]
        self.spans, self.centres, self.radii = spans, np.array(centres), np.array(radii)
        self.ids, self.vectors = ids[order], vectors[order]

    def search(self, best: BestScores) -> None:
        """Offers every vector that may be among the best to the queries of ``best``."""
        # Products of float32 are exact, and twice as fast, while no partial sum can pass 2**24.
        longest = np.linalg.norm(self.vectors, axis=1).max() * best.lengths.max()
        kind = np.float32 if longest < 2**24 else np.float64 if longest < 2**53 else np.int64
        queries, vectors = best.queries.astype(kind), self.vectors.astype(kind)

        def entry(node: int, rows: np.ndarray) -> tuple:
            bound = best.queries[rows] @ self.centres[node] + best.lengths[rows] * self.radii[node]
            bound += 0.5 + 1e-9 * np.abs(bound)  # more than rounding can take away
            return -bound.max(), node, rows, bound

        open_balls = [entry(0, np.arange(len(queries)))]
        while open_balls:
            _, node, rows, bound = heapq.heappop(open_balls)
            rows = rows[bound >= best.limit[rows]]
            if not len(rows):
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_balls, entry(child, rows))
            else:
                part = slice(*self.spans[node])
                best.offer(rows, queries[rows] @ vectors[part].T, self.ids[part])


class BestScores:
    """The ``k`` highest scores found so far for each query, ties going to smaller ids."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, limit: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = ids, queries.astype(np.float64), k
        self.lengths = np.linalg.norm(self.queries, axis=1)
        # A score below its query's limit cannot be among the best.
        self.limit = limit.copy()
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.ids = np.zeros((len(ids), k), np.int64)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in the scores of vectors ``ids`` (columns) for the queries ``rows``."""
        hit = scores >= self.limit[rows][:, None]
        for own in np.flatnonzero(np.isin(ids, self.query_ids[rows])):
            hit[self.query_ids[rows] == ids[own], own] = False
        if scores.shape[1] > self.k:  # of more than k hits, those below the k-th are out at once
            crowded = np.flatnonzero(hit.sum(axis=1) > self.k)
            inside = np.where(hit[crowded], scores[crowded], -np.inf)
            hit[crowded] &= inside >= np.partition(inside, -self.k, axis=1)[:, [-self.k]]
        at, column = np.nonzero(hit)
        if not len(at):
            return
        asked = np.unique(at)
        known = rows[asked]
        place = np.concatenate([np.searchsorted(asked, at), np.repeat(np.arange(len(asked)), self.k)])
        score = np.concatenate([scores[at, column].astype(np.int64), self.scores[known].ravel()])
        name = np.concatenate([ids[column], self.ids[known].ravel()])
        order = np.lexsort((name, ~score, place))
        place, score, name = place[order], score[order], name[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        top = rank < self.k
        self.scores[known], self.ids[known] = score[top].reshape(-1, self.k), name[top].reshape(-1, self.k)
        self.limit[known] = np.maximum(self.limit[known], self.scores[known, -1])


def _search(vectors: DataFrame, block: tuple, limit: np.ndarray, k: int) -> DataFrame:
    """``query, vec_id, score``: each task's best vectors for each query of the block."""
    asked = vectors.sparkSession.sparkContext.broadcast((*block, limit))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held, n = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(first, SHARD_ROWS)
                if n + part.num_rows > SHARD_ROWS:
                    yield from joined(held)
                    held, n = [], 0
                held.append((part.column("vec_id").to_numpy(), unpacked(part.column("x"))))
                n += part.num_rows
        yield from joined(held)

    def joined(held: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if held:
            yield np.concatenate([ids for ids, _ in held]), np.concatenate([x for _, x in held]).astype(np.float64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestScores(*asked.value, k)
        for ids, x in shards(batch for batch in batches if batch.num_rows):
            BallTree(ids, x).search(best)
        query, place = np.nonzero(best.scores > NO_SCORE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])],
            ["query", "vec_id", "score"],
        )

    return vectors.mapInArrow(search, "query long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of highest inner product for each query.

    Both tables hold ``vec_id`` and ``embedding``.  Scores are inner products of the
    components as multiples of 1 / ``SCALE``, rounded down.  Equal scores rank by
    ``vec_id``; a query never finds rows of its own id.  Where fewer than ``k``
    other vectors exist, all are returned.

    Vectors that :func:`scaled_vectors` leaves out and rows without id take no
    part.  Repeated rows are searched, and found, each time.
    """
    spark = vectors.sparkSession
    x = scaled_vectors(vectors.filter("vec_id IS NOT NULL"), SCALE)
    asked = stored(scaled_vectors(queries.filter("vec_id IS NOT NULL"), SCALE), "vector-queries")
    n_blocks = -(-asked.count() // QUERY_BLOCK)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(FIRST_SHARE))
    results = []
    for number in range(n_blocks):
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == number).toArrow().combine_chunks()
        ids = rows.column("vec_id").to_numpy().astype(np.int64)
        block, limit = (ids, unpacked(rows.column("x").combine_chunks())), np.full(len(ids), NO_SCORE)
        if not len(ids):
            continue
        first = stored(_best(_search(x.filter(part == 0), block, limit, k), k), "vectors-found")
        for row in first.filter(F.col("rank") == k).select("query", "score").collect():
            limit[row.query] = row.score
        rest = _search(x.filter(part != 0), block, limit, k)
        best = _best(first.drop("rank").union(rest), k)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}))
        results.append(stored(best.join(F.broadcast(names), "query"), "vectors-found"))
    if not results:
        results = [spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")]
    columns = ["query_id", "rank", "vec_id", "score"]
    return reduce(DataFrame.union, [found.select(*columns) for found in results])


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings for every hundredth embedding, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))


ship_by_value(__name__)
