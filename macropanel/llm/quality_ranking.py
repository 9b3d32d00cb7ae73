"""A quality classifier learned from preference pairs.

Labels say which of two documents is better, not how good one is.  The
Bradley-Terry model gives every document a score linear in its features, and
the chance that one is preferred is the logistic function of the difference
of scores.  A quantile of the labelled documents' scores then separates the
good from the bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macropanel.executor_code import ship_by_value
from macropanel.llm.frames import documents, id_remainder, stored, text_of
from macropanel.llm.words import find_words, slices, text_bytes
from macropanel.sources.tables import read_table

# Groups of bytes whose shares in a text are features.
BYTE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!",
    b"?",
    b"|",
    b"#*$%&",
    b"<>{}[]()/\\=_^~`@+",
    b"'\"-",
)
FEATURES = len(BYTE_GROUPS) + 1 + 4
THRESHOLD = 0.3
# Documents are numbered in up to 2**SPAN_BITS spans of each class.
SPAN_BITS = 12


def text_features(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Adds ``features``, an array of ``FEATURES`` doubles about each whole text.

    Shares of byte groups (the last: all other bytes), the logarithm of the
    number of words, mean word length, share of distinct words, and share of
    words that are among the first hundred distinct ones.  A null or empty
    text has zeros.
    """
    group = np.full(256, len(BYTE_GROUPS))
    for k, members in enumerate(BYTE_GROUPS):
        group[list(members)] = k

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            column, n = batch.column("_text"), batch.num_rows
            offsets, data = text_bytes(column)
            shares = np.array([np.bincount(group[data[a:b]], minlength=len(BYTE_GROUPS) + 1) for a, b in zip(offsets, offsets[1:])])
            shares = shares / np.maximum(np.diff(offsets), 1)[:, None]
            bounds, hashes, starts, ends = find_words(column)
            words = np.diff(bounds)
            letters = np.concatenate([[0], np.cumsum(ends - starts)])
            distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds, bounds[1:])])
            some = np.maximum(words, 1)
            rest = [np.log1p(words), np.diff(letters[bounds]) / some, distinct / some, np.minimum(distinct, 100) / some]
            table = np.column_stack([shares, *rest]).astype(float)
            flat = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * FEATURES, pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), flat], [*keep, "features"]
            )

    rows = docs.select(*keep, text_of().alias("_text"))
    return rows.mapInArrow(features, T.StructType([docs.schema[c] for c in keep]).add("features", T.ArrayType(T.DoubleType())))


def numbered(labelled: DataFrame) -> DataFrame:
    """Adds ``rank``, which numbers the documents of each class from 0 in the order of their ids' hashes.

    The first bits of the hash part a class into spans.  Each span is numbered
    alone, after as many as the spans before it hold.
    """
    spans = labelled.withColumn("span", F.shiftright(F.xxhash64("doc_id"), 64 - SPAN_BITS))
    before = Window.partitionBy("good").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spans.groupBy("good", "span").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("good", "span", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("good", "span").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = spans.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(offsets), ["good", "span"])
    return ranked.withColumn("rank", F.col("offset") + F.col("place")).drop("span", "place", "offset")


def preference_pairs(labelled: DataFrame, partners: int = 8) -> DataFrame:
    """Differences of features, better minus worse, and the same mirrored.

    ``labelled`` has ``doc_id``, ``good`` and ``features``.  Both classes are
    numbered in hash order, and each document of the larger class meets
    ``partners`` of the other at steps through its numbers, so there are
    ``partners`` pairs per document, not all pairs.
    """
    ranked = numbered(labelled)
    sizes = {r["good"]: r["n"] for r in labelled.groupBy("good").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return labelled.select("features", F.lit(1.0).alias("label")).limit(0)
    common = max(sizes, key=sizes.get)
    few = sizes[not common]
    step = F.explode(F.sequence(F.lit(0), F.lit(partners - 1))).alias("step")
    many = ranked.filter(F.col("good") == common).select("rank", F.col("features").alias("a"), step)
    many = many.withColumn("partner", F.pmod(F.col("rank") + F.col("step") * max(1, few // partners), F.lit(few)))
    other = ranked.filter(F.col("good") != common).select(F.col("rank").alias("partner"), F.col("features").alias("b"))
    better, worse = ("a", "b") if common else ("b", "a")
    pairs = many.join(other, "partner").select(F.zip_with(better, worse, lambda x, y: x - y).alias("features"))
    mirrored = F.transform("features", lambda x: -x)
    return pairs.withColumn("label", F.lit(1.0)).union(pairs.select(mirrored, F.lit(0.0)))


def fit_ranking(labelled: DataFrame, regularisation: float = 1e-4) -> tuple[list[float], float]:
    """Weights of the features and the score that parts bad from good documents.

    That score is the quantile of the labelled scores at the bad documents'
    share: midway between the quantiles a little below and above it, so that a
    clear gap is cut in its middle.  With labels of one kind only, all weights
    are 0 and every document counts as that kind.
    """
    share = labelled.agg(F.avg((~F.col("good")).cast("double")).alias("bad")).first()["bad"]
    if share is None or share in (0.0, 1.0):
        return [0.0] * FEATURES, (1.0 if share == 1.0 else -1.0)
    pairs = preference_pairs(labelled).select(array_to_vector("features").alias("features"), "label")
    model = LogisticRegression(fitIntercept=False, regParam=regularisation, maxIter=50).fit(pairs)
    weights = [float(w) for w in model.coefficients]
    scores = labelled.select(linear_score(weights).alias("s"))
    near = [share * 0.99, share + (1 - share) * 0.002]
    low, high = scores.approxQuantile("s", near, 0.0001)
    return weights, (low + high) / 2


def linear_score(weights: list[float]) -> Column:
    """Weighted sum of the features."""
    return F.aggregate(
        F.zip_with("features", F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x
    )


def rank_documents(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds ``score`` and ``predicted`` to every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``good`` for training, and all of them are
    used.  ``score`` lies between 0 and 1, and ``predicted`` is 1 from
    ``THRESHOLD`` on.  Only the text enters a score: equal texts score alike,
    and a null or empty text is scored by its zero features.
    """
    keep = keep or ["doc_id"]
    featured = stored(text_features(docs, keep), "features")
    labelled = stored(featured.join(labels, "doc_id").select("doc_id", "good", "features"), "labelled")
    weights, middle = fit_ranking(labelled)
    # The parting score is mapped to the threshold.
    shift = float(np.log(THRESHOLD / (1 - THRESHOLD))) - middle
    score = 1 / (1 + F.exp(-(linear_score(weights) + shift)))
    return featured.withColumn("score", score).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")).drop("features")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality labels of the training rows, as ``doc_id, good``."""
    labels = read_table(spark, data_dir, "labels").filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    return labels.filter(id_remainder(5) != 0).groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents; a fifth of the ids is held out from training."""
    ranked = rank_documents(documents(spark, data_dir), training_labels(spark, data_dir))
    return ranked.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score", "predicted")


ship_by_value(__name__)
