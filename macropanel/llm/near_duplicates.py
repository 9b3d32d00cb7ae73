"""Near-duplicate documents by ProbMinHash signatures of shingle sets.

Every distinct shingle of five words sends a Poisson stream of arrivals, and
each place of the signature keeps the shingle that arrives first.  All
shingles weigh the same, however often a text repeats them, so two texts agree
in a place with a chance equal to the Jaccard similarity of their shingle
sets.  Texts that agree in a whole band of places are candidates, and the
exact value of the same similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.executor_code import ship_by_value
from macropanel.llm.components import connected_components
from macropanel.llm.frames import documents, stored, text_of
from macropanel.llm.words import find_words, mix, shingles, slices
from macropanel.operators.lookup import bounded_broadcast

SIMILARITY = 0.8
# Least common share of the summed sizes of two sets at the similarity, and the slack that keeps rounding harmless.
SHARED = SIMILARITY / (1 + SIMILARITY)
ROUNDING = 1e-6
# Two texts at the similarity above miss all bands with a chance of 1 in 2,000.
BANDS, BAND_PLACES = 25, 6


def signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_rows: int, places: int) -> np.ndarray:
    """First-arriving shingle for each row and place, as an array of hashes.

    All shingles advance one arrival at a time.  A shingle stops once its next
    arrival comes after every place of its row has been taken earlier, so the
    work follows the signature's length rather than shingles times places.
    """
    result = np.zeros((n_rows, places), np.uint64)
    open_rows, winner, first = np.arange(n_rows), result.ravel(), np.full(n_rows * places, np.inf)
    state, time = shingle.copy(), np.zeros(len(shingle))
    while len(row):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        # The upper bits draw the waiting time, the lower ones the place.
        time = time - np.log(((state >> np.uint64(24)).astype(float) + 0.5) * 2.0**-40) / weight
        place = row * places + ((state & np.uint64(0xFFFFFF)) * np.uint64(places) >> np.uint64(24)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = shingle[won]
        on = time < first.reshape(-1, places).max(axis=1)[row]
        row, shingle, weight, state, time = row[on], shingle[on], weight[on], state[on], time[on]
        left = np.flatnonzero(np.bincount(row, minlength=len(open_rows)))
        if 2 * len(left) < len(open_rows):  # go on with the rows that still have arrivals
            result[open_rows] = winner.reshape(-1, places)
            open_rows, row = open_rows[left], np.searchsorted(left, row)
            winner, first = (x.reshape(-1, places)[left].ravel() for x in (winner, first))
    result[open_rows] = winner.reshape(-1, places)
    return result


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, bands, shingles`` of every row.

    ``text_key`` is a 64-bit hash of the exact text.  ``shingles`` holds the distinct
    shingles as 32-bit hashes; a chance match changes a similarity by less
    than its fifth decimal.
    A text without words has no bands and no shingles.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            bounds, hashes, _, _ = find_words(batch.column("text"))
            row, shingle = shingles(bounds, hashes)
            # Row and the shingle's first 48 bits in one number sort fastest.
            both = np.sort((row.astype(np.uint64) << np.uint64(48)) | (shingle >> np.uint64(16)))
            at = np.flatnonzero(np.append(True, both[1:] != both[:-1])[: len(both)])
            row, shingle = (both[at] >> np.uint64(48)).astype(np.int64), both[at] << np.uint64(16)
            winner = signatures(row, shingle, np.ones(len(row)), n, BANDS * BAND_PLACES).reshape(n, BANDS, BAND_PLACES)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
            for k in range(BAND_PLACES):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + winner[:, :, k])
            ends = np.searchsorted(row, np.arange(n + 1))
            some = np.diff(ends) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    _lists(np.append(0, np.cumsum(some * BANDS)), keys[some].ravel().view(np.int64)),
                    _lists(ends, (shingle >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                ],
                ["doc_id", "text_key", "bands", "shingles"],
            )

    rows = docs.select("doc_id", F.xxhash64(text_of()).alias("text_key"), text_of().alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"doc_id {kind}, text_key long, bands array<long>, shingles array<int>")


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def _alike_in_size(a: str, b: str) -> Column:
    """False where two sets differ too much in size to reach the similarity."""
    return F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def verified(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of ``pairs (a, b)`` of text keys whose shingle sets reach the similarity."""
    pairs = stored(pairs, "pairs")
    asked = pairs.select(F.col("a").alias("text_key")).union(pairs.select("b")).distinct()
    sets = sketches.join(bounded_broadcast(asked), "text_key", "left_semi").groupBy("text_key")
    sets = stored(sets.agg(F.first("shingles").alias("shingles")), "shingle-sets")
    joined = pairs.join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b")
    both = F.size(F.array_intersect("_a", "_b"))
    return joined.filter(both >= SIMILARITY * (F.size("_a") + F.size("_b") - both)).select("a", "b")


def pairs_between_classes(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs of ``texts (text_key, component)`` of different classes that may reach the similarity.

    Two sets at the similarity share at least one of their rarest shingles,
    those beyond the part that has to agree.  Joining on these alone misses no
    link, and texts that only have a widespread passage in common never meet.
    The places of a shared shingle also bound what the two sets can still have
    in common, which keeps out texts that stay just under the similarity.
    """
    own = sketches.join(bounded_broadcast(texts.select("text_key")), "text_key", "left_semi").groupBy("text_key")
    sets = own.agg(F.array_distinct(F.first("shingles")).alias("shingles")).join(texts, "text_key")
    entries = sets.select("text_key", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    entries = stored(entries, "unsettled-shingles")
    counted = entries.join(entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")), "shingle")
    place = F.row_number().over(Window.partitionBy("text_key").orderBy("texts", "shingle"))
    left = F.col("n") - F.col("place") + 1  # shingles from this place on
    rarest = counted.withColumn("place", place).filter(left >= SIMILARITY * F.col("n") - ROUNDING)
    rarest = rarest.filter("texts > 1").select("text_key", "component", "n", "shingle", left.alias("left"))
    rarest = stored(rarest, "rarest-shingles")
    # Two sets of sizes n and m at the similarity share SHARED * (n + m) shingles, so the smaller one needs fewer entries.
    small, large = rarest.filter(F.col("left") >= 2 * SHARED * F.col("n") - ROUNDING).alias("a"), rarest.alias("b")
    met = small.join(
        large,
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.component") != F.col("b.component"))
        & (F.struct("a.n", "a.text_key") < F.struct("b.n", "b.text_key"))
        & _alike_in_size("a.n", "b.n")
        & (F.least("a.left", "b.left") >= SHARED * (F.col("a.n") + F.col("b.n")) - ROUNDING),
    )
    return met.select(F.col("a.text_key").alias("a"), F.col("b.text_key").alias("b")).distinct()


def text_classes(rows: DataFrame) -> DataFrame:
    """``text_key, doc_id, copies, component`` for every distinct text of sketched rows.

    Equal texts are merged first.  Within a band, all texts are compared with
    one of them, the head; texts that still belong to different classes are
    then compared where they share a rare shingle.  So a group of copies costs as many
    comparisons as it has members, and no link between classes is lost.
    """
    texts = stored(
        rows.groupBy("text_key").agg(
            F.min("doc_id").alias("doc_id"),
            F.count(F.lit(1)).alias("copies"),
            F.first(F.size("shingles")).alias("n"),
            F.first("bands").alias("bands"),
        ),
        "texts",
    )
    members = texts.select("text_key", "n", F.explode("bands").alias("band"))
    # Each band has a head of its own, so a group is linked through many of its members.
    head = F.min_by(F.struct("text_key", "n"), F.struct(F.xxhash64("text_key", "band"), "text_key"))
    heads = members.groupBy("band").agg(head.alias("head"), F.count(F.lit(1)).alias("members"))
    shared = members.join(heads.filter("members > 1").select("band", "head.*").toDF("band", "head", "head_n"), "band")
    shared = stored(shared, "shared-bands")
    stars = shared.filter((F.col("text_key") != F.col("head")) & _alike_in_size("n", "head_n"))
    found = connected_components(verified(stars.select(F.col("head").alias("a"), F.col("text_key").alias("b")).distinct(), rows))

    # Texts that share a band with another class may still have links to it.
    labelled = shared.join(found.toDF("text_key", "component"), "text_key", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "text_key"))
    several = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    unsettled = labelled.join(several.select("band"), "band", "left_semi").select("text_key", "component").distinct()
    more = verified(pairs_between_classes(stored(unsettled, "unsettled"), rows), rows)
    classes = connected_components(found.toDF("b", "a").select("a", "b").union(more))

    return texts.join(classes.toDF("text_key", "component"), "text_key", "left").select(
        "text_key", "doc_id", "copies", F.coalesce("component", "text_key").alias("component")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, copies`` for every row of ``docs``.

    Documents belong to one class when their texts are equal or linked, over
    others if need be, by similarities of at least ``SIMILARITY``.
    ``class_id`` is the smallest ``doc_id`` of the class and ``copies`` the
    number of rows with exactly the same text.

    Letter case (A-Z) and white space are ignored between different texts.
    Null and empty texts are equal to each other; a text of one to four words
    is one shingle.  Rows may share a ``doc_id`` or have none; a class of rows
    without ids has a null ``class_id``.
    """
    rows = stored(sketch_texts(docs), "sketches")
    classes = text_classes(rows)
    ids = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    named = classes.drop("doc_id").join(ids, "component")
    return rows.select("doc_id", "text_key").join(named, "text_key").select("doc_id", "class_id", "copies")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class with all its columns: the one of the smallest ``doc_id``.

    Of rows that repeat this id and text, one stays.
    """
    classes = text_classes(stored(sketch_texts(docs), "sketches"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    heads = classes.groupBy("component").agg(first).select(
        F.col("first.text_key").alias("_head_key"), F.col("first.doc_id").alias("_head_id")
    )
    keyed = docs.select(F.struct("*").alias("_row"), F.xxhash64(text_of()).alias("_key"), F.col("doc_id").alias("_id"))
    same = (F.col("_key") == F.col("_head_key")) & F.col("_id").eqNullSafe(F.col("_head_id"))
    turn = F.row_number().over(Window.partitionBy("_key", "_id").orderBy(F.lit(1)))
    return keyed.join(heads, same).withColumn("_turn", turn).filter("_turn = 1").select("_row.*")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents over all documents."""
    return near_duplicates(documents(spark, data_dir))


ship_by_value(__name__)
