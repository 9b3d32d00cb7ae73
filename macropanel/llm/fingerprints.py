"""Document fingerprints: threshold-scaled sketches of byte shingles.

A sketch keeps every shingle hash below a fixed share of the hash range, so
its size follows the document's, two sketches are comparable at any pair of
lengths, and the sketch of joined documents is the union of theirs.  The
smallest hash is always kept as well, so that a short text has a sketch; a
union drops it again unless it is still the smallest or below the threshold.

Likeness is computed from sketches alone.  A text has a shingle for nearly
every byte, so one of a dozen words already has some hashes below the
threshold and is found whole within a longer one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.llm.frames import documents, text_of

# About the length of five short words.
SHINGLE_BYTES = 24
# One hash in eight is kept.
KEPT_BELOW = -(2**63) + 2**61
# Shingles hashed at once, which bounds the memory that a long text takes.
SPAN = 4_096
# Neighbouring ids are brought together in groups of so many.
ID_GROUP = 512
# So many keys are ordered in one task.
ORDERED_AT_ONCE = 100_000


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), result), 0)


def _kept(hashes: Column) -> Column:
    """The hashes below the threshold, and the smallest in any case."""
    smallest = F.array_compact(F.array(F.array_min(hashes)))
    return F.array_distinct(F.concat(F.filter(hashes, lambda h: h < KEPT_BELOW), smallest))


def sketch_of(text: Column) -> Column:
    """The sketch of a text: a sorted array of distinct hashes.

    Shingles are all runs of ``SHINGLE_BYTES`` bytes.  A shorter text is one
    shingle; an empty or null text has an empty sketch.
    """

    def span_hashes(data: Column, first: Column) -> Column:
        """Kept hashes of the shingles that begin in the span at ``first``."""
        last = F.greatest(F.octet_length(data) - SHINGLE_BYTES + 1, F.lit(1))
        size = F.least(last - first + 1, F.lit(SPAN))
        return _with(
            F.substring(data, first, F.lit(SPAN + SHINGLE_BYTES - 1)),
            lambda part: _with(
                F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.substring(part, i, F.lit(SHINGLE_BYTES)))), _kept
            ),
        )

    def spans(data: Column) -> Column:
        last = F.greatest(F.octet_length(data) - SHINGLE_BYTES + 1, F.lit(1))
        return F.flatten(F.transform(F.sequence(F.lit(1), last, F.lit(SPAN)), lambda first: span_hashes(data, first)))

    whole = _with(text.cast("binary"), lambda data: _with(spans(data), _kept))
    return F.when(F.length(text) > 0, F.sort_array(whole)).otherwise(F.array().cast("array<bigint>"))


def with_sketch(df: DataFrame, text: str, sketch: str) -> DataFrame:
    """Adds the sketch of the text column ``text``."""
    return df.withColumn(sketch, sketch_of(text_of(text)))


def containment(a: str, b: str) -> Column:
    """Estimated share of the smaller document's shingles that the other has too, 0 to 1.

    It needs only the two sketches.  Two empty texts are alike (1), an empty
    one and a text with content are not (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return F.when(smaller > 0, both / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(sketch: str) -> Column:
    """The sketch as one string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def next_keys(keys: DataFrame) -> DataFrame:
    """``key, next``: the next smaller key for each, and the largest for the smallest.

    Distinct integer keys are ordered within groups of neighbouring values;
    only the groups themselves are then ordered among each other, in as many
    rounds as their number asks for.
    """
    first = F.first("key").over(Window.orderBy(F.desc("key")))
    if keys.count() <= ORDERED_AT_ONCE:
        return keys.select("key", F.coalesce(F.lead("key").over(Window.orderBy(F.desc("key"))), first).alias("next"))
    grouped = keys.withColumn("group", F.floor(F.col("key") / 4096))
    tops = grouped.groupBy("group").agg(F.max("key").alias("top"))
    order = next_keys(tops.select(F.col("group").alias("key")))
    after = order.join(tops, order["next"] == tops["group"]).select(F.col("key").alias("group"), F.col("top").alias("after"))
    inside = F.lead("key").over(Window.partitionBy("group").orderBy(F.desc("key")))
    return grouped.withColumn("next", inside).join(after, "group").select("key", F.coalesce("next", "after").alias("next"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, sketch, next_text, next_sketch``, the next document in descending id.

    The document with the smallest id is followed by the one with the largest.
    Texts move once, to others of neighbouring ids; only one text per group
    of ids moves again.  Rows with one id follow each other in order of text.
    A null text is empty, and a null id comes last.
    """
    rows = docs.select("doc_id", text_of().alias("text")).withColumn(
        "group", F.coalesce(F.floor(F.col("doc_id") / ID_GROUP), F.lit(-(2**62)))
    )
    order = (F.desc_nulls_last("doc_id"), F.desc("text"))
    heads = rows.groupBy("group").agg(F.max_by("text", F.struct("doc_id", "text")).alias("next_text"))
    pairs = next_keys(rows.select(F.col("group").alias("key")).distinct())
    heads = heads.join(pairs, heads["group"] == pairs["next"]).select(F.col("key").alias("group"), "next_text")
    heads = with_sketch(heads, "next_text", "next_sketch").select(
        "group", F.struct("next_text", "next_sketch").alias("_head")
    )
    together = with_sketch(rows.repartition("group"), "text", "sketch")
    follower = F.lead(F.struct("text", "sketch")).over(Window.partitionBy("group").orderBy(*order))
    joined = together.withColumn("_next", follower).join(heads, "group", "left")
    return joined.select(
        "doc_id",
        "text",
        "sketch",
        F.coalesce(F.col("_next.text"), F.col("_head.next_text")).alias("next_text"),
        F.coalesce(F.col("_next.sketch"), F.col("_head.next_sketch")).alias("next_sketch"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints all documents, each beside an edited version of itself.

    The edit replaces the last third of the characters by the beginning of
    the next document, which shows how far a fingerprint tells an edited copy
    from an unrelated text.
    """
    rows = with_next_text(documents(spark, data_dir)).withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut)
    )
    rows = with_sketch(rows.withColumn("edited", edited), "edited", "edited_sketch")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text("sketch").alias("fingerprint"),
        as_text("edited_sketch").alias("edited_fingerprint"),
        containment("sketch", "edited_sketch").alias("near_edited"),
        containment("sketch", "next_sketch").alias("near_next"),
    )
