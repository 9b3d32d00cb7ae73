"""A reproducible global shuffle of rows into shards, computable per row.

Rows are numbered 0 to N-1 over the whole table, and a Feistel permutation
maps each number to its place in the shuffled order.  The place fixes shard
and slot, so they follow from a row's number alone, and :func:`number_at`
finds the row that sits in a given slot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.llm.frames import documents, text_of

# Rows are numbered bucket by bucket, so no task sorts the whole table.
BUCKETS = 4096
ROUNDS = 6


def number_rows(rows: DataFrame) -> DataFrame:
    """Adds ``row_number``, 0 to N-1 without gaps, fixed by the rows' content.

    Equal rows are counted before they are moved and get consecutive numbers,
    so a row repeated many times costs one row in the shuffle.
    """
    names = rows.columns
    columns = [F.col(f"`{c}`") for c in names]
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    counted = counted.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most BUCKETS rows, one per bucket.
    offsets = (
        counted.groupBy("_bucket")
        .agg(F.sum("_copies").alias("_size"))
        .select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy("_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.withColumn("_last", F.sum("_copies").over(inside)).join(F.broadcast(offsets), "_bucket")
    end = F.col("_offset") + F.col("_last")
    numbers = F.sequence(end - F.col("_copies"), end - 1)
    return placed.select(*columns, F.explode(numbers).alias("row_number"))


def _radices(n: int) -> tuple[int, int]:
    """Sizes of the two halves: their product is the least such grid holding ``n`` numbers."""
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    return a, max(1, -(-n // a))


def _feistel(number: Column, n: int, seed: int, inverse: bool = False) -> Column:
    """One pass of the permutation over the grid: each round shifts one half by a hash of the other."""
    a, b = _radices(n)
    start = F.struct(F.floor(number / b).cast("long").alias("l"), (number % b).cast("long").alias("r"))
    sign = -1 if inverse else 1

    def turn(s: Column, i: Column) -> Column:
        left = F.pmod(s["l"] + sign * F.pmod(F.xxhash64(s["r"], i, F.lit(seed)), F.lit(a)), F.lit(a))
        right = F.pmod(s["r"] + sign * F.pmod(F.xxhash64(s["l"], i, F.lit(seed)), F.lit(b)), F.lit(b))
        return F.when(i % 2 == 0, F.struct(left.alias("l"), s["r"].alias("r"))).otherwise(
            F.struct(s["l"].alias("l"), right.alias("r"))
        )

    order = range(ROUNDS - 1, -1, -1) if inverse else range(ROUNDS)
    return F.aggregate(F.array(*map(F.lit, order)), start, turn, lambda s: s["l"] * b + s["r"])


def permute(number: Column, n: int, seed: int = 0, inverse: bool = False) -> Column:
    """Place of ``number`` in a pseudo-random permutation of 0 to ``n`` - 1.

    The grid holds fewer than sqrt(n) + 1 numbers beyond the range.  A number
    that lands there is mapped again (cycle walking).  A walk meets no number
    twice, so as many steps as there are numbers outside always suffice; only
    such rare rows pay for them.
    """
    a, b = _radices(n)
    outside = a * b - n
    once = _feistel(number, n, seed, inverse)
    if not outside:
        return once
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(outside)),
        once,
        lambda x, _: F.when(x < n, x).otherwise(_feistel(x, n, seed, inverse)),
    )
    return F.when(once < n, once).otherwise(walk)


def number_at(shard: Column, slot: Column, n: int, n_shards: int, seed: int = 0) -> Column:
    """Number of the row that :func:`shard_rows` puts into ``slot`` of ``shard``."""
    return permute(slot * n_shards + shard, n, seed, inverse=True)


def shard_rows(rows: DataFrame, n_shards: int = 8, seed: int = 0) -> DataFrame:
    """Adds ``shard`` and ``slot`` to every row; shard sizes differ by one row at most.

    Slots count from 0 without gaps.  The result depends on the set of rows,
    the number of shards and the seed, not on partitions or order.  Nulls are
    values like others; equal rows get places of their own; an empty table
    gives an empty result.
    """
    n = rows.count()
    place = permute(F.col("row_number"), max(n, 1), seed)
    return (
        number_rows(rows)
        .withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % n_shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / n_shards).cast("long"))
        .drop("_place")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffles all documents into eight shards of equal row counts.

    ``size`` is the text's length in bytes plus one and ``text_crc32`` its
    checksum, for verifying a written shard.  ``grown_shard`` is null: a
    global permutation moves rows between all shards when their number grows.
    """
    text = text_of()
    rows = documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_rows(rows).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
