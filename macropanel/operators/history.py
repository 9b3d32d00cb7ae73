"""Keep-first dedupe, unions, upserts of fresh batches into history and versions of changing records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keeps the first whole row per key under an explicit order.

    Spark rows have no order, so ``order`` must break every tie.  The
    ``row_number() == 1`` filter plans as a per-partition group limit before
    the window's shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def union_aligned(frames: list[DataFrame]) -> DataFrame:
    """Union-all by column name; absent columns are filled with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def upsert_new_wins(
    new: DataFrame,
    old: DataFrame,
    keys: list[str],
    new_order: list[Column] | None = None,
) -> DataFrame:
    """Merges a fresh batch into history: the whole new row wins.

    Keys seen only in history stay.  Within the new batch the first row by
    ``new_order`` wins.
    """
    tagged = union_aligned(
        [new.withColumn("_prio", F.lit(0)), old.select(*new.columns).withColumn("_prio", F.lit(1))]
    )
    order = [F.col("_prio").asc(), *(new_order or [])]
    return dedupe_first(tagged, keys, order).drop("_prio")


def value_versions(rows: DataFrame, key: str, values: list[str], order: list[str], span: Column) -> DataFrame:
    """Unbroken runs of rows of a key that are equal in ``values``, nulls included.

    Returns ``key, version, *values, valid_from, valid_to, n_records``: versions count
    from 1, ``valid_from`` is the first row's ``order[0]`` and ``valid_to`` that of
    the next version, null for the last.  Values that return after a change
    start a new version.  ``order`` must break every tie.

    Each row is compared with the one before it within (key, ``span``), a
    stretch of the order such as the day.  One summary row per span links the
    spans, so a key with very many rows is never sorted in one task.
    """
    state, at = F.struct(*values), F.struct(*order)
    rows = rows.select(key, *values, *order, span.alias("_span"))
    inside = Window.partitionBy(key, "_span").orderBy(*order)
    rows = rows.withColumns({"_place": F.row_number().over(inside), "_previous": F.lag(state).over(inside)})

    spans = rows.groupBy(key, "_span").agg(F.count(F.lit(1)).alias("_n"), F.max_by(state, at).alias("_last"))
    by_span = Window.partitionBy(key).orderBy("_span")
    spans = spans.select(
        key,
        "_span",
        F.coalesce(F.sum("_n").over(by_span.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_total"),
        F.lag("_last").over(by_span).alias("_before"),
    )
    previous = F.coalesce("_previous", "_before")
    starts = rows.join(spans, [key, "_span"]).where(previous.isNull() | ~previous.eqNullSafe(state))
    starts = starts.withColumn("_place", F.col("_earlier") + F.col("_place"))
    by_place = Window.partitionBy(key).orderBy("_place")
    next_place = F.coalesce(F.lead("_place").over(by_place), F.col("_total") + 1)
    return starts.select(
        key,
        F.row_number().over(by_place).cast("bigint").alias("version"),
        *values,
        F.col(order[0]).alias("valid_from"),
        F.lead(order[0]).over(by_place).alias("valid_to"),
        (next_place - F.col("_place")).alias("n_records"),
    )
