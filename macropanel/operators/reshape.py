"""Long/wide reshaping and the means that go with it.

Data stays long until the last step; a wide panel is an output form only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import nan_to_null


def distinct_members(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct code and label tuples, e.g. for a master list."""
    return df.select(*cols).distinct()


def group_mean(df: DataFrame, keys: list[str], cols: list[str] | None = None) -> DataFrame:
    """Null- and NaN-skipping mean of every other column per key.

    Rows with a null key are dropped, as a pandas ``groupby`` does; a group
    whose values are all missing keeps a row of nulls.
    """
    cols = cols if cols is not None else [c for c in df.columns if c not in keys]
    out = df.dropna(subset=keys) if keys else df
    return out.groupBy(*keys).agg(*[F.avg(nan_to_null(F.col(c))).alias(c) for c in cols])


def column_names(labels: list[str], taken: list[str]) -> list[str]:
    """A column name for each label; one equal to an earlier name but for its case gets a number."""
    seen, names = {c.lower() for c in taken}, []
    for label in labels:
        name, k = label, 2
        while name.lower() in seen:
            name, k = f"{label}_{k}", k + 1
        seen.add(name.lower())
        names.append(name)
    return names


def pivot_mean(
    df: DataFrame,
    index: list[str],
    column: str,
    value: str,
    labels: list[str] | None = None,
) -> DataFrame:
    """Long to wide, averaging duplicates, with pandas ``pivot_table`` rules.

    Rows with a null in any index column, the label or the value are dropped
    first (NaN counts as null), so no ``null`` column or all-null row appears.
    Label columns come sorted.  An explicit ``labels`` list fixes the schema
    and keeps columns that have no data.

    Labels that differ only in case get numbered columns.  Spark first
    averages per (index, label) and then places each label, so the cost
    follows the rows rather than rows times labels.  Only the labels, the
    names of the result's columns, are collected.
    """
    clean = df.select(*index, column, nan_to_null(F.col(value)).alias("_v"))
    clean = clean.dropna(subset=[*index, column, "_v"])
    if labels is None:
        labels = [r[0] for r in clean.select(column).distinct().collect()]
    labels = sorted(set(labels))
    if not labels:
        return clean.select(*index).limit(0)
    wide = clean.groupBy(*index).pivot(column, labels).agg(F.avg("_v"))
    return wide.toDF(*index, *column_names(labels, index))


def melt(
    df: DataFrame,
    ids: list[str] | int,
    name: str = "variable",
    value: str = "value",
    values: list[str] | None = None,
) -> DataFrame:
    """Wide to long; ``ids`` is a list of names or the first N columns.

    Value columns are cast to double first, and nulls are kept for a later
    step to drop.
    """
    if isinstance(ids, int):
        ids = df.columns[:ids]
    values = values if values is not None else [c for c in df.columns if c not in ids]
    cast = df.select(*ids, *[F.col(f"`{c}`").cast("double").alias(c) for c in values])
    return cast.unpivot(ids, values, name, value)


def cube_to_long(df: DataFrame, dims: list[str], value: str = "value") -> DataFrame:
    """One row per cube cell: mean of non-null values over repeated tuples.

    Tuples whose values are all missing give no row.
    """
    return (
        df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
        .groupBy(*dims)
        .agg(F.avg(value).alias(value))
    )
