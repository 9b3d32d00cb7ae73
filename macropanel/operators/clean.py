"""Projections and row filters used across the pipelines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(
    df: DataFrame,
    keep: list[str] | None = None,
    drop: list[str] | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Keeps, drops and renames columns by name."""
    if keep is not None:
        df = df.select(*[F.col(f"`{c}`") for c in keep])
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(rename)
    return df


def tag_constants(df: DataFrame, **tags: str) -> DataFrame:
    """Adds constant text columns, such as frequency or provider."""
    return df.withColumns({k: F.lit(v) for k, v in tags.items()})


def filter_members(df: DataFrame, col: str, values: list[str] | str) -> DataFrame:
    """Keeps rows whose column equals one of the values."""
    values = [values] if isinstance(values, str) else list(values)
    return df.where(F.col(col).isin(values))


def filter_excluding(df: DataFrame, col: str, value: str) -> DataFrame:
    """Removes rows equal to ``value``; missing values stay (null-safe)."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drops rows missing a named column, or any column; NaN counts as missing."""
    cols = subset if subset is not None else df.columns
    fields = {f.name: f.dataType.typeName() for f in df.schema.fields}
    conds = []
    for c in cols:
        cond = F.col(f"`{c}`").isNotNull()
        if fields.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(F.col(f"`{c}`"))
        conds.append(cond)
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def drop_columns_matching(df: DataFrame, tokens: list[str]) -> DataFrame:
    """Drops each column whose name contains a listed token, case-sensitively."""
    keep = [c for c in df.columns if not any(t in c for t in tokens)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def sort_rows(df: DataFrame, cols: list[str], descending: bool = False) -> DataFrame:
    """Sorts on several columns, missing values last in both directions."""
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in cols]
    return df.orderBy(*order)
