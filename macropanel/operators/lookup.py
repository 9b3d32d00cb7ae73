"""Joins to master sheets: metadata, country attributes and code dictionaries.

Master sheets are small, but their size is checked before a broadcast: a
lookup over ``max_rows`` rows joins by shuffle instead, so a master sheet
that grows with the data cannot exhaust executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped whole to every executor: rows and bytes.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Per-row overhead assumed on top of the column bytes.
_ROW_OVERHEAD_BYTES = 16


def lookup_size(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[int, int]:
    """Rows and approximate bytes of a lookup, reading at most ``max_rows + 1`` rows.

    Bytes are the text length of every value plus a small per-row overhead,
    measured on the data rather than estimated from the schema.
    """
    sample = df.limit(max_rows + 1)
    width = sum(
        (F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns),
        F.lit(_ROW_OVERHEAD_BYTES),
    )
    row = sample.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows and about
    ``max_bytes`` bytes; otherwise ``df``, joined by shuffle.

    The check is one small job over at most ``max_rows + 1`` rows.
    """
    n, size = lookup_size(df, max_rows)
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df


def attach_metadata(obs: DataFrame, meta: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner join of observations to series or dataset metadata."""
    return obs.join(bounded_broadcast(meta), on, "inner")


def enrich_country(
    df: DataFrame,
    countries: DataFrame,
    left_on: str = "location",
    right_on: str = "iso3",
    keep: list[str] | None = None,
    drop_keys: bool = False,
) -> DataFrame:
    """Left join to the country master on a 3-letter code, nulls matching.

    ``keep`` names the master columns to add.  A master row kept twice
    repeats the match, as a merge on a sheet with a repeated row does.
    """
    keep = keep if keep is not None else [c for c in countries.columns if c != right_on]
    side = countries.select(F.col(right_on).alias("_cm_key"), *keep)
    side = bounded_broadcast(side)
    out = df.join(side, df[left_on].eqNullSafe(side["_cm_key"]), "left").drop("_cm_key")
    if drop_keys:
        out = out.drop(left_on)
    return out


def translate_codes(
    df: DataFrame,
    dictionary: DataFrame,
    left_on: str,
    right_on: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Left join to a code dictionary made distinct on its kept columns.

    A code with two labels yields two rows.  Null codes match each other.
    """
    right_on = right_on or left_on
    keep = keep if keep is not None else [c for c in dictionary.columns if c != right_on]
    side = dictionary.select(F.col(right_on).alias("_dict_key"), *keep).distinct()
    side = bounded_broadcast(side)
    return df.join(side, df[left_on].eqNullSafe(side["_dict_key"]), "left").drop("_dict_key")


def keep_listed(df: DataFrame, allow: DataFrame, on: str | list[str]) -> DataFrame:
    """Keeps rows whose key appears in an allow list (a semi-join)."""
    return df.join(bounded_broadcast(allow), on, "left_semi")


def drop_listed(df: DataFrame, deny: DataFrame, on: str | list[str]) -> DataFrame:
    """Keeps rows whose key is absent from a list (an anti-join)."""
    return df.join(bounded_broadcast(deny), on, "left_anti")
