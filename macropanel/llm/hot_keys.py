"""Joining rows to a table of their keys where a few keys may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more than one in HOT of all rows are hot; there are fewer than HOT of them.
HOT = 1_000


def join_by_key(rows: DataFrame, side: DataFrame, key: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` to ``side``, which has one row per key and the key's number of rows in ``count``.

    Hot keys are joined by broadcast, where their rows stay in place; all
    others are shuffled.  Both tables are read twice, so both should be stored.
    """
    total = side.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * HOT > total
    hot = F.broadcast(side.filter(is_hot))
    few = rows.join(F.broadcast(side.filter(is_hot).select(*key)), key, "left_anti")
    return rows.join(hot, key).unionByName(few.join(side.filter(~is_hot), key))
