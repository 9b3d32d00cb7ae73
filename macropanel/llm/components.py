"""Connected components of a large graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.frames import stored


def _lowest(links: DataFrame) -> DataFrame:
    """``b, a`` with ``a`` the smallest of node ``b`` and its neighbours in ``links``."""
    return links.groupBy("b").agg(F.least(F.min("a"), F.col("b")).alias("low"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``pairs (a, b)``; a component is named by its smallest node.

    Alternates two steps that turn every component into a star around its
    smallest node: neighbours above a node are linked to the smallest node it
    sees, then those below it.  The number of rounds grows with the logarithm
    of the longest path.  Smallest neighbours are found by aggregation, so a
    node with very many links costs one row per task; each round is written
    to shared storage.
    """
    links = stored(
        pairs.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
    )
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.join(_lowest(both), "b").filter("a > b").select(F.col("low").alias("a"), F.col("a").alias("b"))
        up = up.filter("a != b").distinct()
        lows = _lowest(up)
        down = up.join(lows, "b").filter("a != low").select(F.col("low").alias("a"), F.col("a").alias("b"))
        links = stored(down.union(lows.select(F.col("low").alias("a"), "b")).filter("a != b").distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Differs between two sets of links but for a chance of about one in 2**64."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
