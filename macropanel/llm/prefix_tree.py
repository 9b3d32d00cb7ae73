"""The tree of shared conversation beginnings.

Conversations that start with the same turns can share the work done for them.
Each distinct beginning is a node; a conversation is a member of the nodes of
all its beginnings.

Turns lie in a few positional columns, so one ``ROLLUP`` aggregates the
beginnings of every length together.  A longer conversation goes on in further
rows, each keyed by the node where the row before it ended.

Sums over a node's subtree need no walk through the tree.  Every node belongs to
its smallest member, and the nodes of one member are a path down to its last
turn.  So a node's sums are sums over its members, each with what lies before
its own path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.executor_code import ship_by_value
from macropanel.llm.frames import stored, text_of, words_of
from macropanel.llm.hot_keys import join_by_key
from macropanel.sources.tables import read_table

# Positional columns of a row.
WIDTH = 4
# Turns, rows and ids are ordered in spans of this size, so that no task orders a whole long group.
SPAN = 4_096
NODE = ["depth", "node_a", "node_b"]
PARENT = ["parent_depth", "parent_a", "parent_b"]
TURNS = [f"turn_{i}" for i in range(WIDTH)]


def _xor(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseXOR(b), columns)


def _with_earlier(rows: DataFrame, order: list[Column], sums: dict[str, Column], mixes: dict[str, Column]) -> DataFrame:
    """Adds to each row the sums and xors over all earlier rows of its conversation.

    Rows are ordered within (conversation, ``span``); totals of earlier spans are added.
    """
    parts = {name: (F.sum, c) for name, c in sums.items()} | {name: (F.bit_xor, c) for name, c in mixes.items()}
    spans = rows.groupBy("conv_id", "span").agg(*[f(c).alias(name) for name, (f, c) in parts.items()])
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("conv_id", "span", *[f(name).over(earlier).alias(f"_{name}") for name, (f, _) in parts.items()])
    inside = Window.partitionBy("conv_id", "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({name: F.coalesce(f(c).over(inside), F.lit(0)) for name, (f, c) in parts.items()})
    rows = rows.join(spans, ["conv_id", "span"])
    both = {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}
    both |= {name: _xor([F.col(name), F.coalesce(f"_{name}", F.lit(0))]) for name in mixes}
    return rows.withColumns(both).drop("span", *[f"_{name}" for name in parts])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, turn_id, words`` of every turn.

    Positions count from 0 by ``turn``, null first; turns that share a number come
    in an order fixed by their content.  ``turn_id`` is a hash of role and text,
    where null equals an empty text.  Rows without ``conv_id`` are left out.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.xxhash64(text_of("role"), text_of("text")).alias("turn_id"),
        F.size(words_of(text_of("text"))).cast("long").alias("words"),
        F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(2**62))).alias("span"),
    )
    order = [F.asc_nulls_first("turn"), F.col("turn_id")]
    return _with_earlier(turns, order, {"position": F.lit(1)}, {}).drop("turn")


def _rows_of_turns(turns: DataFrame) -> DataFrame:
    """Packs ``WIDTH`` turns into each row and adds the node and the words before it.

    A node is named by the xor of hashes of its turns with their positions, in
    two independent forms of 64 bits.
    """
    place = F.col("position") % WIDTH
    at = [F.max(F.when(place == i, F.col("turn_id"))).alias(name) for i, name in enumerate(TURNS)]
    upto = [F.sum(F.when(place < i, F.col("words")).otherwise(0)).alias(f"words_{i}") for i in range(WIDTH + 1)]
    rows = turns.groupBy("conv_id", F.floor(F.col("position") / WIDTH).alias("row")).agg(
        *at, *upto, F.max("length").alias("length")
    )
    rows = rows.withColumn("span", F.floor(F.col("row") / SPAN))
    mixes = {f"before_{x}": _xor([_turn_hash(i, x) for i in range(WIDTH)]) for x in "ab"}
    return _with_earlier(rows, [F.col("row")], {"words_before": F.col(f"words_{WIDTH}")}, mixes)


def _turn_hash(i: int, form: str) -> Column:
    """Hash of turn column ``i`` with its position; 0 where there is no turn."""
    turn = F.col(TURNS[i])
    return F.when(turn.isNotNull(), F.xxhash64(F.lit(form), F.col("row") * WIDTH + i, turn)).otherwise(F.lit(0))


def _nodes(rows: DataFrame, *measures: str) -> DataFrame:
    """One row per node: its key, its parent's key, ``words_above`` its last turn and the SQL ``measures``."""
    words = ", ".join(f"max(words_before + words_{i}) AS above_{i}" for i in range(WIDTH))
    groups = rows.sparkSession.sql(
        f"""SELECT row, before_a, before_b, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level,
                   min(conv_id) AS conv_id, max(length) AS longest, {words}{"".join(f", {m}" for m in measures)}
            FROM {{rows}} GROUP BY row, before_a, before_b, ROLLUP ({", ".join(TURNS)})""",
        rows=rows,
    )
    level = F.col("level")

    def key(last: Column) -> list[Column]:
        return [
            _xor([F.col(f"before_{x}"), *[F.when(last > i, _turn_hash(i, x)).otherwise(F.lit(0)) for i in range(WIDTH)]])
            for x in "ab"
        ]

    last_turn = F.get(F.array(*TURNS), level - 1)
    above = F.coalesce(F.get(F.array(*[f"above_{i}" for i in range(WIDTH)]), level - 1), F.lit(0))
    depth = F.col("row") * WIDTH + level
    named = groups.filter(last_turn.isNotNull() | (depth == 0)).select(
        *[c.alias(name) for c, name in zip([depth, *key(level)], NODE)],
        *[c.alias(name) for c, name in zip([depth - 1, *key(level - 1)], PARENT)],
        "conv_id",
        above.alias("words_above"),
        (F.col("longest") == depth).alias("childless"),
        *[m.split(" AS ")[1] for m in measures],
    )
    return named


def _end_hashes(rows: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node where conversations end: the hash of their ids, ascending and comma-joined.

    Ids are joined in spans first; the hash then takes in one span after another.
    """
    last = rows.filter(F.col("length") <= (F.col("row") + 1) * WIDTH)
    key = [_xor([F.col(f"before_{x}"), *[_turn_hash(i, x) for i in range(WIDTH)]]) for x in "ab"]
    ends = last.select(F.col("length").alias(NODE[0]), *[c.alias(n) for c, n in zip(key, NODE[1:])], "conv_id")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    spans = ends.groupBy(*NODE, F.floor(F.col("conv_id") / SPAN).alias("span")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*[batch.column(c).to_pylist() for c in [*NODE, "ids"]]):
                if at == node:
                    total.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, total.hexdigest()))
                    node, total = at, hashlib.sha256(ids.encode())
            yield table(done)
        if node:
            yield table([(*node, total.hexdigest())])

    def table(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        columns = list(zip(*done)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*NODE, "ends_sha256"])

    ordered = spans.repartition(*NODE).sortWithinPartitions(*NODE, "span").select(*NODE, "ids")
    return ordered.mapInArrow(digest, "depth long, node_a long, node_b long, ends_sha256 string")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` holds ``conv_id, position, turn_id, words`` and ``length``, the
    conversation's number of turns; a conversation without turns has one row
    with a null ``turn_id``.  A node is named by its smallest member ``conv_id``
    and its ``depth``.  ``n_leaves`` counts the childless nodes of its subtree,
    itself included.  ``saved_tokens`` are the words of the subtree's turns that
    members need not compute again once one of them has.
    ``ends_sha256`` identifies the conversations that end at the node.
    """
    rows = stored(_rows_of_turns(turns), "turn-rows")
    chains = _nodes(rows).groupBy("conv_id").agg(
        F.min("words_above").alias("shared"), F.max(F.col("childless").cast("long")).alias("leaf")
    )
    members = rows.groupBy("conv_id").agg(F.sum(f"words_{WIDTH}").alias("words"), F.count(F.lit(1)).alias("n_rows"))
    members = members.join(chains, "conv_id", "left").select(
        "conv_id", "n_rows", F.coalesce("shared", "words").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    measured = join_by_key(rows, stored(members, "members"), ["conv_id"], "n_rows")
    nodes = stored(
        _nodes(
            measured,
            "count(*) AS n_convs",
            "sum(leaf) AS n_leaves",
            "sum(shared) AS shared",
            "min_by(shared, conv_id) AS first_shared",
        ),
        "nodes",
    )
    saved = F.col("shared") - F.col("first_shared") - (F.col("n_convs") - 1) * F.col("words_above")
    children = nodes.filter("depth > 0").groupBy(*PARENT).agg(F.count(F.lit(1)).alias("n_children"))
    known = nodes.join(children.toDF(*NODE, "n_children"), NODE, "left").join(_end_hashes(rows), NODE, "left")
    known = known.select(
        *NODE,
        *PARENT,
        "conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    known = stored(known, "nodes")
    parents = known.filter("n_children > 0").select(
        *[F.col(a).alias(b) for a, b in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n")
    )
    below = join_by_key(known.filter("depth > 0"), parents, PARENT, "n")
    root = known.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below.unionByName(root, allowMissingColumns=True).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )


def with_shared_openings(turns: DataFrame, group: int = 20, longest: int = 4) -> DataFrame:
    """Conversations rebuilt so that groups of them share openings, ready for :func:`prefix_tree`.

    Conversation c starts with the first h turns of the first conversation of its
    ``group`` ids, where h is below ``longest`` and follows from a hash of c; then
    come its own turns after the first h.
    """
    turns = stored(turns, "turns")
    convs = turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).select(
        "conv_id",
        "n",
        (F.crc32(F.col("conv_id").cast("string").cast("binary")) % longest).alias("h"),
        (F.col("conv_id") - F.col("conv_id") % group).alias("opener"),
    )
    openers = convs.select(F.col("conv_id").alias("opener"), F.col("n").alias("available"))
    borrowed = F.least("h", F.coalesce("available", F.lit(0)))
    convs = convs.join(openers, "opener", "left").withColumn("borrowed", borrowed)
    convs = convs.withColumn("length", F.col("borrowed") + F.greatest(F.col("n") - F.col("h"), F.lit(0)))
    convs = stored(convs, "conversations")

    columns = ["conv_id", "position", "turn_id", "words", "length"]
    first = turns.filter(F.col("position") < longest - 1).withColumnRenamed("conv_id", "opener")
    opening = first.join(convs, "opener").filter("position < h").select(*columns)
    own = join_by_key(turns, convs, ["conv_id"], "n").filter("position >= h")
    own = own.withColumn("position", F.col("position") - F.col("h") + F.col("borrowed")).select(*columns)
    nothing = convs.filter("length = 0").selectExpr("conv_id", "0L", "CAST(NULL AS LONG)", "0L", "length")
    return opening.union(own).union(nothing)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of shared beginnings of all conversations, rebuilt to share openings."""
    return prefix_tree(with_shared_openings(numbered_turns(read_table(spark, data_dir, "conversations"))))


ship_by_value(__name__)
