"""Vector search, whitening and the prefix tree against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from macropanel.llm import prefix_tree, vector_search, whitening
from macropanel.llm.hot_keys import join_by_key

VECTORS = "vec_id long, embedding array<double>, x string, query string"


def clustered(n: int, size: int = 5) -> list[tuple]:
    """Vectors in a few clusters, the first third of them equal, followed by unusable ones."""
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(n, size)) * 0.1 + draw.normal(size=(7, size))[np.arange(n) % 7]
    rows[: n // 3] = rows[0]
    odd = [None, [], [None] * size, [float("nan")] * size, [1.0] * (size - 1) + [float("inf")], [1.0], [1e300] * size]
    return [(k, x, "a", "b") for k, x in enumerate([*rows.tolist(), *odd])]


def usable(rows: list[tuple], factor: int) -> tuple[np.ndarray, np.ndarray]:
    kept = rows[:-7]
    return np.array([r[0] for r in kept]), np.floor(factor * np.array([r[1] for r in kept])).astype(np.int64)


@pytest.mark.parametrize("block", [16_384, 10])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    rows = clustered(900)
    table = spark.createDataFrame(rows, VECTORS)
    got = vector_search.nearest_vectors(table, table.filter("vec_id % 30 = 0"), 4).collect()
    ids, x = usable(rows, vector_search.SCALE)
    expected = []
    for i in range(0, len(ids), 30):
        scores = x @ x[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:4]
        expected += [(ids[i], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected


def test_tree_skips_far_balls():
    near, far = np.full((2000, 3), 100.0), np.full((2000, 3), -100.0)
    near += np.arange(2000)[:, None] % 5
    best = vector_search.BestScores(np.array([-1]), np.array([[1.0, 1.0, 1.0]]), np.array([vector_search.NO_SCORE]), 3)
    seen = []
    offer = best.offer
    best.offer = lambda rows, scores, ids: (seen.append(len(ids)), offer(rows, scores, ids))
    vector_search.BallTree(np.arange(4000), np.concatenate([near, far]), leaf_rows=100).search(best)
    assert best.scores.tolist() == [[312, 312, 312]] and best.ids.tolist() == [[4, 9, 14]] and sum(seen) <= 2100


def test_search_with_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0], "", ""), (2, [0.5, 0.5], "", ""), (None, [9.0, 9.0], "", "")], VECTORS)
    assert [tuple(r) for r in vector_search.nearest_vectors(two, two.filter("vec_id = 1")).collect()] == [(1, 1, 2, 512 * 1024)]
    none = two.filter("vec_id = 0")
    assert vector_search.nearest_vectors(none, none).count() == vector_search.nearest_vectors(two, none).count() == 0


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_numpy(spark, weigh_copies):
    rows = clustered(300)
    got = whitening.whiten_vectors(spark.createDataFrame(rows, VECTORS), 3, weigh_copies).collect()
    ids, x = usable(rows, whitening.SCALE)
    x = x + whitening.OFFSET
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = ((x - total / n) @ directions / np.sqrt(variances))[:, ::-1][:, :3]
    assert len(got) == 3 * len(ids)
    table = {(r.vec_id, r.component): r for r in got}
    whitened = np.array([[table[k, c].whitened for c in (1, 2, 3)] for k in ids])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-6)
    assert all(table[k, 1].deviation == d for k, d in zip(ids, ((n * x - total) ** 2).sum(axis=1)))
    assert got[0].n == n and got[0].identity_error < 1e-9
    assert table[0, 1].explained == pytest.approx(variances[-1] / variances.sum())


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (1, [1.0, 2.0], "", ""), (None, [1.0, 2.0], "", "")], VECTORS)
    got = whitening.whiten_vectors(same).collect()
    assert len(got) == 6 and all(r.whitened is None and r.deviation == 0 and r.n == 1 for r in got)
    assert whitening.whiten_vectors(same.filter("vec_id = 0")).count() == 0


def test_hot_keys_join_like_others(spark):
    rows = spark.range(5000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS k")
    side = rows.groupBy("k").count().selectExpr("k", "count AS n", "k * 2 AS twice")
    joined = join_by_key(rows, side, ["k"], "n")
    assert joined.count() == 5000 and joined.filter("twice != k * 2").count() == 0


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes by definition: every beginning with the conversations that have it."""
    members, children = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"\S+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        first = min(members[node]), len(node), parent, len(members[node]), len(children[node])
        rows.append((*first, leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Invented chats: short and long ones, copies, common openings, nulls as empty texts."""
    draw = np.random.default_rng(2)
    chats = {c: [("user", f"say {x}" * (x + 1)) for x in draw.integers(0, 3, draw.integers(1, 12))] for c in range(150)}
    chats |= {c: [("user", "hello there"), ("", "")] for c in range(200, 300)}
    return chats | {c: [("user", f"part {k}") for k in range(40 + c % 2)] for c in (500, 501, 502)}


def conversation_table(spark, chats):
    rows = [(c, k or None, r or None, x or None, "extra") for c, turns in chats.items() for k, (r, x) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")


@pytest.mark.parametrize("span", [4_096, 3])
def test_prefix_tree_equals_definition(spark, monkeypatch, span):
    monkeypatch.setattr(prefix_tree, "SPAN", span)
    chats = made_up_conversations()
    turns = prefix_tree.numbered_turns(conversation_table(spark, chats))
    lengths = turns.groupBy("conv_id").count().withColumnRenamed("count", "length")
    got = prefix_tree.prefix_tree(turns.join(lengths, "conv_id")).collect()
    assert sorted(map(tuple, got)) == tree_of(chats)


def test_openings_are_shared(spark):
    chats = {20: [("user", "a")], 21: [("user", "b"), ("user", "c")], 25: [("user", "d")], 47: [("user", "e")]}
    got = prefix_tree.with_shared_openings(prefix_tree.numbered_turns(conversation_table(spark, chats))).collect()
    places = {c: sorted(r.position for r in got if r.conv_id == c and r.turn_id is not None) for c in chats}
    lengths = {r.conv_id: r.length for r in got}
    for c, turns in chats.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt = chats.get(c - c % 20, [])[:h] + turns[h:]
        assert places[c] == list(range(len(rebuilt))) and lengths[c] == len(rebuilt)


def test_prefix_tree_of_nothing(spark):
    empty = conversation_table(spark, {1: [("user", "a")]}).filter("conv_id = 0")
    assert prefix_tree.prefix_tree(prefix_tree.with_shared_openings(prefix_tree.numbered_turns(empty))).count() == 0
