"""Each stage of the corpus pipeline on rows made up for these tests, and near-duplicates by brute force."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from macropanel.llm import near_duplicates, pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, row string, copies string"


def made_up_texts(n: int) -> list[str]:
    """Groups of near copies, some just above the similarity and some just under it."""
    draw = random.Random(4)
    texts = []
    for group in range(n // 20):
        base = [f"g{group}w{draw.randrange(10**6)}" for _ in range(120)]
        for _ in range(20):
            words = list(base)
            for _ in range(draw.randrange(5)):
                words[draw.randrange(120)] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(words[: draw.choice([120, 120, 110])]))
    return texts


def classes_of(texts: list[str]) -> list[int]:
    """Smallest index linked to each text by similarities of 0.8 or more, over all pairs."""
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    first = list(range(len(texts)))

    def top(i: int) -> int:
        while first[i] != i:
            i = first[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                low, high = sorted((top(i), top(j)))
                first[high] = low
    return [top(i) for i in range(len(texts))]


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up_texts(300)
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in got.collect()} == dict(enumerate(classes_of(texts)))


def test_pairs_of_different_classes_lose_no_link(spark):
    texts = made_up_texts(200)
    rows = near_duplicates.sketch_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    every = rows.selectExpr("text_key", "text_key AS component").distinct()
    pairs = near_duplicates.verified(near_duplicates.pairs_between_classes(every, rows), rows).collect()
    key = {r.doc_id: r.text_key for r in rows.collect()}
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    linked = {
        frozenset((key[i], key[j]))
        for i in range(len(texts))
        for j in range(i)
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and key[i] != key[j]
    }
    assert {frozenset(p) for p in pairs} == linked


def test_time_of_a_word_grows_with_its_length():
    plain = [("▁", -5.0, True), ("a", -3.0, True), ("ab", -4.0, True), ("b", -3.0, True), *[(f"<0x{b:02X}>", 0.0, False) for b in range(256)]]
    ids = pieces.PieceTransducer(plain, merges=False).encode("é" + "ab" * 200_000).tolist()
    assert len(ids) == 200_003 and ids[-1] == 2


@pytest.fixture
def landed(spark, tmp_path):
    plain = "The committee met on {} and agreed that the plan for area {} should go ahead next year without changes."
    rows = [(k, plain.format(f"day{k} of month{k * 7}", f"zone{k * 13}") * 1 + f" Item{k} item{k + 1} follows.", "en") for k in range(40)]
    rows += [(100, rows[0][1], "en"), (101, None, None), (102, "", "de"), (None, rows[1][1], "en"), (103, "too short", "fr")]
    docs = spark.createDataFrame([(*r, "s", "kept", "kept", "kept") for r in rows], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, k % 2, 0) for k in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_one_by_one(spark, landed):
    docs = spark.read.parquet(f"{landed}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    judged = stages["quality rules"](spark, docs, landed)
    assert judged.columns == docs.columns
    assert {r.doc_id for r in judged.collect()} == {*range(40), 100, None}

    ranked = stages["quality ranking"](spark, docs, landed)
    assert ranked.columns == docs.columns and 0 < ranked.count() <= docs.count()

    single = stages["near-duplicates"](spark, docs, landed)
    assert single.columns == docs.columns
    assert sorted(r.doc_id for r in single.collect()) == [*range(40), 101, 103]

    mixed = stages["language mix"](spark, docs, landed)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in docs.collect()}

    encoded = stages["token ids"](spark, docs, landed)
    assert encoded.columns == [*docs.columns, "token_ids", "n_tokens_2", "restored"]
    assert all(r.restored and r.n_tokens == "kept" and len(r.token_ids) == r.n_tokens_2 for r in encoded.collect())


def test_whole_run_and_empty_documents(spark, landed, tmp_path_factory):
    assert corpus_pipeline.run(spark, landed).count() > 0
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{landed}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
