"""Text operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macropanel.llm import (
    fingerprints,
    licences,
    markov_model,
    mixing,
    near_duplicates,
    pieces,
    quality_ranking,
    quality_rules,
    sharding,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, tokens string, features string, score string"
BASE = " ".join(f"word{k}" for k in range(120))
TEXTS = [
    BASE,
    BASE,
    BASE.replace("word60", "changed"),
    " ".join(f"other{k}" for k in range(120)),
    "a b c d e f a b c d e x\nsame line\nsame line\n \n",
    "Released under the MIT License. " + "é日本🎉 <|endoftext|> it's  \t\n fine",
    "",
    None,
    "one",
    "long " * 30_000,
]
EDITIONS = {"filled": [(k, t, "en", "x", "y", "z") for k, t in enumerate(TEXTS)] + [(3, TEXTS[3], None, None, None, None), (None, "no id", "de", "", "", "")], "empty": []}


@pytest.fixture(params=list(EDITIONS))
def docs(spark, request):
    return spark.createDataFrame(EDITIONS[request.param], SCHEMA)


@pytest.fixture
def filled(spark):
    return spark.createDataFrame(EDITIONS["filled"], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizers(docs):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = docs.collect()
    got = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    expected = [(r.doc_id, len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in rows]
    assert Counter((r.doc_id, r.n_tokens) for r in got) == Counter(expected)


def test_pieces_equal_the_library_and_decode_to_the_text(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    got = pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"), ["text"]).collect()
    assert len(got) == docs.count()
    for r in got:
        assert r.token_ids == model.encode(r.text or "") and r.restored


def test_unigram_weights_pick_the_cheapest_path():
    plain = [("▁", -5.0, True), ("a", -3.0, True), ("b", -3.0, True), ("ab", -4.0, True), ("▁a", -1.0, True)]
    assert pieces.PieceTransducer(plain, merges=False).encode("ab").tolist() == [4, 2]


class CountedArcs(dict):
    """Pieces that count how often a text is looked up among them."""

    looked_up = 0

    def get(self, *key):
        self.looked_up += 1
        return super().get(*key)

    def __getitem__(self, key):
        self.looked_up += 1
        return super().__getitem__(key)


@pytest.mark.parametrize("merges", [True, False])
def test_new_words_of_known_parts_need_no_piece_lookup(merges):
    model_file = tokenizer_file("piece_bpe_32k.model")
    transducer = pieces.PieceTransducer(pieces.read_model(model_file), merges)
    transducer.arcs = CountedArcs(transducer.arcs)
    transducer.encode("xyxyx xxyyx")
    transducer.arcs.looked_up = 0
    ids = transducer.encode("xyxyxyx xyxyxyxyx").tolist()
    assert transducer.arcs.looked_up == 0
    assert not merges or ids == sentencepiece.SentencePieceProcessor(model_file=model_file).encode("xyxyxyx xyxyxyxyx")


def test_shards_are_even_and_computable(docs):
    rows = docs.select("doc_id", "text")
    got, n = sharding.shard_rows(rows, 4).collect(), docs.count()
    assert len(got) == n
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    if n:
        back = docs.sparkSession.createDataFrame([(r.shard, r.slot, r.row_number) for r in got], "s int, p long, n long")
        assert back.filter(sharding.number_at(F.col("s"), F.col("p"), n, 4) != F.col("n")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 7, 97])
def test_permutation_is_one_to_one(spark, n):
    places = spark.range(n).select(sharding.permute(F.col("id"), n, seed=3)).collect()
    assert sorted(r[0] for r in places) == list(range(n))


def test_rule_measures_by_hand(filled):
    row = quality_rules.measure(filled.filter("doc_id = 4"), ["doc_id"]).first()
    assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (16, 28, 1, 10)


def test_rules_keep_all_without_labels(docs):
    labels = docs.sparkSession.createDataFrame([], "doc_id long, good boolean")
    got = quality_rules.judge_documents(docs, labels, []).collect()
    assert len(got) == docs.count() and all(r.kept != r.base_failed for r in got)


def test_binomial_tail(spark):
    args = F.lit(2).cast("long"), F.lit(30).cast("long")
    assert spark.range(1).select(quality_rules.binomial_tail(*args, 0.2)).first()[0] == pytest.approx(0.0441789852)


def test_ranking_prefers_what_the_labels_prefer(spark):
    rows = [(k, f"plain words number {k} and more" if k % 3 else f"### {k} $$$ !!! ||| %%%", k % 3 > 0) for k in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    ranked = quality_ranking.rank_documents(table, table.filter("doc_id < 40").select("doc_id", "good")).collect()
    assert all(r.predicted == (r.doc_id % 3 > 0) for r in ranked)


def test_ranking_of_odd_rows(docs):
    got = quality_ranking.rank_documents(docs, docs.sparkSession.createDataFrame([(0, True)], "doc_id long, good boolean"))
    assert got.filter("score BETWEEN 0 AND 1").count() == docs.count()


def test_near_duplicates(docs):
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    if got:
        classes = {r.doc_id: r.class_id for r in got}
        assert classes == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, None: None}
    assert near_duplicates.drop_near_duplicates(docs).count() == len({r.class_id for r in got})


def test_repeated_passages_do_not_hide_near_duplicates(spark):
    rows = []
    for k in range(80):
        passage, rest = ([f"{kind}{k}x{i}" for i in range(n)] for kind, n in (("again", 40), ("once", 80)))
        # Both texts have the same set of shingles.
        rows += [(2 * k + more, " ".join(passage * (1 + 19 * more) + passage[:4] + rest)) for more in (0, 1)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id // 2 * 2 for r in got)


def test_signatures_estimate_similarity():
    elements = np.arange(1, 301, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    row = np.repeat([0, 1], 200)
    both = near_duplicates.signatures(row, np.concatenate([elements[:200], elements[100:]]), np.ones(400), 2, 3000)
    assert (both[0] == both[1]).mean() == pytest.approx(1 / 3, abs=0.05)


def test_licences(docs):
    got = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    if got:
        assert (got[5].n_base, got[5].first_word, got[5].base_labels, got[5].labels) == (1, 3, "mit", "mit")
        assert got[7].labels == "" and got[7].first_word is None


def test_licence_notice_with_changed_surroundings(spark):
    text = "Here: licensed under THE Apache License, version 2.0! Redistribution and use in source, with or without"
    row = licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "apache,apache-2.0"


def test_notices_in_comments_and_with_other_wording(spark):
    # Made up for this test: notices as they stand in source files, and wordings that only resemble one.
    mit = "Permission is hereby granted, free\nof charge, to any person\nobtaining a copy of this software"
    texts = {
        "rem " + mit.replace("\n", "\nrem "): "mit",
        "under the GNU General Public License version 2 as\n * published by the FSF": "gpl,gpl-2.0-only",
        "Permission is hereby granted, entirely free of charge, to any person obtaining a copy": "",
        "Permission is hereby granted, free of charge, to you and any other person obtaining a copy": "",
        "Permission is hereby granted, free of charge, to you and to any person obtaining a copy": "mit",
        "GNU Lesser General Public License version 3": "lgpl",
        "licensed under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
        "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        f"any person obtaining a copy {BASE} permission is hereby granted free of charge": "",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licences.scan_licences(table).collect()}
    assert got == dict(enumerate(texts.values()))


def test_every_notice_of_a_text_is_found(spark):
    notices = [(label, text) for label, text, _ in licences.NOTICES]
    pairs = [({a, b}, f"{x}. {y}") for a, x in notices for b, y in notices]
    rows = [*pairs, ({label for label, _ in notices}, "\n".join(text for _, text in notices))]
    # Other documents made up for this test make the words of some notices common.
    common = [f"{text} {k}" for k in range(20) for label, text in notices if label in ("apache-2.0", "mit")]
    texts = [text for _, text in rows] + common
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: set(r.labels.split(",")) for r in licences.scan_licences(table).collect()}
    assert all(labels <= got[k] for k, (labels, _) in enumerate(rows))


def test_next_text_and_containment(docs):
    got = fingerprints.with_next_text(docs).collect()
    assert len(got) == docs.count()
    if got:
        following = {r.doc_id: r.next_text for r in got}
        assert following[5] == TEXTS[4] and following[2] == TEXTS[1] and following[8] == ""


def test_short_texts_are_found_whole_in_longer_ones(spark, tmp_path):
    # Made up for this test: each short text stands in the long one that follows it in descending id.
    parts = [" ".join(f"part{k}word{i}" for i in range(9)) for k in range(40)]
    rows = [x for k, part in enumerate(parts) for x in ((2 * k + 1, part), (2 * k, f"{BASE} {part} {BASE}"))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert all(got[2 * k + 1].near_next == 1 for k in range(40))
    # The edit leaves at least five whole words of the nine, so one shingle or more.
    assert all(got[2 * k + 1].near_edited > 0 for k in range(40))


def test_fingerprints_equal_those_by_hand(spark, tmp_path):
    # Made up for this test: texts around the length of a shingle and of a span of shingles.
    sizes = [0, 1, 23, 24, 25, 60, 4_118, 4_119, 4_120, 4_121, 9_000]
    texts = ["".join(chr(97 + (i * i + i // 7 * k) % 26) for i in range(n)) for k, n in enumerate(sizes)] + [None, "é日本🎉" * 9]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))

    shingles = {}
    for k, text in rows:
        data, n = (text or "").encode(), fingerprints.SHINGLE_BYTES
        shingles[k] = {data[i : i + n] for i in range(max(len(data) - n, 0) + 1)} if data else set()
    table = spark.createDataFrame([(x,) for x in set().union(*shingles.values())], "x binary")
    hashes = {bytes(r.x): r.h for r in table.select("x", F.xxhash64("x").alias("h")).collect()}
    expected = {}
    for k, parts in shingles.items():
        values = {hashes[x] for x in parts}
        expected[k] = {h for h in values if h < fingerprints.KEPT_BELOW} | ({min(values)} if values else set())

    def sketch(fingerprint):
        return {fingerprint[i : i + 16] for i in range(0, len(fingerprint), 16)}

    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    for k, r in got.items():
        own, after, edited = (sketch(x) for x in (r.fingerprint, got[(k - 1) % len(rows)].fingerprint, r.edited_fingerprint))
        assert own == {f"{h % 2**64:016x}" for h in expected[k]}
        for near, other in ((r.near_next, after), (r.near_edited, edited)):
            smaller = min(len(own), len(other))
            assert near == (len(own & other) / smaller if smaller else len(own) == len(other))


def test_language_model_base_score_and_gain(spark):
    rows = [(k, " ".join(["the cat sat", "le chat dort"][k % 2] for _ in range(20)), k >= 40) for k in range(50)]
    rows += [(50, None, True), (51, "", False)]
    got = {r.doc_id: r for r in markov_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    words = Counter(w for k, t, h in rows if not h for w in [*re.findall(r"\S+", t or ""), None])
    total, distinct = sum(words.values()), len(words)
    expected = sum(np.log10((words[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in [*rows[45][1].split(), None])
    assert got[45].base_score == pytest.approx(expected) and got[45].score > got[45].base_score
    assert got[50].n_tokens == 1 and got[50].train_tokens == total


def test_language_model_of_nothing(spark):
    assert markov_model.score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0


def test_mixing_reaches_the_targets(spark):
    words = {"en": "the cat of the house and the dog ", "de": "der Hund und die Katze ", "fr": "le chat et la maison "}
    rows = [(k, words[lang] * 5, lang) for k, lang in enumerate(["en"] * 60 + ["de"] * 20 + ["fr"] * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    targets = {"en": 0.4, "de": 0.3, "fr": 0.3}
    mixed = mixing.mix_domains(table, "lang", targets, ["doc_id", "lang"]).collect()
    total = sum(r.tokens for r in mixed)
    for lang, share in targets.items():
        assert sum(r.rate * r.tokens for r in mixed if r.lang == lang) / total == pytest.approx(share, abs=0.02)


@pytest.mark.parametrize("lowest", [0.0, 1.0])
def test_mixing_reaches_the_target_of_a_scarce_language(spark, lowest):
    words = {"en": "the cat of the house ", "de": "der Hund und die Katze ", "fr": "le chat et la maison ", "es": "el perro que los gatos "}
    langs = ["en"] * 180 + ["de"] * 10 + ["fr"] * 8 + ["es"] * 2
    table = spark.createDataFrame([(k, words[x] * 5, x) for k, x in enumerate(langs)], "doc_id long, text string, lang string")
    mixed = mixing.mix_domains(table, "lang", mixing.LANGUAGE_TARGETS, ["doc_id", "lang"], lowest).collect()
    total = sum(r.rate * r.tokens for r in mixed)
    for lang, share in mixing.LANGUAGE_TARGETS.items():
        assert sum(r.rate * r.tokens for r in mixed if r.lang == lang) / total == pytest.approx(share, abs=0.02)


def test_mixing_of_sources(spark):
    # Made up for this test: sources in one language that differ in their subject; half of them are unlabelled.
    words = {"recipes": "stir flour butter oven bake", "law": "court appeal statute judge claim", "sport": "match goal team coach league"}
    rng = np.random.default_rng(3)
    origin = ["recipes"] * 120 + ["law"] * 50 + ["sport"] * 30
    texts = [" ".join(rng.choice(f"{words[x]} the of and a to".split(), 40)) for x in origin]
    rows = [(k, text, x if k % 2 else None) for k, (x, text) in enumerate(zip(origin, texts))]
    targets = {"recipes": 0.3, "law": 0.3, "sport": 0.4}
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_domains(table, "source", targets, ["doc_id"]).collect()
    assert all(list(targets)[int(np.argmax(r.posterior))] == origin[r.doc_id] for r in mixed)
    total = sum(r.tokens for r in mixed)
    for x, share in targets.items():
        assert sum(r.rate * r.tokens for r in mixed if origin[r.doc_id] == x) / total == pytest.approx(share, abs=0.03)


def test_mixing_of_odd_rows(docs):
    packed = docs.select(F.struct("*").alias("row"), "text", "lang")
    got = mixing.mix_domains(packed, "lang", {"en": 0.5, "de": 0.5}, ["row"], lowest=1.0)
    assert got.filter("copies >= 1").count() == docs.count()


def test_likelihoods_and_expected_counts_equal_a_plain_recursion():
    # Made up for this test: class numbers of short texts and of texts cut into several runs.
    sizes = np.array([1, 5, markov_model.RUN_TOKENS, markov_model.RUN_TOKENS + 1, 3 * markov_model.RUN_TOKENS + 7, 1, 2])
    classes = np.random.default_rng(1).integers(0, markov_model.CLASSES, sizes.sum())
    states = markov_model.States.first(np.full(markov_model.CLASSES, 1 / markov_model.CLASSES))
    n, likelihoods = markov_model.STATES, []
    starts, moves, emissions = np.zeros(n), np.zeros((n, n)), np.zeros((n, markov_model.CLASSES))
    for text in np.split(classes, np.cumsum(sizes)[:-1]):
        before, alphas, total = states.start, [], 0.0
        for word in text:
            alpha = before * states.emit[:, word]
            total += np.log10(alpha.sum())
            alphas.append(alpha / alpha.sum())
            before = alphas[-1] @ states.move
        likelihoods.append(total)
        beta = np.ones(n)
        for t in range(len(text) - 1, -1, -1):
            here = alphas[t] * beta / (alphas[t] @ beta)
            emissions[:, text[t]] += here
            if t:
                both = np.outer(alphas[t - 1], states.emit[:, text[t]] * beta) * states.move
                moves += both / both.sum()
                beta = states.move @ (states.emit[:, text[t]] * beta)
                beta /= beta.sum()
        starts += here
    assert states.likelihoods(classes, sizes) == pytest.approx(np.array(likelihoods))
    expected = np.concatenate([starts, moves.ravel(), emissions.ravel()])
    assert states.expected_counts(classes, sizes) == pytest.approx(expected)


def test_texts_of_common_length_are_trained_in_one_run(monkeypatch):
    # Made up for this test: class numbers of texts with up to 4,000 tokens.
    sizes = np.array([4_000, 30, 1_500, 1])
    classes = np.random.default_rng(2).integers(0, markov_model.CLASSES, sizes.sum())
    states = markov_model.States.first(np.full(markov_model.CLASSES, 1 / markov_model.CLASSES))
    carried, carry = [], markov_model.States.carry
    monkeypatch.setattr(markov_model.States, "carry", lambda *args: carried.append(len(args[3])) or carry(*args))
    whole = states.expected_counts(classes, sizes), states.likelihoods(classes, sizes)
    assert not carried
    monkeypatch.setattr(markov_model, "RUN_TOKENS", 100)
    monkeypatch.setattr(markov_model, "CUT_TOKENS", 100)
    assert states.expected_counts(classes, sizes) == pytest.approx(whole[0])
    assert states.likelihoods(classes, sizes) == pytest.approx(whole[1])
    assert sum(carried) == 2 * (40 + 15)


def test_numbered_texts_stay_small_rows(spark):
    rows = [(k, f"some words and word{k}", k % 5 == 0) for k in range(50)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
    got = markov_model.number_words(table).collect()
    assert sorted((r.doc_id, len(r.tokens), len(r.classes)) for r in got) == [(k, 5, 5) for k in range(50)]
    # The 50 words of one text each, the three common ones and the end.
    assert [len(r.words) for r in got if r.words is not None] == [54]


def test_ranking_learns_from_every_label(spark, monkeypatch):
    learned = []

    def fit(labelled):
        learned.append(labelled.count())
        return [0.0] * quality_ranking.FEATURES, 0.0

    monkeypatch.setattr(quality_ranking, "fit_ranking", fit)
    table = spark.range(150_000).selectExpr("id AS doc_id", "'one text' AS text", "id % 3 = 0 AS good")
    quality_ranking.rank_documents(table, table.select("doc_id", "good"))
    assert learned == [150_000]


def test_numbers_of_labelled_documents_have_no_gaps(spark):
    table = spark.range(9_000).selectExpr("id AS doc_id", "id % 3 = 0 AS good")
    got = quality_ranking.numbered(table).withColumn("hash", F.xxhash64("doc_id")).orderBy("good", "hash").collect()
    assert [r["rank"] for r in got] == [*range(6_000), *range(3_000)]
