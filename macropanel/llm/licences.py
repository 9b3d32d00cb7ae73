"""Finding licence notices in documents with an index of rare words.

Each known notice is looked up by the words of its key phrases that are rarest
in the corpus.  A notice cannot stand in a text without them, whatever else
the text holds.  Each place of such a word says where the notice would begin;
places on which all its rare words agree, give or take a few words, are
accepted when the key phrases stand there too.  Words that only mark a line as
a comment do not interrupt a phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.executor_code import ship_by_value
from macropanel.llm.frames import documents, text_of
from macropanel.llm.words import ALPHANUMERIC, find_words, slices, text_bytes

# Short phrases that name a licence wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Known notices: label, wording, and the key phrases that must stand in it.
NOTICES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    (
        "gpl-2.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
        ("gnu general public license", "either version 2 of the license"),
    ),
    (
        "gpl-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
        ("gnu general public license", "either version 3 of the license"),
    ),
    (
        "gpl-2.0-only",
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
        ("gnu general public license version 2 as published by",),
    ),
    ("gpl-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", ("gnu general public license version 2 june 1991",)),
    ("gpl-2.0-only", "SPDX-License-Identifier: GPL-2.0-only", ("spdx license identifier gpl 2 0 only",)),
    ("gpl-2.0-or-later", "SPDX-License-Identifier: GPL-2.0-or-later", ("spdx license identifier gpl 2 0 or later",)),
    ("gpl-3.0-or-later", "SPDX-License-Identifier: GPL-3.0-or-later", ("spdx license identifier gpl 3 0 or later",)),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0", ("spdx license identifier apache 2 0",)),
    ("mit", "SPDX-License-Identifier: MIT", ("spdx license identifier mit",)),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", ("gnu lesser general public license",)),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation", ("gnu affero general public license",)),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    ("mit", "Released under the MIT License", ("mit license",)),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        ("permission is hereby granted free of charge", "any person obtaining a copy"),
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms", "with or without modification"),
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("permission to use copy modify", "with or without fee is hereby granted"),
    ),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2 0",)),
    ("mpl-2.0", "Mozilla Public License Version 2.0", ("mozilla public license version 2 0",)),
    (
        "bsd-3-clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
        ("neither the name of", "contributors may be used to endorse or promote products"),
    ),
    (
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",
        ("provided as is without any express or implied warranty", "in no event will the authors be held liable"),
    ),
    ("bsl-1.0", "Boost Software License - Version 1.0", ("boost software license version 1 0",)),
    ("epl-2.0", "Eclipse Public License - v 2.0", ("eclipse public license v 2 0",)),
    ("cc0-1.0", "CC0 1.0 Universal", ("cc0 1 0 universal",)),
    ("cc-by-4.0", "Creative Commons Attribution 4.0 International", ("creative commons attribution 4 0 international",)),
    ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0 International", ("creative commons attribution sharealike 4 0 international",)),
    ("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0 International", ("creative commons attribution noncommercial 4 0 international",)),
    ("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    ("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    ("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0", ("cc by nd 4 0",)),
)

# A notice is looked up by so many of its rarest words.
RARE_WORDS = 3
# Words by which the parts of a notice may stand nearer or farther than in its known wording.
SLACK = 8


def _words(text: str) -> list[str]:
    return re.findall("[0-9a-z]+", text.lower())


def _hashes(text: str) -> np.ndarray:
    return find_words(pa.array([text]), ALPHANUMERIC)[1]


def _standing(words: np.ndarray, starts: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Those of ``starts`` at which ``phrase`` stands word by word."""
    starts = starts[(starts >= 0) & (starts + len(phrase) <= len(words))]
    for k, word in enumerate(phrase):
        starts = starts[words[starts + k] == word]
    return starts


def _agreeing(starts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Those of ``starts`` with one of the sorted ``others`` within ``SLACK`` words."""
    return starts[np.searchsorted(others, starts - SLACK) < np.searchsorted(others, starts + SLACK, "right")]


class NoticeIndex:
    """Key phrases of all notices, and the rare words by which each is looked up."""

    def __init__(self, notices=NOTICES, frequencies: dict[int, int] | None = None):
        self.notices = notices
        vocabulary = np.unique(np.concatenate([_hashes(text) for _, text, _ in notices]))
        self.vocabulary = vocabulary
        n_texts = [(frequencies or {}).get(h, 0) for h in vocabulary.astype(np.int64).tolist()]
        self.length = [len(_hashes(text)) for _, text, _ in notices]
        # Each notice's key phrases with their place in it.
        self.keys = []
        for _, text, keys in notices:
            words = _words(text)
            spans = []
            for key in map(_words, keys):
                place = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
                spans.append((place, _hashes(" ".join(key))))
            self.keys.append(spans)
        # For the rarest word of each notice, the notice with the places of all its rare words.
        self.lookup: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
        for n, spans in enumerate(self.keys):
            places = {word: at + k for at, key in spans for k, word in enumerate(np.searchsorted(vocabulary, key).tolist())}
            # A word that a phrase repeats does not tell where the notice begins.
            once = [w for w in places if sum((key == vocabulary[w]).sum() for _, key in spans) == 1]
            rare = sorted(once, key=lambda w: n_texts[w])[:RARE_WORDS]
            self.lookup.setdefault(rare[0], []).append((n, [(word, places[word]) for word in rare]))

    def members(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of licence words among ``hashes``, and which words they are."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        found = np.flatnonzero(self.vocabulary[at] == hashes)
        return found, at[found]

    def find(self, words: np.ndarray, places: np.ndarray, known: np.ndarray) -> tuple[set[str], float]:
        """Labels of the notices in one text, and the best share of a notice found.

        ``places`` and ``known`` are the text's licence words.  The wording
        around the key phrases may differ; only they have to match fully.
        """
        labels, best = set(), 0.0
        for word in set(known.tolist()) & self.lookup.keys():
            for notice, rare in self.lookup[word]:
                starts = places[known == word] - rare[0][1]
                for other, place in rare[1:]:
                    starts = _agreeing(starts, places[known == other] - place)
                for at, key in self.keys[notice] if len(starts) else ():
                    starts = _agreeing(starts, _standing(words, places[self.vocabulary[known] == key[0]], key) - at)
                if len(starts):
                    labels.add(self.notices[notice][0])
                    length = self.length[notice]
                    inside = np.searchsorted(places, starts + length) - np.searchsorted(places, starts)
                    best = max(best, int(inside.max()) / length)
        return labels, best


def word_frequencies(rows: DataFrame, index: NoticeIndex) -> dict[int, int]:
    """In how many texts each licence word occurs, over the whole corpus.

    The result has one entry per word of the notices, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.vocabulary), np.int64)
        for batch in slices(batches):
            bounds, hashes, _, _ = find_words(batch.column("text"), ALPHANUMERIC)
            places, known = index.members(hashes)
            row = np.searchsorted(bounds, places, "right")
            pairs = np.unique(row * len(total) + known)
            total += np.bincount(pairs % len(total), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(index.vocabulary.astype(np.int64)), pa.array(total)], ["word", "n"])

    counts = rows.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counts.collect()}


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every whole text, one row per row of ``docs``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    places of ``PHRASES``; ``labels`` adds the notices found; ``score`` is 1
    for a phrase, else the share of the best notice that stands in the text.
    Words are ASCII letters and digits and all characters beyond ASCII, in
    lower case.  Null and empty texts have no words and no labels.
    """
    rows = docs.select("doc_id", text_of().alias("text"))
    index = NoticeIndex(frequencies=word_frequencies(rows, NoticeIndex()))
    phrases = [(label, _hashes(phrase)) for phrase, label in PHRASES.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bounds, hashes, begins, _ = find_words(batch.column("text"), ALPHANUMERIC)
            all_places, all_known = index.members(hashes)
            cuts = np.searchsorted(all_places, bounds)
            # Words that begin a line and belong to no notice, as comment marks do.
            line = np.searchsorted(np.flatnonzero(text_bytes(batch.column("text"))[1] == ord("\n")), begins)
            marks = np.append(True, line[1:] != line[:-1])[: len(line)]
            marks[all_places] = False
            out = []
            for row in range(batch.num_rows):
                words = hashes[bounds[row] : bounds[row + 1]]
                places = all_places[cuts[row] : cuts[row + 1]] - bounds[row]
                known = all_known[cuts[row] : cuts[row + 1]]
                starts: list[int] = []
                base = set()
                for label, phrase in phrases:
                    first = _standing(words, places, phrase)
                    starts += first.tolist()
                    base |= {label} if len(first) else set()
                labels, share = set(), 0.0
                if len(places):
                    mark = marks[bounds[row] : bounds[row + 1]]
                    labels, share = index.find(words[~mark], places - np.cumsum(mark)[places], known)
                out.append(
                    (
                        len(words),
                        len(starts),
                        min(starts, default=None),
                        max(starts, default=None),
                        ",".join(sorted(base)),
                        ",".join(sorted(base | labels)),
                        1.0 if base else share,
                    )
                )
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), (pa.int64(),) * 4 + (pa.string(),) * 2 + (pa.float64(),))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *RESULT])

    kinds = ("long",) * 4 + ("string",) * 2 + ("double",)
    key = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {key}, " + ", ".join(f"{c} {k}" for c, k in zip(RESULT, kinds)))


RESULT = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans all documents for licence phrases and notices."""
    return scan_licences(documents(spark, data_dir))


ship_by_value(__name__)
