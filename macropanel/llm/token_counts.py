"""Token counts of whole documents without building their token ids.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each on
its own, so a text's length in tokens is the sum over its distinct pre-tokens
of frequency times piece count.  The piece count depends on the pre-token
alone: each task counts it once per distinct pre-token it meets and joins
that dictionary to the documents' frequencies, so no text or count has to be
shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from macropanel.executor_code import ship_by_value
from macropanel.llm.frames import documents, text_of
from macropanel.llm.words import slices

# The split pattern of byte-level BPE vocabularies of 50,257 entries.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Up to here all Unicode versions agree on letters, digits and spaces; texts
# with later characters are split by the tokenizer's own tables.
SETTLED = "[^\x00-ԯ]"
# A task forgets its counts beyond so many pre-tokens and counts them anew.
REMEMBERED = 500_000


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE tokenizer in JSON, read on the
    driver.  No begin or end tokens are added; strings of special tokens
    inside a text count as one token each, as the tokenizer treats them.
    ``over_limit`` is true above ``limit`` tokens.  A null or empty text has
    no tokens; repeated rows and null ids are counted row by row.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; threads of the tokenizer would each keep memory of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = PieceCounter(definition)
        for batch in slices(batches):
            totals = counter.totals(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select("doc_id", text_of().alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


class PieceCounter:
    """Counts of pieces by pre-token, kept while a task runs."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.pattern, self.unsettled = regex.compile(PRE_TOKEN), re.compile(SETTLED)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        self.pieces: dict[str, int] = {}

    def pre_tokens(self, text: str) -> list[str]:
        if self.unsettled.search(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.pattern.findall(text)

    def totals(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        frequencies, specials = [], []
        for text in texts:
            parts = self.special.split(text)
            specials.append(len(parts) - 1)
            frequencies.append(Counter(self.pre_tokens(parts[0]) if len(parts) == 1 else [p for part in parts for p in self.pre_tokens(part)]))
        if len(self.pieces) > REMEMBERED:
            self.pieces = {}
        new = list({p for f in frequencies for p in f if p not in self.pieces})
        for first in range(0, len(new), 10_000):
            some = new[first : first + 10_000]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.pieces.update(zip(some, map(len, encoded)))
        pieces = self.pieces
        return [n + sum(k * pieces[p] for p, k in f.items()) for f, n in zip(frequencies, specials)]


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 50,257-entry byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))


ship_by_value(__name__)
