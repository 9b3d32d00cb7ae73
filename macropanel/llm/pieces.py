"""SentencePiece encoding and decoding as shortest paths in a weighted transducer.

The transducer reads normalised text and writes pieces.  Its arcs are the
vocabulary's pieces, and a byte arc for each character outside the
vocabulary.  A text is encoded by composing the transducer with it, which
gives a lattice, and taking the path of least weight in the tropical semiring
(weights add along a path, the smallest total wins).

In a unigram model an arc weighs its piece's negative log-probability.  In a
BPE model the merge rules decide, and they are a matter of neighbours: a
sequence of pieces is the tokenizer's own exactly when no merge crosses the
border of any two neighbours encoded by themselves.  So a step from one piece
to the next weighs nothing where that holds and infinitely much elsewhere,
which leaves a single path.

Composition follows one state per border between characters: the longest end
of the text read so far that begins a piece.  It fixes all arcs that end at the
border, so no piece is looked up twice in different words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from macropanel.executor_code import ship_by_value
from macropanel.llm.frames import documents, text_of
from macropanel.llm.words import slices

SPACE = "▁"
INFINITE = float("inf")
# A task forgets encoded words beyond so many and encodes them anew.
REMEMBERED = 300_000


class State(dict):
    """State of the transducer after a text; maps each next character to the state after it.

    ``arcs`` has length, id and known steps of every piece that ends here, the
    longest first.  States are made when a text first reaches them.
    """

    def __init__(self, text: str, transducer: PieceTransducer):
        self.text, self.transducer = text, transducer
        ends = [text[k:] for k in range(len(text)) if text[k:] in transducer.arcs]
        ids = [transducer.arcs[piece] for piece in ends]
        self.arcs = [(len(piece), n, transducer.steps[n]) for piece, n in zip(ends, ids)]

    def __missing__(self, character: str) -> State:
        text, states = self.text + character, self.transducer.states
        while text not in states:
            text = text[1:]
        if states[text] is None:
            states[text] = State(text, self.transducer)
        self[character] = states[text]
        return states[text]


class PieceTransducer:
    """Normaliser, pieces and byte fallback of one vocabulary."""

    def __init__(self, pieces: list[tuple[str, float, bool]], merges: bool):
        """``pieces`` in id order: text, score, and whether the piece writes text; ``merges`` for BPE."""
        self.arcs = {piece: n for n, (piece, _, plain) in enumerate(pieces) if plain}
        self.bytes = {int(p[3:5], 16): n for n, (p, _, plain) in enumerate(pieces) if not plain and p.startswith("<0x")}
        self.scores = [score for _, score, _ in pieces]
        self.merges = merges
        self.ranks = {piece: -self.scores[n] for piece, n in self.arcs.items()}
        # The last entry stands for the begin of a word or a character outside the vocabulary.
        self.texts = [piece for piece, _, _ in pieces] + [""]
        self.lengths = [len(piece) for piece, _, _ in pieces] + [1]
        # A state for the empty text and every begin of a piece.
        self.states: dict[str, State | None] = {piece[:k]: None for piece in ["", *self.arcs] for k in range(len(piece) + 1)}
        self.begin = self.states[""] = State("", self)
        # For each piece the weights of its steps, by the piece before it.
        self.steps: list[dict[int, float]] = [{} for _ in pieces]
        self.output = [piece.encode() if plain else b"" for piece, _, plain in pieces]
        for byte, n in self.bytes.items():
            self.output[n] = bytes([byte])
        if any(c not in self.arcs for piece in self.arcs for c in piece):
            raise ValueError("a piece has a character that is no piece itself")
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.arcs):
            raise ValueError("a piece spans two words")
        # No piece crosses from one match to the next, so each is encoded alone.
        self.word = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if "\n" not in self.arcs else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.known: dict[str, bytes] = {}

    def step(self, left: int, right: int) -> float:
        """Weight of piece ``right`` after ``left``: infinite if a merge would cross their border."""
        a, b = self.texts[left], self.texts[right]
        return 0.0 if self._merged(a + b) == ([a, b] if a else [b]) else INFINITE

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text after all merges, the best-scored and leftmost first."""
        parts = list(text)
        ranks = [self.ranks.get(a + b, INFINITE) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < INFINITE:
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.ranks.get(parts[i - 1] + parts[i], INFINITE)
            if i < len(ranks):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], INFINITE)
        return parts

    def _by_merges(self, word: str) -> list[int]:
        """Last piece of the best path to each border, where merges decide.

        A weight of 0 cannot be beaten, so it ends the search for a border.
        """
        state, start = self.begin, len(self.texts) - 1
        last = [start]
        for character in word:
            state = state[character]
            for length, piece, after in state.arcs:
                left = last[-length]
                weight = after.get(left)
                if weight is None:
                    weight = after[left] = self.step(left, piece)
                if not weight:
                    last.append(piece)
                    break
            else:  # a character outside the vocabulary
                last.append(start)
        return last

    def _by_scores(self, word: str) -> list[int]:
        """Last piece of the best path to each border, where scores add up."""
        state, start = self.begin, len(self.texts) - 1
        weights, last = [0.0], [start]
        for character in word:
            state = state[character]
            # A character outside the vocabulary weighs nothing.
            found, piece = INFINITE if state.arcs else weights[-1], start
            for length, n, _ in state.arcs:
                weight = weights[-length] - self.scores[n]
                if weight < found:
                    found, piece = weight, n
            weights.append(found)
            last.append(piece)
        return last

    def shortest_path(self, word: str) -> list[int]:
        """Ids of the least-weight path through the lattice of ``word``.

        Visits the borders between characters from left to right and finds for
        each the best last piece, then follows these back from the end.
        """
        last = self._by_merges(word) if self.merges else self._by_scores(word)
        ids: list[int] = []
        end = len(word)
        while end:
            piece = last[end]
            if piece < len(self.scores):
                ids.append(piece)
            else:
                ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
            end -= self.lengths[piece]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, without begin or end tokens; none for an empty text."""
        words = self.word.findall(SPACE + text.replace(" ", SPACE)) if text else []
        if len(self.known) > REMEMBERED:
            self.known = {}
        for word in set(words).difference(self.known):
            self.known[word] = array("i", self.shortest_path(word)).tobytes()
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of ids.  A literal ``▁`` comes back as a blank."""
        text = b"".join(map(self.output.__getitem__, ids)).decode(errors="replace").replace(SPACE, " ")
        return text[1:]


def read_model(path: str) -> list[tuple[str, float, bool]]:
    """Pieces of a SentencePiece model; fails for one whose normaliser rewrites characters."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    probe = " Ａ  ﬁ é "
    normaliser = sentencepiece.SentencePieceNormalizer(model_file=path)
    if normaliser.normalize(probe).replace(SPACE, " ").lstrip() != probe.lstrip():
        raise ValueError("only models that keep all characters are supported")
    n = range(model.get_piece_size())
    plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in n]
    return [(model.id_to_piece(i), model.get_score(i), plain[i]) for i in n]


def encode_texts(docs: DataFrame, model_file: str, keep: list[str], merges: bool = True) -> DataFrame:
    """``keep`` with ``token_ids``, ``n_tokens`` and ``restored`` for every row of ``docs``.

    ``restored`` tells whether decoding the ids gives the text back.  It is
    false only for texts that contain ``▁`` themselves.  A null or empty text
    has no ids and is restored as empty.  ``merges`` is true for BPE models
    and false for unigram models.
    """
    pieces = read_model(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer(pieces, merges)
        for batch in slices(batches, "_text"):
            texts = batch.column("_text").to_pylist()
            ids = [transducer.encode(text) for text in texts]
            sizes = np.array([len(x) for x in ids])
            restored = [transducer.decode(x.tolist()) == text for x, text in zip(ids, texts)]
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), lists, pa.array(sizes), pa.array(restored)],
                [*keep, "token_ids", "n_tokens", "restored"],
            )

    schema = T.StructType([docs.schema[c] for c in keep]).add("token_ids", T.ArrayType(T.IntegerType())).add("n_tokens", "long").add("restored", "boolean")
    return docs.select(*keep, text_of().alias("_text")).mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of all documents under the 32,000-piece vocabulary with byte fallback."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(documents(spark, data_dir), os.path.join(folder, "piece_bpe_32k.model"), ["doc_id"])


ship_by_value(__name__)
