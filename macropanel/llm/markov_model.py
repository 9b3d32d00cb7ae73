"""A hidden Markov language model trained and applied over a whole corpus.

Words fall into classes by their last letters.  A latent state emits a class,
and the class emits the word, so only the states' tables have to fit into a
task, while word counts stay distributed.  Baum-Welch trains the states:
tasks sum expected counts over their texts, and Spark adds them up.  The
likelihood of a text follows from the scaled forward recursion over its
classes times the chance of each word in its class; it is exact.

The corpus is kept once as numbered words, one row per text.  Texts form
blocks with a vocabulary each.  Counts of the blocks' words are summed over the
corpus and joined back to the blocks.

Long texts are cut into runs.  How a run carries the states' chances from its
beginning to its end is a small matrix, so all runs of a text are worked on
side by side, and no text needs more memory or time than its share of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.executor_code import ship_by_value
from macropanel.llm.frames import documents, id_remainder, stored, text_of
from macropanel.llm.words import LOWER, find_words, mix, slices, text_bytes

CLASS_BITS = 10
CLASSES = 1 << CLASS_BITS
STATES = 8
# Each round of training reads all training texts.
ROUNDS = 6
SMOOTHING = 0.1
# The token that ends a text is a class of its own.
END = np.uint64((CLASSES - 1) << (64 - CLASS_BITS))
BLOCK_BYTES = 8 << 20
# A text of up to so many tokens is one run, worked on in one go; a longer one is cut into runs of CUT_TOKENS.
RUN_TOKENS = 8_192
CUT_TOKENS = 1_024
CHUNK_TOKENS = 300_000
# Often enough to stay far from the smallest numbers.
SCALE_EVERY = 8


def number_words(docs: DataFrame) -> DataFrame:
    """The corpus as numbers: one row per document, in blocks with a vocabulary each.

    ``tokens`` holds the text's words as positions in the block's vocabulary,
    ``classes`` their classes.  The first row of a block also has the
    vocabulary: ``words``, the distinct words as rising 64-bit keys, the class
    in the first bits and a hash in the others, and ``counts``, how often the
    block's training texts use each.  Two words of a class share a key with a
    chance of one in 2**54.

    Rows are no larger than their texts, since readers and writers of tables
    keep hundreds of rows in memory.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(slices(batches, size=BLOCK_BYTES)):
            column = batch.column("text")
            bounds, hashes, starts, ends = find_words(column)
            _, data = text_bytes(column)
            suffix = np.zeros(len(ends), np.uint64)
            for k in (1, 2, 3):
                letter = np.where(ends - k >= starts, LOWER[data[np.maximum(ends - k, 0)]], 0)
                suffix = suffix << np.uint64(8) | letter.astype(np.uint64)
            group = mix(suffix) % np.uint64(CLASSES - 1)
            keys = group << np.uint64(64 - CLASS_BITS) | hashes >> np.uint64(CLASS_BITS)
            keys = np.insert(keys, bounds[1:], END)
            sizes = np.diff(bounds) + 1
            found = pa.array(keys).dictionary_encode()
            words, place = np.unique(found.dictionary.to_numpy(), return_inverse=True)
            tokens = place[found.indices.to_numpy()]
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False)
            counts = np.bincount(tokens[np.repeat(~held_out, sizes)], minlength=len(words))
            ends_at = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            others = [None] * (batch.num_rows - 1)
            row = {
                "block": pa.array(np.full(batch.num_rows, TaskContext.get().partitionId() << 32 | n)),
                "doc_id": batch.column("doc_id"),
                "held_out": batch.column("held_out"),
                "tokens": pa.ListArray.from_arrays(ends_at, tokens.astype(np.int32)),
                "classes": pa.ListArray.from_arrays(ends_at, _classes(words)[tokens]),
                "words": pa.array([words.view(np.int64), *others], pa.list_(pa.int64())),
                "counts": pa.array([counts.astype(np.int32), *others], pa.list_(pa.int32())),
            }
            yield pa.RecordBatch.from_arrays(list(row.values()), list(row))

    kinds = f"block long, doc_id {id_type}, held_out boolean, tokens array<int>, classes array<short>, words array<long>, counts array<int>"
    return docs.mapInArrow(number, kinds)


def corpus_counts(numbered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training counts over the whole corpus.

    Returns ``in_block, word, total`` for every word of every block, and one row
    ``class, distinct, used`` for each class with its distinct words and its
    tokens.  A word has at most one row per block, so frequent words are no
    heavier than others.
    """
    entries = numbered.select("block", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("n"))))
    totals = stored(entries.groupBy("word").agg(F.sum("n").alias("total")), "word-counts")
    classes = totals.groupBy(F.shiftrightunsigned("word", 64 - CLASS_BITS).alias("class")).agg(
        F.count_if(F.col("total") > 0).alias("distinct"), F.sum("total").alias("used")
    )
    return entries.select(F.col("block").alias("in_block"), "word").join(totals, "word"), classes


class States:
    """Start, transition and emission chances of the latent states."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def first(cls, shares: np.ndarray) -> States:
        """States that mostly stay, each with its own random tilt of the class shares."""
        tilt = np.exp(np.random.default_rng(7).normal(size=(STATES, CLASSES)))
        move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), move, _shares(tilt * shares))

    @classmethod
    def from_counts(cls, counts: np.ndarray, shares: np.ndarray) -> States:
        start, move, emit = np.split(counts, [STATES, STATES + STATES**2])
        # A tenth of an expected token for each class and neighbour keeps every chance above 0.
        return cls(
            _shares(start + 0.1),
            _shares(move.reshape(STATES, STATES) + 0.1),
            _shares(emit.reshape(STATES, CLASSES) + SMOOTHING * CLASSES * shares),
        )

    def runs(self, classes: np.ndarray, sizes: np.ndarray) -> Runs:
        """All texts, one after another in ``classes``, as runs whose ends are known.

        A run of a long text begins with the chances that the runs before
        leave (``enter``) and ends with those of the runs after (``ahead``).
        """
        span = np.where(sizes > RUN_TOKENS, CUT_TOKENS, sizes)
        n_runs = -(-sizes // span)
        text = np.repeat(np.arange(len(sizes)), n_runs)
        part = np.arange(len(text)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
        begins = np.repeat(np.cumsum(sizes) - sizes, n_runs) + part * span[text]
        lengths = np.minimum(span[text], sizes[text] - part * span[text])
        runs = Runs(text, begins, lengths, part == 0, np.tile(self.start, (len(text), 1)), np.zeros((len(text), STATES)))
        long = np.flatnonzero(n_runs[text] > 1)
        if not len(long):
            return runs
        carry = np.empty((len(text), STATES, STATES))
        for some in runs.chunks(long):
            carry[some] = self.carry(classes, runs.begins[some], runs.lengths[some])
        for r in long[part[long] > 0]:
            left = runs.enter[r - 1] @ carry[r - 1]
            runs.enter[r] = left / left.sum()
        for r in long[part[long] > 0][::-1]:
            last = r + 1 == len(text) or part[r + 1] == 0
            right = carry[r] @ (np.ones(STATES) if last else runs.ahead[r])
            runs.ahead[r - 1] = right / right.sum()
        return runs

    def carry(self, classes: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each run, a matrix from the chances before its first token to those after its last, up to a factor.

        ``lengths`` falls, so the runs still going at a position come first.
        """
        emit = np.ascontiguousarray(self.emit.T)
        result = np.tile(np.eye(STATES), (len(lengths), 1, 1))
        for t, n in enumerate(_going(lengths)):
            step = result[:n] * emit[classes[begins[:n] + t]][:, None, :]
            result[:n] = (step.reshape(-1, STATES) @ self.move).reshape(-1, STATES, STATES)
            if t % SCALE_EVERY == 0:
                result[:n] /= result[:n].max(axis=(1, 2), keepdims=True)
        return result / result.max(axis=(1, 2), keepdims=True)

    def likelihoods(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """log10 likelihood of each text's classes, by the scaled forward recursion."""
        runs, result = self.runs(classes, sizes), np.zeros(len(sizes))
        for some in runs.chunks():
            steps = self.forward(classes, runs, some)
            total = np.log10(steps.alphas[steps.last].sum(axis=1))
            for scale in steps.scales.values():
                total[: len(scale)] += np.log10(scale)
            result += np.bincount(runs.text[some], total, len(sizes))
        return result

    def forward(self, classes: np.ndarray, runs: Runs, some: np.ndarray) -> Steps:
        """Chances of the states after each position of the runs ``some``, up to the factors that scale them."""
        going = _going(runs.lengths[some])
        bounds = np.concatenate([[0], np.cumsum(going)])
        run = np.arange(bounds[-1]) - np.repeat(bounds[:-1], going)
        seen = classes[runs.begins[some][run] + np.repeat(np.arange(len(going)), going)].astype(np.int64)
        emit = np.ascontiguousarray(self.emit.T).take(seen, axis=0)
        last = bounds[runs.lengths[some] - 1] + np.arange(len(some))
        steps = Steps(bounds.tolist(), seen, emit, np.empty_like(emit), {}, last)
        for t, (low, high) in enumerate(pairwise(steps.bounds)):
            alpha = steps.alphas[low:high]
            if t == 0:
                alpha[:] = runs.enter[some]
            else:
                np.matmul(before[: high - low], self.move, out=alpha)
            alpha *= emit[low:high]
            if t % SCALE_EVERY == 0:
                steps.scales[t] = alpha @ np.ones(STATES)
                alpha /= steps.scales[t][:, None]
            before = alpha
        return steps

    def expected_counts(self, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Expected starts, moves and emissions over the texts, by the backward recursion."""
        runs, back = self.runs(classes, sizes), np.ascontiguousarray(self.move.T)
        start, move, emitted = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((STATES, CLASSES))
        for some in runs.chunks():
            steps = self.forward(classes, runs, some)
            bounds, alphas, emit = steps.bounds, steps.alphas, steps.emit
            # What follows a run's last token is in `ahead`, nothing after a text's end.
            alpha, after = alphas[steps.last], runs.ahead[some]
            goes_on = after.any(axis=1)
            after /= np.where(goes_on, ((alpha @ self.move) * after).sum(axis=1), 1)[:, None]
            move += alpha.T @ after
            beta = np.where(goes_on[:, None], after @ back, 1 / alpha.sum(axis=1, keepdims=True))
            alphas[bounds[-2] :] *= beta[: bounds[-1] - bounds[-2]]
            for t in range(len(bounds) - 2, 0, -1):
                # Runs that ended before position t come last in `beta` and wait there.
                low, high = bounds[t], bounds[t + 1]
                ahead = emit[low:high]
                ahead *= beta[: high - low]
                if t in steps.scales:
                    ahead /= steps.scales[t][:, None]
                alpha = alphas[bounds[t - 1] : low]
                move += alpha[: high - low].T @ ahead
                np.matmul(ahead, back, out=beta[: high - low])
                alpha *= beta[: len(alpha)]
            start += alphas[: len(some)][runs.first[some]].sum(axis=0)
            emitted += [np.bincount(steps.seen, alphas[:, k], CLASSES) for k in range(STATES)]
        return np.concatenate([start, (move * self.move).ravel(), emitted.ravel()])


@dataclass
class Steps:
    """Tokens of several runs by position: the first of every run, then the second of every run that has one, and so on.

    Those at position ``t`` are from ``bounds[t]`` to ``bounds[t + 1]``.
    ``seen`` has their classes, ``emit`` the chances of these in each state and
    ``alphas`` the forward chances, which ``scales`` were taken out of.
    ``last`` is where each run's last token stands.
    """

    bounds: list[int]
    seen: np.ndarray
    emit: np.ndarray
    alphas: np.ndarray
    scales: dict[int, np.ndarray]
    last: np.ndarray


@dataclass
class Runs:
    """Runs of texts: their text, first token, length, and the chances at both ends."""

    text: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    enter: np.ndarray
    ahead: np.ndarray

    def chunks(self, some: np.ndarray | None = None) -> Iterator[np.ndarray]:
        """Runs of like length together, the longest first, with about ``CHUNK_TOKENS`` tokens each time."""
        some = np.arange(len(self.lengths)) if some is None else some
        order = some[np.argsort(-self.lengths[some], kind="stable")]
        chunk = np.cumsum(self.lengths[order]) // CHUNK_TOKENS
        yield from np.split(order, np.flatnonzero(np.diff(chunk)) + 1) if len(order) else ()


def _going(lengths: np.ndarray) -> np.ndarray:
    """How many runs, sorted by falling length, have a token at each position."""
    return np.searchsorted(-lengths, -np.arange(lengths[0]), "left")


def _shares(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def _classes(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CLASS_BITS)).astype(np.int16)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Length of each row's list, and all their members one after another."""
    return column.value_lengths().to_numpy().astype(np.int64), column.flatten().to_numpy()


def train(numbered: DataFrame, shares: np.ndarray) -> States:
    """Baum-Welch in rounds, each over all training texts.

    Only sums of fixed size reach the driver.
    """
    states = States.first(shares)
    for _ in range(ROUNDS):

        def expect(batches: Iterator[pa.RecordBatch], states=states) -> Iterator[pa.RecordBatch]:
            total = np.zeros(STATES + STATES**2 + STATES * CLASSES)
            for batch in batches:
                if batch.num_rows:
                    sizes, classes = _lists(batch.column("classes"))
                    total += states.expected_counts(classes, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

        sums = numbered.filter("NOT held_out").select("classes").mapInArrow(expect, "place long, value double")
        rows = sums.groupBy("place").agg(F.sum("value").alias("value")).collect()
        counts = np.zeros(STATES + STATES**2 + STATES * CLASSES)
        for r in rows:
            counts[r["place"]] = r["value"]
        states = States.from_counts(counts, shares)
    return states


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; texts held out train
    nothing.  Words are lower-cased (A-Z), and every text ends with one more
    token, the only one of a null or empty text.  ``base_score`` is the
    smoothed unigram log10 probability, ``score`` the model's; both keep a
    share for unknown words.
    """
    rows = docs.select("doc_id", "held_out", text_of().alias("text"))
    numbered = stored(number_words(rows), "numbered-words")
    totals, classes = corpus_counts(numbered)
    distinct, used = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in classes.collect():
        distinct[r["class"]], used[r["class"]] = r["distinct"], r["used"]
    train_tokens = int(used.sum())
    states = train(numbered, _shares(used + SMOOTHING))
    class_weight = np.log10(used + SMOOTHING * (distinct + 1))
    base_weight = np.log10(train_tokens + SMOOTHING * (distinct.sum() + 1))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        sizes, tokens = _lists(texts.column("tokens").combine_chunks())
        words = counts.column("word").to_numpy().view(np.uint64)
        order = np.argsort(words)
        total = counts.column("total").to_numpy()[order]
        begins, classes = np.cumsum(sizes) - sizes, _classes(words[order])[tokens]
        known, seen = np.log10(total + SMOOTHING)[tokens], (total > 0)[tokens]
        chance = states.likelihoods(classes, sizes)
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "held_out": texts.column("held_out"),
                "n_tokens": sizes,
                "n_known": np.add.reduceat(seen, begins, dtype=np.int64),
                "train_tokens": np.full(len(sizes), train_tokens),
                "base_score": np.add.reduceat(known - base_weight, begins),
                "score": chance + np.add.reduceat(known - class_weight[classes], begins),
            }
        )

    asked = numbered.select("block", "doc_id", "held_out", "tokens").groupBy("block")
    return asked.cogroup(totals.groupBy("in_block")).applyInArrow(
        score,
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents by a model of nine tenths of them."""
    docs = documents(spark, data_dir)
    return score_texts(docs.select("doc_id", "text", (id_remainder(10) == 0).alias("held_out")))


ship_by_value(__name__)
