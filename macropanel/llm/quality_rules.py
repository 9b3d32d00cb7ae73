"""Rejecting low-quality documents by rules whose cutoffs are risk-controlled.

Each rule compares one measure of a text with a cutoff.  Cutoffs are chosen
per stratum (a language, say) on labelled documents: the strictest one for
which an exact binomial test shows that it rejects at most a given share of
good documents.  All tests are corrected for their number, so the guarantee
holds for every rule and stratum at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.llm.frames import count_of, documents, stored, text_of, words_of
from macropanel.operators.lookup import bounded_broadcast
from macropanel.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# Each rule's measure and the cutoffs it may take.  A text fails when its
# measure is above the cutoff.
RULES: dict[str, tuple[float, ...]] = {
    "symbols_per_char": (0.005, 0.01, 0.02, 0.04, 0.08, 0.16, 0.32),
    "upper_per_char": (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8),
    "marks_per_word": (0.1, 0.2, 0.4, 0.8, 1.6, 3.2),
    "dup_lines_per_line": (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9),
}


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Number of words inside windows of ``size`` words that occur more than once.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) puts
    equal windows side by side; the positions found are then swept in order,
    each adding the words that the one before it did not cover.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(size)]).alias("h"), i.alias("i")),
    )

    def twice(x: Column, k: Column, ordered: Column) -> Column:
        neighbours = F.array(F.get(ordered, k - 1)["h"], F.get(ordered, k + 1)["h"])
        return F.exists(F.array_compact(neighbours), lambda h: h == x["h"])

    ordered = F.sort_array(windows)
    # A one-element array binds the sorted windows to a name, so they are built once.
    found = F.flatten(F.transform(F.array(ordered), lambda a: F.filter(a, lambda x, k: twice(x, k, a))))
    places = F.sort_array(F.transform(found, lambda x: x["i"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(-size).alias("end")),
        lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(size), i - s["end"] + size)).alias("n"), (i + size).alias("end")
        ),
        lambda s: s["n"],
    )
    return F.when(F.size(words) > size, covered).otherwise(0)


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts and rule measures of each whole text, beside the columns ``keep``.

    A null or empty text has no words, lines or symbols, and all measures 0.
    """
    text = F.col("_text")
    rows = docs.select(*keep, text_of().alias("_text")).withColumn("_words", words_of(text))
    # Lines with at least one word.
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    counted = rows.withColumn("_lines", lines).select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
        count_of(text, "!?").cast("long").alias("n_marks"),
    )
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return counted.select(
        "*",
        share("n_symbols", "word_chars").alias("symbols_per_char"),
        share("n_upper", "word_chars").alias("upper_per_char"),
        share("n_marks", "n_words").alias("marks_per_word"),
        share("n_dup_lines", "n_lines").alias("dup_lines_per_line"),
    )


def _log_factorial(n: Column) -> Column:
    """ln(n!): exact up to 20, then Stirling's series, right to about 14 digits."""
    x = n.cast("double") + 1
    series = (x - 0.5) * F.ln(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.ln(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` trials of chance ``p``.

    Sums the terms downwards from ``k``.  Below the mean they only shrink, so
    terms further than twelve standard deviations below ``k`` cannot change
    the result.  At or above the mean it returns 1, which no test passes.
    """
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.ln(F.lit(p)) + (n - k) * F.ln(F.lit(1 - p))
    width = F.ceil(12 * F.sqrt(n * p * (1 - p)) + 40).cast("long")
    last = F.greatest(k - width, F.lit(0).cast("long"))
    total = F.aggregate(
        F.when(k > last, F.sequence(k, last + 1, F.lit(-1).cast("long"))).otherwise(F.array().cast("array<bigint>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda s, i: F.struct(
            (s["term"] * i * (1 - p) / ((n - i + 1) * p)).alias("term"),
            (s["sum"] + s["term"] * i * (1 - p) / ((n - i + 1) * p)).alias("sum"),
        ),
        lambda s: s["sum"],
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(top) * total)


def base_failed() -> Column:
    """The fixed rule: under ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def choose_cutoffs(
    measured: DataFrame, labels: DataFrame, stratum: str, risk: float = 0.05, error: float = 0.05
) -> DataFrame:
    """One row per stratum and rule with the cutoff in force: ``stratum, rule, cutoff``.

    ``labels`` holds ``doc_id`` and ``good``.  Labelled documents that pass the
    fixed rule are the holdout.  ``risk`` is the largest share of a stratum's
    good documents that all rules together may reject, split evenly over the
    rules.  ``error`` is the chance that any of these limits is broken, split
    evenly over rules and strata.  The cutoffs of one rule need no further
    split: a looser one never rejects more, so they are tested from the
    loosest on until one fails.  Of the cutoffs that pass, the one with the
    most bad documents rejected, less the good ones, is taken; ties go to the
    loosest.  A rule without such a cutoff, as in a stratum with few labels, is
    absent and rejects nothing.
    """
    rows = measured.filter(~base_failed()).join(labels, "doc_id")
    options = [(rule, k, float(cutoff)) for rule, cutoffs in RULES.items() for k, cutoff in enumerate(cutoffs)]
    over = [
        F.count(F.when((F.col(rule) > cutoff) & (F.col("good") == good), 1)).alias(f"{rule}_{k}_{good}")
        for rule, k, cutoff in options
        for good in (True, False)
    ]
    counts = rows.groupBy(F.col(stratum).alias("stratum")).agg(F.count_if("good").alias("n"), *over)
    tests = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(cutoff).alias("cutoff"),
            F.col(f"{rule}_{k}_True").alias("lost"),
            F.col(f"{rule}_{k}_False").alias("caught"),
        )
        for rule, k, cutoff in options
    ]
    strata = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    passed = (
        counts.withColumn("strata", strata)
        .select("stratum", "n", "strata", F.inline(F.array(*tests)))
        .filter(binomial_tail(F.col("lost"), F.col("n"), risk / len(RULES)) <= error / (len(RULES) * F.col("strata")))
        .filter("caught > lost")
    )
    best = F.max_by("cutoff", F.struct(F.col("caught") - F.col("lost"), F.col("cutoff")))
    return passed.groupBy("stratum", "rule").agg(best.alias("cutoff"))


def apply_rules(measured: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Adds ``base_failed``, ``failed_rules`` and ``kept`` to measured documents."""
    limits = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    # A row per stratum with cutoffs: far smaller than the documents, which stay where they are.
    limits = bounded_broadcast(stored(limits, "cutoffs"))
    joined = measured.join(limits, measured[stratum].eqNullSafe(limits["stratum"]), "left")
    fails = [F.when(F.col(rule) > F.col("_cutoffs")[rule], F.lit(rule)) for rule in RULES]
    return (
        joined.withColumn("base_failed", base_failed())
        .withColumn("failed_rules", F.array_compact(F.array(*fails)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("_cutoffs", "stratum")
    )


def judge_documents(docs: DataFrame, labels: DataFrame, keep: list[str], stratum: str = "lang") -> DataFrame:
    """Measures every document, chooses cutoffs on the labelled ones and applies them.

    Documents with null ids take part but have no labels.  A null stratum is
    one of its own.  Without labels only the fixed base rule rejects.
    """
    measured = stored(measure(docs, list(dict.fromkeys(["doc_id", stratum, *keep]))), "measures")
    return apply_rules(measured, choose_cutoffs(measured, labels, stratum), stratum)


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents as ``doc_id, good``; rows without a quality mark are left out."""
    labels = read_table(spark, data_dir, "labels").filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    return labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges all documents per language, with at most 5% of good ones rejected."""
    judged = judge_documents(documents(spark, data_dir), good_labels(spark, data_dir), [])
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )
