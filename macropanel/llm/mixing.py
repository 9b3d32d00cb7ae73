"""Weighting documents so that the domains' token totals match target shares.

A classifier trained on labelled documents gives every document a probability
for each domain.  Rates, the expected number of times a document is used, are
then fitted by projected gradient descent, so that the sum of rate times
tokens times probability comes as close as possible to each domain's target.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.frames import documents, stored, text_of, words_of

# Languages of the training mix and their shares of all tokens.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11}
# Words are hashed into so many features.
WORD_FEATURES = 4_096


def with_features(docs: DataFrame) -> DataFrame:
    """Adds ``tokens``, the number of words, and ``features``, the hashed words' counts scaled to length 1.

    Any column can be a domain whose documents differ in their words, be it a
    language, a source or a topic.  A text without words has no features.
    """
    counted = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_FEATURES).transform(
        docs.withColumn("_words", words_of(text_of()))
    )
    scaled = Normalizer(inputCol="_counts", outputCol="features").transform(counted)
    return scaled.withColumn("tokens", F.size("_words").cast("long")).drop("_words", "_counts")


def domain_posteriors(
    docs: DataFrame, domain: str, domains: list[str], keep: list[str], most_labels: int = 2_000
) -> DataFrame:
    """``keep``, ``tokens`` and ``posterior``, an array with a probability per domain.

    Rows whose column ``domain`` names one of ``domains`` are the labelled
    table.  The classifier is fitted on at most about ``most_labels`` of them
    for each domain, chosen by a hash of the text.  Rows without a known label
    get a posterior like all others; without any labels it is even.
    """
    labelled = docs.filter(F.col(domain).isin(domains) & (F.length(text_of()) > 0))
    sizes = {r[domain]: r["count"] for r in labelled.groupBy(domain).count().collect()}
    share = F.create_map(*[F.lit(x) for d in domains for x in (d, min(1.0, most_labels / max(sizes.get(d, 1), 1)))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * share[F.col(domain)]
    if len(sizes) < 2:
        even = [1.0 if d in sizes else 0.0 for d in domains] if sizes else [1 / len(domains)] * len(domains)
        return with_features(docs).select(*keep, "tokens", F.array(*map(F.lit, even)).alias("posterior"))
    number = F.array_position(F.array(*map(F.lit, domains)), F.col(domain)) - 1
    sample = with_features(labelled.filter(drawn).select("text", number.cast("double").alias("label")))
    sample = stored(sample.select("features", "label"), "domain-sample")
    model = LogisticRegression(regParam=1e-3, maxIter=30, family="multinomial").fit(sample)
    scored = model.transform(with_features(docs.select(*keep, "text")))
    known = F.slice(vector_to_array("probability"), 1, model.numClasses)
    padding = F.array_repeat(F.lit(0.0), len(domains) - model.numClasses)
    return scored.select(*keep, "tokens", F.concat(known, padding).alias("posterior"))


def fit_rates(rows: DataFrame, targets: list[float], lowest: float = 0.0, steps: int = 40) -> Column:
    """Rate of each document, as an expression over its ``posterior``.

    Minimises the squared gaps between the domains' expected shares of tokens
    and ``targets``, each over the domain's present share, with every rate at
    ``lowest`` or above.  Shares refer to the present number of tokens, or to
    as many more as it takes when ``lowest`` keeps a domain above its target.

    Each step of the projected gradient descent sums tokens by domain and
    corrects all rates by their posterior's part in the gaps.  A rate follows
    from the posterior and the gaps of all steps, so none is stored.
    Posteriors are rounded to hundredths for this, which lets documents with
    equal ones be summed up once before the first step.
    """
    size = len(targets)
    masses = [F.sum(F.col("tokens") * F.element_at("posterior", k + 1)).alias(f"mass{k}") for k in range(size)]
    cells = stored(rows.groupBy(_rounded().alias("posterior")).agg(*masses), "posterior-cells")

    def sums(rate: Column) -> list[float]:
        return [float(x or 0.0) for x in cells.agg(*[F.sum(rate * F.col(f"mass{k}")) for k in range(size)]).first()]

    present = sums(F.lit(1.0))
    total = sum(present)
    if not total:
        return F.lit(1.0)
    shares = [x / total for x in present]
    more = max(1.0, lowest * max(s / t for s, t in zip(shares, targets) if t))
    history: list[list[float]] = []
    rate = F.lit(1.0)
    for _ in range(steps):
        gaps = [x / total - more * t for x, t in zip(sums(rate), targets)]
        # Posteriors sum to 1, so with gaps relative to the shares no step overshoots.
        step = [g / s if s else 0.0 for g, s in zip(gaps, shares)]
        if history and max(abs(a - b) for a, b in zip(step, history[-1])) < 1e-5:
            break
        history.append(step)
        rate = _rate(history, lowest)
    return _rate(history, lowest, _rounded())


def _rounded() -> Column:
    return F.transform("posterior", lambda p: F.round(p, 2))


def _rate(history: list[list[float]], lowest: float, posterior: Column | None = None) -> Column:
    posterior = F.col("posterior") if posterior is None else posterior

    def step(rate: Column, gaps: Column) -> Column:
        part = F.aggregate(F.zip_with(posterior, gaps, lambda p, g: p * g), F.lit(0.0), lambda a, x: a + x)
        return F.greatest(rate - part, F.lit(lowest))

    steps = ", ".join("array(" + ", ".join(f"{g!r}D" for g in gaps) + ")" for gaps in history)
    return F.aggregate(F.expr(f"array({steps})"), F.lit(1.0), step)


def copies(rate: Column, *key: str) -> Column:
    """Whole number of uses with ``rate`` as its mean, fixed by a hash of ``key``."""
    draw = F.pmod(F.xxhash64(*key), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mix_domains(
    docs: DataFrame, domain: str, targets: dict[str, float], keep: list[str], lowest: float = 0.0
) -> DataFrame:
    """``keep``, ``tokens``, ``posterior``, ``rate`` and ``copies`` for every row of ``docs``.

    ``targets`` gives each domain's share of the tokens.  Null and empty texts
    have no tokens and change no total; they get the rate of their posterior
    like others.  Repeated rows count each by itself.
    """
    domains = list(targets)
    rows = stored(domain_posteriors(docs, domain, domains, keep), "posteriors")
    rated = rows.withColumn("rate", fit_rates(rows, [targets[d] for d in domains], lowest))
    return rated.withColumn("copies", copies(F.col("rate"), *keep))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that bring all documents to the language shares of the training mix."""
    return mix_domains(documents(spark, data_dir), "lang", LANGUAGE_TARGETS, ["doc_id"])
