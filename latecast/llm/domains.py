"""A calibrated Bernoulli naive Bayes classifier that computes domain posteriors for documents."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from latecast.llm.arrays import let
from latecast.llm.rows import (
    bounded_sample,
    document_key,
    draw,
    checkpoint_and_release,
    with_group_totals,
)

# Tokens are words or runs of ASCII punctuation. The characters are listed individually because
# Java 17 is many times slower at matching a negated character class with several ranges.
_NON_WORD_CHARACTERS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_TOKEN = rf"[^{_NON_WORD_CHARACTERS}]+|\p{{Punct}}+"

_CALIBRATION_FRACTION = 0.2

# Weight of a word's overall frequency in its per-domain estimate; avoids zero probabilities.
_SMOOTHING = 0.02

# Naive Bayes treats correlated words as independent; temperature scaling corrects for this.
_INVERSE_TEMPERATURES = (1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02)

# Feature selection thresholds: a word's frequency must differ significantly across domains
# (G statistic), and its effect on the odds must exceed that of document length.
_MIN_GAIN = 15.0
_MIN_LOG_ODDS = 2.0

# Bottom-k sketch over shingles of an example's distinct words. Near-duplicates share most hashes.
_SKETCH_SIZE = 32
_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted naive Bayes domain classifier.

    ``weights`` holds the per-domain log odds of each word in a bounded vocabulary. ``baselines``
    are the log likelihoods of a text with none of these words. ``sharpness`` is the inverse
    temperature.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    baselines: tuple[float, ...]
    weights: DataFrame
    sharpness: float = 1.0

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return each distinct document's key, ``rows`` and ``tokens`` counts, and ``posteriors``.

        Posteriors follow the order of ``domains``. Null text is treated as empty.
        """
        posteriors = self._posteriors(lit(self.sharpness)).alias("posteriors")
        return self._evidence(_extract_vocabularies(documents)).select(
            "key", "rows", "tokens", posteriors
        )

    def _evidence(self, vocabularies: DataFrame) -> DataFrame:
        """Sum word weights per document, dropping out-of-vocabulary words before aggregating."""
        group_cols = [name for name in vocabularies.columns if name != "words"]
        words = vocabularies.select(
            *group_cols, posexplode_outer("words").alias("place", "text")
        )
        joined = words.join(
            broadcast(self.weights), xxhash64("text") == col("word"), "left"
        )
        is_first_word = zeroifnull("place") == 0
        n_rows = count_if(is_first_word)
        log_likelihoods = [
            baseline + zeroifnull(F.sum(col("weights")[domain_idx])) / n_rows
            for domain_idx, baseline in enumerate(self.baselines)
        ]
        grouped = joined.filter(is_first_word | col("word").isNotNull()).groupBy(
            *group_cols
        )
        return grouped.agg(
            n_rows.alias("rows"), _double_array(log_likelihoods).alias("evidence")
        )

    def _posteriors(self, sharpness: Column) -> Column:
        priors = _double_array([lit(prior) for prior in self.log_priors])
        logits = zip_with(
            priors, "evidence", lambda prior, log_lik: prior + sharpness * log_lik
        )
        exp_logits = let(
            logits, lambda xs: transform(xs, lambda x: exp(x - array_max(xs)))
        )

        def normalize(values: Column) -> Column:
            total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
            return transform(values, lambda x: x / total)

        return let(exp_logits, normalize)

    def calibrated(self, held_out: DataFrame) -> "DomainClassifier":
        """Return a copy with the ``sharpness`` that minimizes squared error on ``held_out``."""
        candidates = explode(lit(list(_INVERSE_TEMPERATURES)))
        grid = self._evidence(held_out).withColumn("sharpness", candidates)
        label_idx = array_position(lit(list(self.domains)), col("domain")).cast("int")
        squared_error = (
            1 - element_at(self._posteriors(col("sharpness")), label_idx)
        ) ** 2
        errors = dict(
            grid.groupBy("sharpness").agg(F.round(avg(squared_error), 9)).collect()
        )
        return replace(
            self, sharpness=min(_INVERSE_TEMPERATURES, key=lambda s: errors.get(s, 0))
        )


def fit_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 10_000,
    max_words: int = 20_000,
) -> DomainClassifier:
    """Fit a classifier for ``domains`` using at most ``max_examples`` labels (doc_id, domain).

    Labels with a null id or an unlisted domain are ignored, and domains without examples are
    omitted. Duplicates and near-duplicates within a domain count as one example. To bound the
    broadcast size, the model keeps the ``max_words`` most informative words, however rare.
    """
    valid_labels = (
        labels.select("doc_id", "domain").dropna().filter(col("domain").isin(*domains))
    )
    sampled_labels = broadcast(bounded_sample(valid_labels, max_examples, "doc_id"))
    labelled = (
        documents.select("doc_id", "text").join(sampled_labels, "doc_id").distinct()
    )
    examples = checkpoint_and_release(
        _deduplicate_examples(_extract_vocabularies(labelled, "domain"))
    )
    is_held_out = draw("calibration", "key") < _CALIBRATION_FRACTION
    training = examples.filter(~is_held_out)
    counts = dict(sorted(training.groupBy("domain").count().collect()))
    top_words = (
        _compute_word_weights(training, counts)
        .orderBy(desc("gain"), "word")
        .limit(max_words)
    )
    weights = checkpoint_and_release(top_words.drop("gain"))
    baseline_exprs = [F.sum(-log1p(exp(col("weights")[i]))) for i in range(len(counts))]
    baselines = [
        total or 0.0 for total in weights.agg(_double_array(baseline_exprs)).first()[0]
    ]
    log_priors = tuple(map(math.log, counts.values()))
    classifier = DomainClassifier(tuple(counts), log_priors, tuple(baselines), weights)
    return classifier.calibrated(examples.filter(is_held_out)) if counts else classifier


def _double_array(values: Sequence[Column]) -> Column:
    return array(*values).cast("array<double>")


def _extract_vocabularies(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each row's key, ``extra_cols``, token count (``tokens``) and distinct ``words``."""
    tokens = regexp_extract_all(coalesce("text", lit("")), lit(_TOKEN), 0)
    return documents.select(document_key(), *extra_cols, tokens.alias("found")).select(
        "key",
        *extra_cols,
        size("found").cast("long").alias("tokens"),
        array_distinct("found").alias("words"),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates per domain, as their words would otherwise appear domain-specific."""
    starts = sequence(lit(1), greatest(size("words") - _SHINGLE_WORDS + 1, lit(1)))
    shingles = transform(
        starts, lambda start: F.hash(F.slice("words", start, _SHINGLE_WORDS))
    )
    sketched = checkpoint_and_release(
        examples.withColumn("sketch", F.slice(sort_array(shingles), 1, _SKETCH_SIZE))
    )
    postings = sketched.select(
        "key", "domain", "sketch", explode("sketch").alias("run")
    )
    representative = F.min(struct("key", "sketch"))
    pairs = with_group_totals(postings, ["domain", "run"], "key", first=representative)
    n_shared = size(array_intersect("sketch", "first.sketch"))
    is_similar = 2 * n_shared > greatest(size("sketch"), size("first.sketch"))
    duplicates = pairs.filter((col("key") != col("first.key")) & is_similar).select(
        "key", "domain"
    )
    return sketched.drop("sketch").join(
        duplicates.distinct(), ["key", "domain"], "left_anti"
    )


def _compute_word_weights(
    examples: DataFrame, domain_counts: dict[str, int]
) -> DataFrame:
    """Return the hash, per-domain ``weights`` and ``gain`` of each informative word."""
    words = examples.select("domain", explode("words").alias("text"))
    doc_freqs = _double_array(
        [count_if(col("domain") == domain) for domain in domain_counts]
    )
    counts = words.groupBy(xxhash64("text").alias("word")).agg(
        (count("*") / (sum(domain_counts.values()) + 1)).alias("overall"),
        doc_freqs.alias("seen"),
    )
    weights, gain = [], lit(0.0)
    for domain_idx, n_docs in enumerate(domain_counts.values()):
        prob = (1 - _SMOOTHING) * col("seen")[domain_idx] / n_docs + _SMOOTHING * col(
            "overall"
        )
        weights.append(log(prob / (1 - prob)))
        gain += 2 * col("seen")[domain_idx] * log(prob / col("overall"))
    max_weight = array_max("weights")
    min_weight = array_min("weights")
    return counts.select(
        "word", _double_array(weights).alias("weights"), gain.alias("gain")
    ).filter((col("gain") >= _MIN_GAIN) & (max_weight - min_weight >= _MIN_LOG_ODDS))
