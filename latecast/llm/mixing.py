"""Resample a corpus to match target token shares per domain.

Domain membership is soft, given by a classifier's posteriors, so per-domain sampling rates would
miss the targets. Instead, each document gets its own rate, fitted by projected gradient descent on
the squared error between expected and target domain totals. The error uses the inverse Gram matrix
of the posteriors as its metric, under which a step size of one is always safe. Larger steps help
once many rates are clipped to a bound, so each iteration evaluates several step sizes at once.

A step changes each rate by the dot product of the document's posteriors and one small vector. The
step vectors therefore determine every rate, and each iteration is a single aggregation that
rewrites no data.
"""

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    zip_with,
)

from latecast.llm.arrays import literal_array
from latecast.llm.domains import DomainClassifier
from latecast.llm.rows import (
    join_on_document_key,
    draw,
    checkpoint_and_release,
    unique_column_name,
)

log = logging.getLogger(__name__)

# Stop when the largest domain error or change is at most this fraction of the token budget.
_TOLERANCE = 1e-4
_MAX_STEPS = 50
_STEP_LENGTHS = (1, 2, 4, 8, 16, 64, 256)


def with_mixing_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``tokens``, per-domain ``posteriors``, sampling ``rate`` and ``copies`` to ``documents``.

    Rates range from 0 to ``max_rate``. The mix has as many tokens as the corpus, or fewer if the
    scarcest domain would need a higher rate. ``copies`` is the rate, stochastically rounded using a
    hash of the document and ``seed``, so it is deterministic across task retries.

    Targets are weights, normalised to sum to 1 over the classifier's domains; if it knows none of
    the target domains, all rates are equal. Infeasible targets produce the closest mix and log a
    warning. Null or empty text has no tokens but still gets a rate. Duplicate rows are each counted
    and get identical results, and a null id is treated like any other id.
    """
    return join_on_document_key(
        documents, _build_mixing_plan(documents, classifier, targets, max_rate, seed)
    )


def mix_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``documents``, emitting each row ``copies`` times (see ``with_mixing_rates``)."""
    plan = _build_mixing_plan(documents, classifier, targets, max_rate, seed)
    copies_col = unique_column_name(documents, "copies")
    sampled = plan.filter(col("copies") > 0).select(
        "key", col("copies").alias(copies_col)
    )
    copy_index = explode(sequence(lit(1), copies_col))
    return (
        join_on_document_key(documents, sampled, "inner")
        .withColumn(copies_col, copy_index)
        .drop(copies_col)
    )


def _build_mixing_plan(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    max_rate: float,
    seed: int,
) -> DataFrame:
    if (
        max_rate <= 0
        or min(targets.values(), default=-1) < 0
        or not any(targets.values())
    ):
        raise ValueError(
            "Targets must be non-negative and not all zero, and max_rate positive."
        )
    memberships = checkpoint_and_release(classifier.memberships(documents))
    weights = np.array([targets.get(domain, 0.0) for domain in classifier.domains])
    rate = (
        _fit_rates(memberships, weights, max_rate)
        if weights.any()
        else _rate_after_steps([], max_rate)
    )
    domain_names = literal_array(classifier.domains, "string")
    with_rates = memberships.withColumn("rate", rate)
    return with_rates.select(
        "key",
        "tokens",
        map_from_arrays(domain_names, "posteriors").alias("posteriors"),
        "rate",
        floor(col("rate") + draw(f"mix {seed}", "key")).alias("copies"),
    )


def _fit_rates(memberships: DataFrame, weights: np.ndarray, max_rate: float) -> Column:
    """Fit per-document sampling rates and return them as an expression over ``posteriors``."""
    posteriors = [col("posteriors")[domain] for domain in range(len(weights))]

    def sum_weighted_tokens(df: DataFrame, factors: list[Column]) -> np.ndarray:
        sums = [F.sum(col("rows") * col("tokens") * factor) for factor in factors]
        return np.array([value or 0.0 for value in df.agg(*sums).first()])

    gram = sum_weighted_tokens(
        memberships, [p * q for p in posteriors for q in posteriors]
    )
    gram = gram.reshape(len(weights), -1)
    available = gram.sum(axis=1)
    shares = weights / weights.sum()
    is_active = (shares > 0) & (available >= 1)
    if not is_active.any():
        return _rate_after_steps([], max_rate)
    budget = min(
        available.sum(), max_rate * (available[is_active] / shares[is_active]).min()
    )
    target_totals = budget * shares
    metric = np.linalg.pinv(gram, rcond=1e-9, hermitian=True)
    totals, steps = available * min(1.0, max_rate), []
    for _ in range(_MAX_STEPS):
        # Round away floating-point noise from the order in which partial sums are merged.
        gradient = np.round(metric @ (totals - target_totals), 9)
        slope = _directional_derivative(literal_array(gradient.tolist(), "double"))
        with_rates = memberships.withColumns(
            {"rate": _rate_after_steps(steps, max_rate), "slope": slope}
        )
        trial_rates = [
            _clip_rate(expr(f"rate - {n} * slope"), max_rate) for n in _STEP_LENGTHS
        ]
        trial_totals = sum_weighted_tokens(
            with_rates, [rate * p for rate in trial_rates for p in posteriors]
        )
        residuals = trial_totals.reshape(len(trial_rates), -1) - target_totals
        best = (
            np.einsum("ti,ij,tj->t", residuals, metric / budget, residuals)
            .round(12)
            .argmin()
        )
        steps.append((_STEP_LENGTHS[best] * gradient).tolist())
        previous_totals = totals
        totals = target_totals + residuals[best]
        if (
            min(np.abs(residuals[best]).max(), np.abs(totals - previous_totals).max())
            <= _TOLERANCE * budget
        ):
            break
    if np.abs(totals - target_totals).max() > 0.01 * budget:
        log.warning(
            "The closest mix has the shares %s instead of %s.", totals / budget, shares
        )
    return _rate_after_steps(steps, max_rate)


def _directional_derivative(gradient: Column) -> Column:
    terms = zip_with("posteriors", gradient, lambda posterior, slope: posterior * slope)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _clip_rate(rate: Column, max_rate: float) -> Column:
    return least(greatest(rate, lit(0.0)), lit(float(max_rate)))


def _rate_after_steps(steps: list[list[float]], max_rate: float) -> Column:
    """Return a document's clipped rate after applying ``steps`` to an initial rate of 1."""
    return aggregate(
        literal_array(steps, "array<double>"),
        _clip_rate(lit(1.0), max_rate),
        lambda rate, step: _clip_rate(rate - _directional_derivative(step), max_rate),
    )
