"""Column expressions for labels and for decisions based on predicted late-delivery probability."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Scores above these thresholds put an order in the 'monitor' and 'act' tiers, respectively.
DECISION_THRESHOLD = 0.5
ACTION_THRESHOLD = 0.7


def is_labelled(label_col: str = "late_delivery_risk") -> Column:
    """Check that the label is 0 (on time) or 1 (late); any other value counts as unlabelled."""
    return col(label_col).isin(0, 1)


def predicted_class(prob_col: str = "late_prob") -> Column:
    """Return the classifier's prediction: 1 only if the probability is strictly above 0.5."""
    return (col(prob_col) > DECISION_THRESHOLD).cast("int")


def predicted_late(prob_col: str = "late_prob") -> Column:
    """Return the prediction used in validation, where exactly 0.5 also counts as late."""
    return (col(prob_col) >= DECISION_THRESHOLD).cast("int")


def risk_tier(prob_col: str = "late_prob") -> Column:
    """Return the risk tier: 'act', 'monitor' or 'normal'; null if the score is null."""
    score = col(prob_col)
    return (
        when(score > ACTION_THRESHOLD, "act")
        .when(score > DECISION_THRESHOLD, "monitor")
        .when(score.isNotNull(), "normal")
    )


def excess_risk(prob_col: str = "late_prob") -> Column:
    """Return the margin by which the score exceeds the decision threshold; null if it does not."""
    score = col(prob_col)
    return when(score > DECISION_THRESHOLD, score - DECISION_THRESHOLD)
