"""Evaluation of stored predictions against actual delivery outcomes.

Order lines are joined on ``order_item_id``, never by position. Both sides are deduplicated on the
join key first, which prevents fan-out and lets the join reuse that partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, count_if, isnull, lit, when

from latecast.functions.numbers import ratio_or_zero
from latecast.functions.risk import is_labelled, predicted_late
from latecast.operators import metrics
from latecast.operators.frames import unpivot_columns
from latecast.operators.ordering import estimated_roc_auc
from latecast.operators.predictions import deduplicate_messages, get_latest_per_line

SEGMENTS = ("market", "shipping_mode")
SEGMENT_AUC_TOLERANCE = 0.004
RATE_DECIMALS = 3


def deduplicate_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return one ``actual_late`` per order line, assuming its outcome rows are duplicates."""
    return outcomes.groupBy("order_item_id").agg(
        F.max("actual_late").alias("actual_late")
    )


def filter_labeled_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the outcome rows labeled either late or on time."""
    return outcomes.filter(is_labelled("actual_late"))


def pairs(predictions: DataFrame, outcomes: DataFrame, *columns: str) -> DataFrame:
    """Inner join the given columns of each order line's latest prediction to its known outcome."""
    labeled_df = deduplicate_outcomes(filter_labeled_outcomes(outcomes))
    return get_latest_per_line(predictions, *columns).join(labeled_df, "order_item_id")


def match_predictions_to_outcomes(
    predictions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Full outer join the latest predictions to outcomes, adding match status and correctness."""
    actual_df = deduplicate_outcomes(outcomes).withColumn("has_outcome", lit(True))
    match_status = (
        when(isnull("has_outcome"), "no_outcome")
        .when(isnull("message_id"), "no_prediction")
        .otherwise("matched")
    )
    is_correct = when(
        is_labelled("actual_late"), predicted_late() == col("actual_late")
    )
    return (
        get_latest_per_line(predictions, "late_prob")
        .join(actual_df, "order_item_id", "full")
        .select(
            "order_item_id",
            match_status.alias("match_status"),
            "message_id",
            "late_prob",
            predicted_late().alias("predicted_late"),
            "actual_late",
            is_correct.alias("is_correct"),
        )
    )


def summary(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row of predicted/actual distributions, confusion counts and late-class metrics."""
    counts_df = match_predictions_to_outcomes(
        predictions, filter_labeled_outcomes(outcomes)
    ).agg(
        count("predicted_late").alias("n_predictions"),
        count_if(col("predicted_late") == 1).alias("n_predicted_late"),
        count("actual_late").alias("n_outcomes"),
        count_if(col("actual_late") == 1).alias("n_actual_late"),
        count("is_correct").alias("n_pairs"),
        *metrics.confusion_counts("actual_late", "predicted_late"),
    )
    late_metrics = metrics.late_scores()
    return counts_df.select(
        "n_predictions",
        "n_predicted_late",
        (100 * ratio_or_zero("n_predicted_late", "n_predictions")).alias(
            "predicted_late_pct"
        ),
        "n_outcomes",
        "n_actual_late",
        (100 * ratio_or_zero("n_actual_late", "n_outcomes")).alias("actual_late_pct"),
        "n_pairs",
        *metrics.CONFUSION_CELLS,
        metrics.accuracy().alias("accuracy"),
        *(late_metrics[name].alias(f"late_{name}") for name in metrics.CLASS_SCORES),
    )


def build_classification_report(
    predictions: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute precision, recall, F1 and support per class; ``late_prob >= 0.5`` predicts late."""
    classified_df = pairs(predictions, outcomes, "late_prob").withColumn(
        "decision", predicted_late()
    )
    return metrics.classification_report(
        classified_df.agg(*metrics.confusion_counts("actual_late", "decision"))
    )


def compute_market_gap(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compare predicted and actual late rates, grouping each input by its own ``market`` column."""
    predicted_df = deduplicate_messages(predictions, "market", "late_prob")
    actual_df = (
        filter_labeled_outcomes(outcomes)
        .select("order_item_id", "market", "actual_late")
        .distinct()
    )
    predicted_rate = avg(predicted_late())
    actual_rate = avg("actual_late")
    # A union followed by an aggregation acts as a null-safe full outer join on market.
    return (
        predicted_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy("market")
        .agg(
            count("message_id").alias("n_predictions"),
            bround(avg("late_prob"), RATE_DECIMALS).alias("mean_late_prob"),
            bround(predicted_rate, RATE_DECIMALS).alias("predicted_late_rate"),
            count("actual_late").alias("n_outcomes"),
            bround(actual_rate, RATE_DECIMALS).alias("actual_late_rate"),
            (predicted_rate - actual_rate).alias("gap"),
        )
    )


def estimate_auc_by_segment(
    predictions: DataFrame,
    outcomes: DataFrame,
    segment_columns: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Estimate ROC AUC, within a tolerance, for each value of each segment column."""
    matched_df = pairs(predictions, outcomes, "late_prob", *segment_columns)
    group_keys = ["feature", "category_value"]
    unpivoted_df = unpivot_columns(
        matched_df,
        segment_columns,
        *group_keys,
        "string",
        keep=["late_prob", "actual_late"],
    )
    return estimated_roc_auc(
        unpivoted_df, "late_prob", "actual_late", group_keys, SEGMENT_AUC_TOLERANCE
    )
