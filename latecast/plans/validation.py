"""Queries that evaluate predictions against actual delivery outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latecast.functions.times import format_iso_time
from latecast.jobs import validate
from latecast.operators import metrics, validation
from latecast.operators.ordering import roc_auc
from latecast.session import new_work_dir
from latecast.sources.tables import load, get_table_path

# Backtests train on orders placed before this time.
TRAINING_CUTOFF = datetime(2024, 1, 1)


def _load_predictions_and_outcomes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "stream_predictions"), load(
        spark, data_dir, "delivery_outcomes"
    )


def prediction_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return its summary of distributions, counts and metrics."""
    return validate.validate_predictions(
        spark,
        predictions=get_table_path(data_dir, "stream_predictions"),
        outcomes=get_table_path(data_dir, "delivery_outcomes"),
        output=new_work_dir(spark, "validation"),
    )["summary"]


def prediction_outcome_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to outcomes on the order line key, keeping unmatched rows from both sides."""
    return validation.match_predictions_to_outcomes(
        *_load_predictions_and_outcomes(spark, data_dir)
    )


def market_prediction_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual late rates per market, without a row-level join."""
    return validation.compute_market_gap(
        *_load_predictions_and_outcomes(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix from the deployed model's predicted classes."""
    matched_df = validation.pairs(
        *_load_predictions_and_outcomes(spark, data_dir), "prediction"
    )
    return metrics.confusion_matrix(matched_df, "actual_late", "prediction")


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model with the same metrics that are saved at training time."""
    matched_df = validation.pairs(
        *_load_predictions_and_outcomes(spark, data_dir), "prediction"
    )
    return metrics.weighted_metrics(matched_df, "actual_late", "prediction")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class, with macro and weighted averages."""
    return validation.build_classification_report(
        *_load_predictions_and_outcomes(spark, data_dir)
    )


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the deployed model's scores."""
    matched_df = validation.pairs(
        *_load_predictions_and_outcomes(spark, data_dir), "late_prob"
    )
    return roc_auc(matched_df, "late_prob", "actual_late")


def roc_auc_by_segment_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per market and shipping mode to find segments where ranking is poor."""
    return validation.estimate_auc_by_segment(
        *_load_predictions_and_outcomes(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trade-off between late-delivery detection and cost at each decision threshold."""
    matched_df = validation.pairs(
        *_load_predictions_and_outcomes(spark, data_dir), "late_prob"
    )
    return metrics.threshold_sweep(matched_df, "actual_late", "late_prob")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing predicted probabilities with observed late rates."""
    matched_df = validation.pairs(
        *_load_predictions_and_outcomes(spark, data_dir), "late_prob"
    )
    return metrics.calibration(matched_df, "actual_late", "late_prob")


def validation_replay_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order history for replay and return the stored messages joined to their outcomes."""
    order_lines_path = get_table_path(data_dir, "order_lines")
    replay = validate.export_replay(
        spark, order_lines_path, new_work_dir(spark, "replay")
    )
    messages = replay.messages.select(
        "order_item_id",
        format_iso_time(col("received_at")).alias("event_ts"),
        col("payload").alias("message"),
    )
    return replay.outcomes.join(messages, "order_item_id")


def replay_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on orders before ``cutoff`` and return live scores and actual outcomes for newer orders."""
    order_lines_path = get_table_path(data_dir, "order_lines")
    return validate.backtest(
        spark, order_lines_path, new_work_dir(spark, "backtest"), cutoff
    )
