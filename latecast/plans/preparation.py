"""Queries for each preprocessing step from the order history to the classifier's input."""

import logging

from pyspark.sql import DataFrame, SparkSession

from latecast.operators import encoding, sampling, statistics
from latecast.operators.features import filter_labelled, select_safe_features
from latecast.schemas import NUMERIC_FEATURES
from latecast.sources.tables import load

logger = logging.getLogger(__name__)

# Fraction of the training set sampled for quick experiments.
PROTOTYPE_FRACTION = 0.5


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_safe_features(load(spark, data_dir, "order_lines"))


def _load_split_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = filter_labelled(load(spark, data_dir, "order_lines"))
    return sampling.with_split(select_safe_features(labelled_df, features=()))


def class_weighted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order line a training weight that balances the late and on-time classes."""
    return sampling.with_class_weight(
        _load_features(spark, data_dir).select("order_item_id", "label")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 80/20 split of the labelled order lines and log the split sizes."""
    split_df = _load_split_labels(spark, data_dir)
    logger.info("Lines per set: %s.", dict(split_df.groupBy("split").count().collect()))
    return split_df


def training_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the training set for quick experiments, leaving the test set unchanged."""
    return sampling.with_subsample(
        _load_split_labels(spark, data_dir), PROTOTYPE_FRACTION
    )


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row to a cross-validation fold."""
    return sampling.with_fold(_load_split_labels(spark, data_dir)).drop("split")


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median used to impute each numeric feature."""
    return statistics.approximate_medians(
        _load_features(spark, data_dir), NUMERIC_FEATURES
    )


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's numeric features after median imputation."""
    return encoding.impute_medians(_load_features(spark, data_dir))


def category_encoding_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose one-hot or index encoding for each categorical feature based on its cardinality."""
    return encoding.encoding_plan(
        encoding.category_counts(load(spark, data_dir, "order_lines"))
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature by descending frequency."""
    return encoding.category_index(
        encoding.category_counts(load(spark, data_dir, "order_lines"))
    )


def feature_slot_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature vector slot's name and the standard deviation used to scale it."""
    return encoding.slot_scales(_load_features(spark, data_dir))


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed, encoded and scaled classifier input vector for each order line."""
    return encoding.scaled_vectors(_load_features(spark, data_dir))
