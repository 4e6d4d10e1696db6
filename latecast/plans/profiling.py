"""Queries that profile the order history before modelling."""

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs import explore
from latecast.operators import lateness, profiles
from latecast.session import new_work_dir
from latecast.sources.tables import load, get_table_path


def order_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training data profile: size, class balance, nulls, correlations, late rates."""
    order_lines_path = get_table_path(data_dir, "order_lines")
    return explore.profile_training_data(
        spark, order_lines_path, new_work_dir(spark, "profile")
    )


def outcome_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full table profile: nulls, class balance, shipping delay and profit."""
    order_lines_path = get_table_path(data_dir, "order_lines")
    return explore.profile_outcomes(
        spark, order_lines_path, new_work_dir(spark, "profile")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of order lines for each label value."""
    return lateness.class_balance(load(spark, data_dir, "order_lines"))


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all columns by their number of missing values."""
    return profiles.column_null_counts(load(spark, data_dir, "order_lines"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max for the numeric features and outcome measures."""
    return profiles.numeric_summary(load(spark, data_dir, "order_lines"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and the label over the full history."""
    return profiles.compute_correlation_matrix(load(spark, data_dir, "order_lines"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each candidate categorical or key column."""
    return profiles.column_cardinalities(load(spark, data_dir, "order_lines"))


def late_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each categorical feature by late rate."""
    return lateness.late_rate_by_category(load(spark, data_dir, "order_lines"))


def late_rate_by_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate by order hour, day of week and month."""
    return lateness.late_rate_by_order_time(load(spark, data_dir, "order_lines"))


def late_rate_by_value_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate per decile of discount, order value, margin and quantity."""
    return lateness.late_rate_by_value_band(load(spark, data_dir, "order_lines"))


def late_rate_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's late rate and the sales amount affected by late deliveries."""
    return lateness.late_rate_by_customer(load(spark, data_dir, "order_lines"))


def shipping_promise_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shipping mode's SLA breach rate and an achievable SLA in days."""
    return lateness.shipping_sla_compliance(load(spark, data_dir, "order_lines"))


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric column to detect target leakage."""
    return lateness.screen_for_leakage(load(spark, data_dir, "order_lines"))
