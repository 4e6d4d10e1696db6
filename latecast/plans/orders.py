"""Queries that derive per-line metrics from the order history and audit its data quality."""

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs import explore
from latecast.operators import audits, features, sampling
from latecast.session import new_work_dir
from latecast.sources.tables import load, get_table_path


def safe_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table: the label and the 17 features known at order time."""
    order_lines_path = get_table_path(data_dir, "order_lines")
    return explore.build_feature_table(
        spark, order_lines_path, new_work_dir(spark, "features")
    )


def outcome_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute timestamps, shipping delay and profit margin per line, for reporting only."""
    return features.outcome_features(load(spark, data_dir, "order_lines"))


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross and net amounts, profit ratio and normalized discount rates per line."""
    return features.line_amounts(load(spark, data_dir, "order_lines"))


def complete_case_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines with no missing values in the prototype model's columns."""
    return features.select_complete_cases(load(spark, data_dir, "order_lines"))


def validation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 100-row sample, without PII columns, for quick validation runs."""
    return sampling.select_validation_sample(load(spark, data_dir, "order_lines"))


def order_time_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-null order and shipping timestamps that fail to parse."""
    return audits.find_unparseable_times(load(spark, data_dir, "order_lines"))


def shipped_before_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid order lines whose shipping time precedes their order time."""
    return audits.find_shipped_before_ordered(load(spark, data_dir, "order_lines"))


def discount_rate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose stored discount rate differs from discount divided by price."""
    order_lines_path = get_table_path(data_dir, "order_lines")
    return explore.audit_discount_rates(
        spark, order_lines_path, new_work_dir(spark, "discounts")
    )


def discount_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discount rate mismatches by cause, separating storage conventions from real errors."""
    return audits.reconcile_discounts(load(spark, data_dir, "order_lines"))


def delivery_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per delivery status and check that their labels are consistent with it."""
    return audits.audit_delivery_status(load(spark, data_dir, "order_lines"))


def domain_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category values that are not among the documented allowed values."""
    allowed_values_df = load(spark, data_dir, "allowed_values")
    return audits.find_undocumented_values(
        load(spark, data_dir, "order_lines"), allowed_values_df
    )
