"""Jobs that profile and audit the order history and build the training table from it."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs.ingest import read_order_lines
from latecast.operators import audits, profiles
from latecast.operators.features import select_safe_features
from latecast.schemas import SAFE_FEATURES
from latecast.sources.tables import write_table

logger = logging.getLogger(__name__)


def profile_training_data(
    spark: SparkSession, order_lines: str, output: str
) -> DataFrame:
    """Write a report of size, class balance, nulls, label correlations and late rates."""
    return write_table(
        profiles.build_training_profile(read_order_lines(spark, order_lines)), output
    )


def profile_outcomes(spark: SparkSession, order_lines: str, output: str) -> DataFrame:
    """Write a report of nulls, class balance, shipping delay and profit."""
    return write_table(
        profiles.build_outcome_profile(read_order_lines(spark, order_lines)), output
    )


def build_feature_table(
    spark: SparkSession,
    order_lines: str,
    output: str,
    features: Sequence[str] = SAFE_FEATURES,
) -> DataFrame:
    """Write each order line's label and features, rejecting outcome and PII columns as features."""
    return write_table(
        select_safe_features(read_order_lines(spark, order_lines), features), output
    )


def audit_discount_rates(
    spark: SparkSession, order_lines: str, output: str
) -> DataFrame:
    """Write and count the order lines whose stored discount rate differs from discount / price."""
    lines_df = read_order_lines(spark, order_lines)
    mismatches_df = write_table(audits.find_discount_rate_mismatches(lines_df), output)
    logger.info(
        "%d lines store another rate than discount over price.", mismatches_df.count()
    )
    return mismatches_df
