"""Scheduled monitoring jobs: health report, dashboard tables and drift report."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from latecast.errors import UnhealthyServiceError
from latecast.jobs.ingest import read_order_lines
from latecast.operators import dashboard, drift, health
from latecast.schemas import RISK_WINDOW_LOG, STREAM_PREDICTIONS
from latecast.sources.tables import Location, read_table, write_reports, write_table

logger = logging.getLogger(__name__)


def report_health(
    spark: SparkSession,
    predictions: Location,
    window_log: Location,
    output: str,
    as_of: datetime | None = None,
    fail_on_empty_log: bool = True,
) -> DataFrame:
    """Check the freshness of predictions and aggregates, and publish the result as nested JSON.

    ``as_of`` is a UTC timestamp and defaults to now. Each ``as_of`` has its own directory, where a
    retry supersedes the earlier report. An empty aggregate log is logged as an error and, if
    ``fail_on_empty_log`` is set, raises ``UnhealthyServiceError`` after the report is written.
    """
    as_of = as_of or datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    health_df = health.service_health(
        read_table(spark, predictions, STREAM_PREDICTIONS),
        read_table(spark, window_log, RISK_WINDOW_LOG),
        as_of,
    )
    report_df = write_table(health_df, f"{output}/{as_of:%Y%m%dT%H%M%S}", "json")
    metrics = report_df.first()
    if metrics.predictions.recent_predictions == 0:
        logger.warning("No prediction is recent as of %s.", as_of)
    if metrics.aggregates.total_aggregates == 0:
        error_message = f"The aggregate log {window_log} is empty."
        logger.error(error_message)
        if fail_on_empty_log:
            raise UnhealthyServiceError(error_message)
    return report_df


def refresh_dashboard(
    spark: SparkSession, window_log: Location, output: str
) -> DataFrame:
    """Publish the data for the three dashboard panels."""
    return write_table(
        dashboard.build_panels(read_table(spark, window_log, RISK_WINDOW_LOG)), output
    )


def report_drift(
    spark: SparkSession, predictions: Location, order_lines: str, output: str
) -> dict[str, DataFrame]:
    """Report unseen categories and numeric drift in scored events relative to the order history."""
    predictions_df = read_table(spark, predictions, STREAM_PREDICTIONS)
    history_df = read_order_lines(spark, order_lines)
    reports = {
        "categories": drift.unseen_categories(predictions_df, history_df),
        "numbers": drift.numeric_drift(predictions_df, history_df),
    }
    return write_reports(reports, output)
