"""Monitoring queries on the live service's input events and stored outputs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs import monitor
from latecast.operators import dashboard, drift, feed, health, predictions
from latecast.session import new_work_dir
from latecast.sources.tables import load, get_table_path

# Default as-of timestamp and lookback period for the health queries.
AS_OF = datetime(2025, 4, 2, 12)
HISTORY_SPAN = timedelta(days=2)


def _load_service_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "stream_predictions"), load(
        spark, data_dir, "risk_window_log"
    )


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent stored predictions."""
    return predictions.latest(load(spark, data_dir, "stream_predictions"))


def prediction_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored prediction with its risk tier."""
    return predictions.risk_tiers(load(spark, data_dir, "stream_predictions"))


def order_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders in the 'monitor' or 'act' tier, with their order amounts."""
    return predictions.order_watchlist(load(spark, data_dir, "stream_predictions"))


def conflicting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose predictions have conflicting risk tiers, with the latest tier."""
    return predictions.find_tier_conflicts(load(spark, data_dir, "stream_predictions"))


def batch_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicated batches in the prediction sink."""
    return predictions.audit_batches(load(spark, data_dir, "stream_predictions"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three dashboard panels: recent windows, latest window by market, and trend."""
    return dashboard.build_panels(load(spark, data_dir, "risk_window_log"))


def latest_window_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current mean risk per market in the latest window."""
    return dashboard.latest_window(load(spark, data_dir, "risk_window_log"))


def risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean predicted risk across markets for every window in the log."""
    return dashboard.risk_trend(load(spark, data_dir, "risk_window_log"))


def health_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish and return the health report. An empty aggregate log logs an error, not raising."""
    return monitor.report_health(
        spark,
        predictions=get_table_path(data_dir, "stream_predictions"),
        window_log=get_table_path(data_dir, "risk_window_log"),
        output=new_work_dir(spark, "health"),
        as_of=as_of,
        fail_on_empty_log=False,
    )


def market_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check each market for stale predictions or aggregates that the overall status can hide."""
    return health.market_health(*_load_service_tables(spark, data_dir), as_of)


def health_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Recompute the last two days of health checks at ten-minute intervals to find outages."""
    start_time = as_of - HISTORY_SPAN + health.CHECK_INTERVAL
    return health.health_history(
        *_load_service_tables(spark, data_dir), start_time, as_of
    )


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event arrival lag quantiles per market, for tuning the windows' allowed lateness."""
    return feed.lag_quantiles(load(spark, data_dir, "order_events"))


def event_resend_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long duplicate events keep arriving, for sizing the deduplication window."""
    return feed.resend_delays(load(spark, data_dir, "order_events"))


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and types that producers send, to detect added or changed fields."""
    return feed.schema_drift(load(spark, data_dir, "order_events"))


def event_ratio_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose discount ratio differs from the value that training would compute."""
    return feed.find_ratio_mismatches(load(spark, data_dir, "order_events"))


def unseen_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of scored events with category values unseen in the order history."""
    scored_df = load(spark, data_dir, "stream_predictions")
    return drift.unseen_categories(scored_df, load(spark, data_dir, "order_lines"))


def numeric_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift between scored events and the order history."""
    scored_df = load(spark, data_dir, "stream_predictions")
    return drift.numeric_drift(scored_df, load(spark, data_dir, "order_lines"))
