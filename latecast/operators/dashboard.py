"""Dashboard views of the aggregate log, where each batch appends a total per updated window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from latecast.functions.times import format_iso_time, parse_iso_time
from latecast.operators.frames import get_latest_per_key, with_column_once

# Maximum number of window states to load, and to list in the 'recent' panel.
MAX_LOADED_STATES = 500
MAX_RECENT_STATES = 50

STATE_KEY = ("window_start", "market")
STATE_ORDER = ("batch_id", "log_id")


def window_states(log_df: DataFrame) -> DataFrame:
    """Return the latest version per window and market, with window bounds parsed as timestamps.

    Versions are running totals, so each supersedes the previous one and they must never be summed.
    Rows with a null or unparseable ``window_start`` are dropped.
    """
    versions = (
        with_column_once(log_df, "window_start", parse_iso_time("window_start"))
        .filter(isnotnull("window_start"))
        .select(*STATE_KEY, "window_end", "avg_late_prob", "event_count", *STATE_ORDER)
    )
    latest_versions = get_latest_per_key(versions, STATE_KEY, STATE_ORDER)
    return latest_versions.withColumn("window_end", parse_iso_time("window_end"))


def _get_latest_window_states(log_df: DataFrame, n_windows: int) -> DataFrame:
    """Return ``window_states`` for the latest ``n_windows`` windows without sorting the full log."""
    window_starts = log_df.select(
        parse_iso_time("window_start").alias("start")
    ).distinct()
    latest_starts = window_starts.orderBy(desc_nulls_last("start")).limit(n_windows)
    cutoff_iso = latest_starts.select(format_iso_time(F.min("start"))).scalar()
    # Valid ISO timestamps sort lexicographically, so older windows are filtered out in the scan.
    return window_states(log_df.filter(col("window_start") >= cutoff_iso))


def latest_window(log_df: DataFrame) -> DataFrame:
    """Return the current state of each market in the latest window."""
    states = _get_latest_window_states(log_df, 1)
    return states.select(
        "market", "window_start", "avg_late_prob", "event_count", "batch_id"
    )


def risk_trend(log_df: DataFrame) -> DataFrame:
    """Compute each window's mean risk across markets, both unweighted and event-weighted."""
    total_events = F.sum("event_count")
    weighted_risk_sum = F.sum(col("avg_late_prob") * col("event_count"))
    return (
        window_states(log_df)
        .groupBy("window_start")
        .agg(
            count("*").alias("n_markets"),
            total_events.alias("event_count"),
            avg("avg_late_prob").alias("mean_of_markets"),
            try_divide(weighted_risk_sum, total_events).alias("weighted_mean"),
        )
    )


def build_panels(
    log_df: DataFrame,
    max_states: int = MAX_LOADED_STATES,
    max_recent: int = MAX_RECENT_STATES,
) -> DataFrame:
    """Build the 'recent', 'latest' and 'trend' panels from the latest ``max_states`` window states.

    The states are loaded once and unpivoted into rows for all three panels, so the panels always
    show a consistent snapshot.
    """
    sort_order = [desc("window_start"), asc_nulls_last("market")]
    by_recency = Window.orderBy(*sort_order)
    by_window_start = Window.partitionBy("window_start")
    states = (
        _get_latest_window_states(log_df, max_states)
        .orderBy(*sort_order)
        .limit(max_states)
        .withColumns(
            {
                "recent": row_number().over(by_recency) <= max_recent,
                "latest": first("window_start").over(by_recency) == col("window_start"),
                "trend": row_number().over(by_window_start.orderBy("market")) == 1,
                "mean_of_markets": avg("avg_late_prob").over(by_window_start),
            }
        )
    )
    columns = ["window_start", "window_end", "market", "avg_late_prob", "event_count"]
    panel_rows = states.unpivot(
        [*columns, "mean_of_markets"], ["recent", "latest", "trend"], "panel", "shown"
    ).filter("shown")
    is_market_level = col("panel") != "trend"
    return panel_rows.select(
        "panel",
        "window_start",
        when(is_market_level, col("window_end")).alias("window_end"),
        when(is_market_level, col("market")).alias("market"),
        when(is_market_level, col("avg_late_prob"))
        .otherwise(col("mean_of_markets"))
        .alias("avg_late_prob"),
        when(is_market_level, col("event_count")).alias("event_count"),
    )
