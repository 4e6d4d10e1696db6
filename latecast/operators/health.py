"""Freshness checks for predictions and aggregates: current, per market and historical.

All stored rows are counted, including duplicates and superseded window versions. The two tables are
unioned and counted in one aggregation to avoid a join.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    make_dt_interval,
    struct,
    when,
)

from latecast.functions.numbers import sum_or_zero
from latecast.functions.times import parse_iso_time, seconds_between, time_literal

# Freshness thresholds for predictions and aggregates, and the health check interval.
PREDICTION_FRESHNESS = timedelta(minutes=5)
AGGREGATE_FRESHNESS = timedelta(minutes=10)
CHECK_INTERVAL = timedelta(minutes=10)

HEALTHY, DEGRADED = "HEALTHY", "DEGRADED"
NO_TIMESTAMP = "N/A"


def _health_status() -> Column:
    is_healthy = expr("recent_predictions > 0 AND total_aggregates > 0")
    return when(is_healthy, HEALTHY).otherwise(DEGRADED).alias("status")


def _min_time_prefilter(column: str, min_time: datetime) -> Column:
    """Build a cheap ISO string filter that keeps all valid timestamps at or after ``min_time``."""
    return col(column) >= min_time.isoformat(timespec="seconds")


def _count_activity(
    predictions: DataFrame, log: DataFrame, as_of: datetime, *group_by: str
) -> DataFrame:
    """Count recent and total rows per group. Timestamps after ``as_of`` also count as recent."""
    min_window_start = as_of - AGGREGATE_FRESHNESS
    is_recent_window = _min_time_prefilter("window_start", min_window_start) & (
        parse_iso_time("window_start") >= time_literal(min_window_start)
    )
    events = predictions.select(
        *group_by, "event_ts", parse_iso_time("event_ts").alias("event_time")
    )
    windows = log.select(
        *group_by, coalesce(is_recent_window, lit(False)).alias("recent_window")
    )
    is_recent_event = col("event_time") > time_literal(as_of - PREDICTION_FRESHNESS)
    return (
        events.unionByName(windows, allowMissingColumns=True)
        .groupBy(*group_by)
        .agg(
            count_if(is_recent_event).alias("recent_predictions"),
            F.max("event_time").alias("latest_event_time"),
            F.max(when(is_recent_event, col("event_ts"))).alias("latest_timestamp"),
            count("recent_window").alias("total_aggregates"),
            count_if("recent_window").alias("recent_aggregates"),
        )
    )


def service_health(
    predictions: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one nested status row: healthy if a recent prediction and any aggregate exist."""
    candidates = predictions.filter(
        _min_time_prefilter("event_ts", as_of - PREDICTION_FRESHNESS)
    )
    latest = coalesce("latest_timestamp", lit(NO_TIMESTAMP)).alias("latest_timestamp")
    return _count_activity(candidates, log, as_of).select(
        time_literal(as_of).alias("as_of"),
        _health_status(),
        struct("recent_predictions", latest).alias("predictions"),
        struct("total_aggregates", "recent_aggregates").alias("aggregates"),
    )


def market_health(predictions: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Run the health check for each market in either table to detect stale markets."""
    return _count_activity(predictions, log, as_of, "market").select(
        "market",
        _health_status(),
        "recent_predictions",
        "latest_event_time",
        "total_aggregates",
        "recent_aggregates",
    )


def _compute_count_deltas(
    df: DataFrame, first_check: Column, expiry: Column, recent: str, total: str
) -> DataFrame:
    """Compute the deltas of the ``recent`` and ``total`` row counts at each ``check_no``.

    A row increments both counts at ``first_check`` and decrements the recent count at ``expiry``.
    """
    intervals = df.groupBy(first_check.alias("seen"), expiry.alias("expired")).agg(
        count("time").alias("n")
    )
    return intervals.selectExpr(
        f"stack(2, bigint(seen), n, n, bigint(expired), -n, 0L) AS (check_no, {recent}, {total})"
    )


def health_history(
    predictions: DataFrame,
    log: DataFrame,
    start: datetime,
    end: datetime,
    interval: timedelta = CHECK_INTERVAL,
) -> DataFrame:
    """Compute health checks from ``start`` to ``end``, each ignoring rows timestamped after it.

    Running totals of the deltas between consecutive checks avoid a range join.
    """
    step_seconds = int(interval.total_seconds())
    n_checks = (end - start) // interval + 1

    def check_offset_at_age(age: timedelta) -> Column:
        return seconds_between(time_literal(start - age), col("time")) / step_seconds

    first_check = ceil(check_offset_at_age(timedelta(0)))
    candidates = predictions.filter(
        _min_time_prefilter("event_ts", start - PREDICTION_FRESHNESS)
    )
    # The freshness threshold is exclusive for predictions and inclusive for aggregates.
    prediction_deltas = _compute_count_deltas(
        candidates.select(parse_iso_time("event_ts").alias("time")),
        first_check,
        expiry=ceil(check_offset_at_age(PREDICTION_FRESHNESS)),
        recent="recent_predictions",
        total="total_predictions",
    )
    aggregate_deltas = _compute_count_deltas(
        log.select(parse_iso_time("window_start").alias("time")),
        first_check,
        expiry=floor(check_offset_at_age(AGGREGATE_FRESHNESS)) + 1,
        recent="recent_aggregates",
        total="total_aggregates",
    )
    count_cols = ("recent_predictions", "total_aggregates", "recent_aggregates")
    per_check = (
        log.sparkSession.range(n_checks, numPartitions=1)
        .toDF("check_no")
        .unionByName(prediction_deltas, allowMissingColumns=True)
        .unionByName(aggregate_deltas, allowMissingColumns=True)
        .groupBy(greatest("check_no", lit(0)).alias("check_no"))
        .agg(*(sum_or_zero(column).alias(column) for column in count_cols))
        .filter(col("check_no") < n_checks)
    )
    # This unpartitioned window has only one row per check.
    window = Window.orderBy("check_no")
    as_of = time_literal(start) + make_dt_interval(secs=col("check_no") * step_seconds)
    totals = per_check.withColumns(
        {column: F.sum(column).over(window) for column in count_cols}
    )
    return totals.select(as_of.alias("as_of"), _health_status(), *count_cols)
