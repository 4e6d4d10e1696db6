"""Aggregate a stream of scored events into mean predicted risk per minute and market."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    window,
    xxhash64,
)

from latecast.functions.times import (
    from_instant,
    format_iso_time,
    parse_iso_time,
    to_instant,
)
from latecast.operators.frames import with_column_once
from latecast.sources.tables import Location
from latecast.streaming.progress import observe_late_rows
from latecast.streaming.runner import Stream, StreamRun, run_streams
from latecast.streaming.sinks import build_parquet_writer, write_batch

WINDOW_SECONDS = 60
ALLOWED_LATENESS = "10 minutes"

MARKET_WINDOWS = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "market": "string",
    "avg_late_prob": "double",
    "event_count": "bigint",
}


def aggregate_market_windows(
    predictions: DataFrame, lateness: str | None = None
) -> DataFrame:
    """Average batch or streaming scores per event-time window and market.

    Rows without a parseable timestamp are dropped. Without ``lateness``, all late rows are counted
    and state grows by one entry per minute and market. With it, windows behind the watermark are
    evicted from state and their late rows are dropped.
    """
    instant = to_instant(parse_iso_time("event_ts"))
    events = with_column_once(predictions, "event_instant", instant).dropna(
        subset="event_instant"
    )
    events = events.select("event_instant", "market", "late_prob")
    if lateness is not None:
        window_index = floor(unix_seconds("event_instant") / WINDOW_SECONDS)
        window_end = timestamp_seconds((window_index + 1) * WINDOW_SECONDS)
        events = observe_late_rows(events, window_end).withWatermark(
            "event_instant", lateness
        )
    return (
        events.groupBy(window("event_instant", f"{WINDOW_SECONDS} seconds"), "market")
        .agg(avg("late_prob").alias("avg_late_prob"), count("*").alias("event_count"))
        .withColumn("window_start", from_instant(col("window.start")))
        .withColumn("window_end", from_instant(col("window.end")))
        .select(*MARKET_WINDOWS)
    )


def _to_log_rows(updates: DataFrame, batch_id: int) -> DataFrame:
    return updates.withColumns(
        {
            "log_id": xxhash64(lit(batch_id), "window_start", "market"),
            "window_start": format_iso_time(col("window_start")),
            "window_end": format_iso_time(col("window_end")),
        }
    )


def build_window_log_stream(
    predictions: DataFrame, log: Location, lateness: str | None = None
) -> Stream:
    """Build a query that logs each batch's updated windows in the ``risk_window_log`` schema."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        write_batch(_to_log_rows(updates, batch_id), batch_id, log, key="log_id")

    writer = aggregate_market_windows(predictions, lateness).writeStream.outputMode(
        "update"
    )
    return Stream("window_updates", writer.foreachBatch(process_batch), log)


def publish_window_updates(
    predictions: DataFrame, log: Location, run: StreamRun, lateness: str | None = None
) -> None:
    """Maintain running averages and log every update; ``window_states`` selects the latest ones."""
    run_streams(
        predictions.sparkSession,
        run,
        build_window_log_stream(predictions, log, lateness),
    )


def publish_closed_windows(
    predictions: DataFrame, table: str, run: StreamRun, lateness: str = ALLOWED_LATENESS
) -> None:
    """Append each window once, after ``lateness`` has passed, and evict it to keep state bounded.

    Rows that arrive later are dropped. Configure a progress log on ``run`` to track how many.
    """
    writer = build_parquet_writer(
        aggregate_market_windows(predictions, lateness), table
    )
    run_streams(predictions.sparkSession, run, Stream("closed_windows", writer, table))
