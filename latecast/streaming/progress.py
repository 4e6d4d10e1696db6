"""Log the progress metrics of every micro-batch of a streaming job to a table."""

import json
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, lit, to_json, unix_millis
from pyspark.sql.streaming.listener import StreamingQueryProgress

from latecast.functions.times import EPOCH
from latecast.operators.frames import create_literal_df, get_latest_per_key
from latecast.sources.batch_table import BatchTable
from latecast.sources.tables import read_table
from latecast.streaming.sinks import append_batch

logger = logging.getLogger(__name__)

# Row counts are exact for batches with up to 75% of this many distinct window end times.
_TRACKED_WINDOW_ENDS = 2**19
_WINDOW_ENDS = "window_ends"

PROGRESS_LOG_SCHEMA = {
    "stream": "string",
    "run_id": "string",
    "batch_id": "bigint",
    "started_at": "timestamp_ntz",
    "rows_read": "bigint",
    "rows_per_second": "double",
    "duration_ms": "bigint",
    "state_rows": "bigint",
    "state_bytes": "bigint",
    "dropped_late_rows": "bigint",
    "watermark": "timestamp_ntz",
}


def _parse_utc(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text.removesuffix("Z")) if text else None


def observe_late_rows(df: DataFrame, window_end: Column) -> DataFrame:
    """Observe each batch's row count per window end so that the progress log can count late rows.

    Spark's built-in metric counts dropped rows only after they have been aggregated per window.
    """
    limit = lit(_TRACKED_WINDOW_ENDS)
    counts = call_function("approx_top_k", unix_millis(window_end), limit, limit)
    return df.observe(_WINDOW_ENDS, to_json(counts).alias("counts"))


def _count_dropped_rows(progress: StreamingQueryProgress) -> int:
    """Count the rows in a batch whose window ended at or before the batch's watermark."""
    metrics = progress.observedMetrics.get(_WINDOW_ENDS)
    if metrics is None:
        return 0
    watermark_ms = (_parse_utc(progress.eventTime["watermark"]) - EPOCH) // timedelta(
        milliseconds=1
    )
    return sum(
        entry["count"]
        for entry in json.loads(metrics.counts)
        if entry["item"] <= watermark_ms
    )


def _progress_to_row(stream_name: str, progress: StreamingQueryProgress) -> tuple:
    return (
        stream_name,
        str(progress.runId),
        progress.batchId,
        _parse_utc(progress.timestamp),
        progress.numInputRows,
        progress.processedRowsPerSecond,
        progress.batchDuration,
        sum(state.numRowsTotal for state in progress.stateOperators),
        sum(state.memoryUsedBytes for state in progress.stateOperators),
        _count_dropped_rows(progress),
        _parse_utc(progress.eventTime.get("watermark")),
    )


def record_progress(
    spark: SparkSession,
    log_dir: str,
    stream_name: str,
    batches: Sequence[StreamingQueryProgress],
) -> None:
    """Append the metrics of completed batches to the progress log in ``log_dir``."""
    if n_dropped := sum(map(_count_dropped_rows, batches)):
        logger.warning("Stream %s dropped %d late rows.", stream_name, n_dropped)
    progress_df = create_literal_df(
        spark,
        [_progress_to_row(stream_name, batch) for batch in batches],
        PROGRESS_LOG_SCHEMA,
    )
    append_batch(
        progress_df.coalesce(1),
        BatchTable(spark, log_dir).next_id(),
        log_dir,
        "log_batch_id",
    )


def read_progress(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return one row per logged batch. For retried batches, keep the attempt with the most rows."""
    attempts_df = read_table(spark, log_dir, PROGRESS_LOG_SCHEMA)
    # A sink may skip an already committed batch, in which case that attempt reads no rows.
    order_by = ["rows_read", "started_at"]
    return get_latest_per_key(attempts_df, ["stream", "batch_id"], order_by).select(
        *PROGRESS_LOG_SCHEMA
    )
