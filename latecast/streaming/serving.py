"""Streaming jobs that maintain deduplicated, up-to-date tables for downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latecast.functions.times import parse_iso_time
from latecast.operators.dashboard import STATE_KEY, STATE_ORDER, window_states
from latecast.schemas import FEATURE_TYPES
from latecast.sources.keyed_table import KeyedTable
from latecast.sources.tables import Location
from latecast.streaming.copies import deduplicate_stream
from latecast.streaming.runner import Stream, StreamRun, run_streams
from latecast.streaming.sinks import write_batch

_SERVED_COLUMNS = {
    "message_id": "bigint",
    "order_item_id": "bigint",
    **FEATURE_TYPES,
    "prediction": "double",
    "late_prob": "double",
    "event_time": "timestamp_ntz",
    "ingest_batch_id": "bigint",
}
SERVED_PREDICTIONS_SCHEMA = _SERVED_COLUMNS | {"sink_batch_id": "bigint"}

WINDOW_STATES_SCHEMA = {
    "window_start": "timestamp_ntz",
    "market": "string",
    "window_end": "timestamp_ntz",
    "avg_late_prob": "double",
    "event_count": "bigint",
    "batch_id": "bigint",
    "log_id": "bigint",
}


def deliver_predictions(
    predictions: DataFrame, table: Location, run: StreamRun
) -> None:
    """Write deduplicated predictions, with ``sink_batch_id``, to a directory or database table."""
    timestamped = predictions.withColumn("event_time", parse_iso_time("event_ts"))
    deduped = deduplicate_stream(timestamped.selectExpr(*_SERVED_COLUMNS), "message_id")
    write = partial(
        write_batch, table=table, key="message_id", id_column="sink_batch_id"
    )
    stream = Stream(
        "delivery", deduped.writeStream.foreachBatch(write), table, state_on_disk=True
    )
    run_streams(predictions.sparkSession, run, stream)


def get_window_state_table(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(spark, table, WINDOW_STATES_SCHEMA, STATE_KEY, STATE_ORDER)


def read_window_states(spark: SparkSession, table: str) -> DataFrame:
    """Return the latest state for each window and market."""
    return get_window_state_table(spark, table).read()


def upsert_window_states(log_rows: DataFrame, table: str) -> None:
    """Upsert aggregate log rows into the window state table, writing only the changes.

    The latest version of each window is kept, so the upsert is idempotent and order-independent.
    """
    get_window_state_table(log_rows.sparkSession, table).upsert(window_states(log_rows))


def maintain_window_states(log: DataFrame, table: str, run: StreamRun) -> None:
    """Stream the aggregate log into ``table``, keeping the latest row per window and market."""
    writer = log.writeStream.foreachBatch(
        lambda batch, _: upsert_window_states(batch, table)
    )
    run_streams(log.sparkSession, run, Stream("window_states", writer))
