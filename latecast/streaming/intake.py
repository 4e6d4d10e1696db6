"""Ingestion jobs for the raw message stream: parse, quarantine, archive and deduplicate.

``messages`` is a streaming DataFrame with the schema of the ``order_events`` table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from latecast.schemas import EVENT_FIELDS, ORDER_EVENTS, TIME_FEATURES
from latecast.session import cached
from latecast.sources.event_json import (
    event_dedup_key,
    parse_events,
    filter_invalid_events,
    filter_valid_events,
)
from latecast.streaming.copies import BoundedDedupSink, deduplicate_stream
from latecast.streaming.runner import Stream, StreamRun, run_streams
from latecast.streaming.sinks import append_batch, build_parquet_writer

EVENT_FEATURES_SCHEMA = {
    "message_id": "bigint",
    "order_item_id": "bigint",
    "event_time": "timestamp_ntz",
    **{column: dtype for _, column, dtype in EVENT_FIELDS if column != "event_ts"},
    **dict.fromkeys(TIME_FEATURES, "int"),
    "has_type_error": "boolean",
}
QUARANTINE_SCHEMA = ORDER_EVENTS | {"reason": "string", "batch_id": "bigint"}
ARCHIVE_SCHEMA = ORDER_EVENTS | {"archive_date": "date"}
UNIQUE_EVENTS_SCHEMA = ORDER_EVENTS | {"event_time": "timestamp_ntz"}


def extract_features(messages: DataFrame, table: str, run: StreamRun) -> None:
    """Append the typed model features of every valid message to ``table``."""
    features_df = filter_valid_events(parse_events(messages)).selectExpr(
        *EVENT_FEATURES_SCHEMA
    )
    run_streams(
        messages.sparkSession,
        run,
        Stream("features", build_parquet_writer(features_df, table), table),
    )


def quarantine_invalid_messages(
    messages: DataFrame, accepted_table: str, quarantine_table: str, run: StreamRun
) -> None:
    """Route each message to ``accepted_table`` or, with a rejection reason, ``quarantine_table``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            append_batch(filter_invalid_events(batch), batch_id, quarantine_table)
            append_batch(filter_valid_events(batch), batch_id, accepted_table)

    validated_df = parse_events(messages, columns=()).select(*ORDER_EVENTS, "reason")
    writer = validated_df.writeStream.foreachBatch(write_batch)
    stream = Stream(
        "quarantine", writer, quarantine_table, side_outputs=[accepted_table]
    )
    run_streams(messages.sparkSession, run, stream)


def archive_messages(messages: DataFrame, table: str, run: StreamRun) -> None:
    """Archive every raw message, partitioned by event date or, if missing, by arrival date."""
    archive_date = coalesce("event_time", "received_at").cast("date")
    archive_df = parse_events(messages, columns=()).select(
        *ORDER_EVENTS, archive_date.alias("archive_date")
    )
    writer = build_parquet_writer(archive_df, table).partitionBy("archive_date")
    run_streams(messages.sparkSession, run, Stream("archive", writer, table))


def suppress_resent(
    messages: DataFrame, table: str, run: StreamRun, horizon: str | None = None
) -> None:
    """Append valid events to ``table``, deduplicated on order line key and exact payload.

    The table can be the source of the live scoring job. Keys are retained indefinitely or, to avoid
    state growth, for an arrival-time ``horizon`` such as '12 hours'; use ``feed.resend_delays`` to
    choose one. In both modes a new event is kept, however far out of order it is read.
    """
    events = filter_valid_events(parse_events(messages, columns=()))
    keyed_df = events.select(*UNIQUE_EVENTS_SCHEMA, event_dedup_key().alias("identity"))
    if horizon is None:
        writer = build_parquet_writer(
            deduplicate_stream(keyed_df, "identity").drop("identity"), table
        )
    else:
        sink = BoundedDedupSink(
            table, dict(keyed_df.dtypes), "identity", "received_at", horizon
        )
        writer = keyed_df.writeStream.foreachBatch(sink)
    stream = Stream("deduplication", writer, table, state_on_disk=True)
    run_streams(messages.sparkSession, run, stream)
