"""Streaming jobs that read from a source location.

A message source is a table with the ``order_events`` schema to which new files are appended or,
with ``json_lines``, a directory of text files with one event per line. ``kafka:<file>`` names a
JSON file of options for Spark's Kafka source. For any other source, pass its DataFrame to the
functions in ``latecast.streaming``.
"""

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs.ingest import read_order_lines
from latecast.schemas import (
    DELIVERY_OUTCOMES,
    ORDER_EVENTS,
    RISK_WINDOW_LOG,
    STREAM_PREDICTIONS,
)
from latecast.sources.database import DatabaseTable
from latecast.sources.messages import stream_json_lines, stream_kafka
from latecast.sources.tables import Location, stream_table
from latecast.streaming import (
    intake,
    live,
    monitors,
    serving,
    settlement,
    upgrade,
    windows,
)
from latecast.streaming.runner import StreamRun

KAFKA_PREFIX = "kafka:"


def _read_message_stream(
    spark: SparkSession, source: str, json_lines: bool
) -> DataFrame:
    if source.startswith(KAFKA_PREFIX):
        return stream_kafka(
            spark, json.loads(Path(source.removeprefix(KAFKA_PREFIX)).read_text())
        )
    if json_lines:
        return stream_json_lines(spark, source)
    return stream_table(spark, source, ORDER_EVENTS)


def score_live(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str,
    run: StreamRun,
    json_lines: bool = False,
    lateness: str | None = None,
    database_predictions: DatabaseTable | None = None,
    database_window_log: DatabaseTable | None = None,
) -> None:
    """Score order events, quarantine invalid ones, and log the mean risk per minute and market."""
    messages_df = _read_message_stream(spark, source, json_lines)
    tables = live.LiveTables(output, database_predictions, database_window_log)
    live.run_live_job(messages_df, model_folder, tables, run, lateness)


def upgrade_events(
    spark: SparkSession,
    source: str,
    order_lines: str,
    output: str,
    run: StreamRun,
    json_lines: bool = False,
) -> None:
    """Migrate messages from other schemas to the current event schema used by the live job."""
    messages_df = _read_message_stream(spark, source, json_lines)
    upgrade.upgrade_messages(
        messages_df, read_order_lines(spark, order_lines), output, run
    )


def settle_predictions(
    spark: SparkSession, predictions: str, outcomes: str, ledger: str, run: StreamRun
) -> DataFrame:
    """Reconcile each prediction with its outcome, however late it arrives, and report accuracy."""
    predictions_df = stream_table(spark, predictions, STREAM_PREDICTIONS)
    outcomes_df = stream_table(spark, outcomes, DELIVERY_OUTCOMES)
    return settlement.reconcile_predictions(
        predictions_df, outcomes_df, settlement.Ledger(spark, ledger), run
    )


def extract_event_features(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    json_lines: bool = False,
) -> None:
    """Write the typed model features of every valid message."""
    intake.extract_features(
        _read_message_stream(spark, source, json_lines), output, run
    )


def quarantine_events(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    json_lines: bool = False,
) -> None:
    """Route valid messages to an accepted table and invalid ones to a quarantine table."""
    messages_df = _read_message_stream(spark, source, json_lines)
    intake.quarantine_invalid_messages(
        messages_df, f"{output}/accepted", f"{output}/quarantine", run
    )


def archive_events(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    json_lines: bool = False,
) -> None:
    """Archive all raw messages, partitioned by day."""
    intake.archive_messages(
        _read_message_stream(spark, source, json_lines), output, run
    )


def deduplicate_events(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    horizon: str | None = None,
) -> None:
    """Emit each valid event once, dropping resent duplicates."""
    intake.suppress_resent(
        _read_message_stream(spark, source, json_lines=False), output, run, horizon
    )


def monitor_lag(
    spark: SparkSession,
    source: str,
    output: str,
    run: StreamRun,
    json_lines: bool = False,
) -> None:
    """Log message volume, invalid messages and arrival lag per ten-minute window."""
    monitors.monitor_lag(_read_message_stream(spark, source, json_lines), output, run)


def monitor_accuracy(
    spark: SparkSession,
    predictions: str,
    outcomes: Location,
    output: str,
    run: StreamRun,
) -> None:
    """Log the accuracy of new predictions against known outcomes, per hour and market."""
    predictions_df = stream_table(spark, predictions, STREAM_PREDICTIONS)
    monitors.monitor_accuracy(predictions_df, outcomes, output, run)


def deliver_predictions(
    spark: SparkSession, predictions: str, output: Location, run: StreamRun
) -> None:
    """Write each scored message exactly once to a serving directory or database table."""
    serving.deliver_predictions(
        stream_table(spark, predictions, STREAM_PREDICTIONS), output, run
    )


def publish_window_updates(
    spark: SparkSession,
    predictions: str,
    output: Location,
    run: StreamRun,
    lateness: str | None = None,
) -> None:
    """Log every update to the running averages per minute and market."""
    predictions_df = stream_table(spark, predictions, STREAM_PREDICTIONS)
    windows.publish_window_updates(predictions_df, output, run, lateness)


def publish_closed_windows(
    spark: SparkSession,
    predictions: str,
    output: str,
    run: StreamRun,
    lateness: str = windows.ALLOWED_LATENESS,
) -> None:
    """Publish the final average per minute and market once the allowed lateness has passed."""
    predictions_df = stream_table(spark, predictions, STREAM_PREDICTIONS)
    windows.publish_closed_windows(predictions_df, output, run, lateness)


def maintain_window_states(
    spark: SparkSession, window_log: str, output: str, run: StreamRun
) -> None:
    """Maintain the latest row per window and market from the aggregate log."""
    serving.maintain_window_states(
        stream_table(spark, window_log, RISK_WINDOW_LOG), output, run
    )
