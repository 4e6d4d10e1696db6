"""Queries that run a streaming job over a full table and return the job's stored output."""

from datetime import datetime
from functools import partial
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from latecast.functions.times import parse_iso_time, time_literal
from latecast.ml.store import save_model
from latecast.ml.training import standard_model
from latecast.operators.dashboard import window_states
from latecast.operators.features import split_by_order_time
from latecast.plans.models import saved_standard_model
from latecast.plans.validation import TRAINING_CUTOFF
from latecast.schemas import RISK_WINDOW_LOG
from latecast.session import run_concurrently, new_work_dir
from latecast.sources import folders
from latecast.sources.tables import (
    load,
    load_stream,
    read_table,
    stream_table,
    get_table_path,
)
from latecast.streaming import (
    intake,
    live,
    monitors,
    serving,
    settlement,
    upgrade,
    windows,
)
from latecast.streaming.progress import read_progress
from latecast.streaming.replay import compute_split_points, replay
from latecast.streaming.runner import StreamRun

# Time at which scoring switches to the retrained model.
ROLLOVER_TIME = datetime(2025, 4, 1, 12)
# Number of job runs used to replay a table. Each run may span multiple micro-batches.
REPLAY_STRETCHES = 2
# State retention period for bounded deduplication.
RESEND_HORIZON = "1 hour"
# Predictions before this time are written to the ledger before any outcomes arrive.
FIRST_SETTLEMENT_TIME = datetime(2025, 4, 1, 12)


def _create_run(
    spark: SparkSession, purpose: str, log_progress: bool = False
) -> tuple[str, StreamRun]:
    """Return a new output path and a run config that processes all available input."""
    work_dir = new_work_dir(spark, purpose)
    progress_log = f"{work_dir}/progress" if log_progress else None
    return f"{work_dir}/output", StreamRun(
        f"{work_dir}/checkpoint", progress_log=progress_log
    )


def stream_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed model features from each valid message."""
    output_path, run_config = _create_run(spark, "event-features")
    intake.extract_features(
        load_stream(spark, data_dir, "order_events"), output_path, run_config
    )
    return read_table(spark, output_path, intake.EVENT_FEATURES_SCHEMA)


def stream_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages with a reason, so they are not scored as average orders."""
    output_path, run_config = _create_run(spark, "quarantine")
    messages = load_stream(spark, data_dir, "order_events")
    quarantine_path = f"{output_path}/quarantine"
    intake.quarantine_invalid_messages(
        messages, f"{output_path}/accepted", quarantine_path, run_config
    )
    stored_df = read_table(spark, quarantine_path, intake.QUARANTINE_SCHEMA)
    return stored_df.select("message_id", "received_at", "reason", "payload")


def stream_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every raw message by date for auditing and replay."""
    output_path, run_config = _create_run(spark, "archive")
    intake.archive_messages(
        load_stream(spark, data_dir, "order_events"), output_path, run_config
    )
    stored_df = read_table(spark, output_path, intake.ARCHIVE_SCHEMA)
    return stored_df.select(
        "message_id", "archive_date", "received_at", "order_item_id", "payload"
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid order events, regardless of how often or how late they are resent."""
    output_path, run_config = _create_run(spark, "unique-events")
    intake.suppress_resent(
        load_stream(spark, data_dir, "order_events"), output_path, run_config
    )
    stored_df = read_table(spark, output_path, intake.UNIQUE_EVENTS_SCHEMA)
    return stored_df.select("order_item_id", "payload", "event_time", "message_id")


def stream_event_dedup_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid messages, dropping duplicates that arrive within an hour of an emitted copy."""
    output_path, run_config = _create_run(spark, "recent-events")
    events = load(spark, data_dir, "order_events")
    split_points = compute_split_points(events, "received_at", REPLAY_STRETCHES)
    for messages in replay(
        events, "received_at", split_points, new_work_dir(spark, "inbox")
    ):
        intake.suppress_resent(messages, output_path, run_config, RESEND_HORIZON)
    return read_table(spark, output_path, intake.UNIQUE_EVENTS_SCHEMA).select(
        *intake.UNIQUE_EVENTS_SCHEMA
    )


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade valid messages to the current schema, resolving renamed fields and type mismatches."""
    output_path, run_config = _create_run(spark, "upgrade")
    messages = load_stream(spark, data_dir, "order_events")
    upgrade.upgrade_messages(
        messages, load(spark, data_dir, "order_lines"), output_path, run_config
    )
    stored_df = read_table(spark, f"{output_path}/messages", upgrade.UPGRADED_EVENTS)
    return stored_df.drop("received_at", "payload", "batch_id")


def stream_outcome_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after three runs: early predictions, all outcomes, then remaining predictions."""
    output_path, run_config = _create_run(spark, "settlement")
    ledger = settlement.Ledger(spark, output_path)
    input_dir = new_work_dir(spark, "inbox")
    predictions = load(spark, data_dir, "stream_predictions").select(
        "message_id", "order_item_id", "market", "late_prob", "event_ts"
    )
    outcomes = load(spark, data_dir, "delivery_outcomes").select(
        "order_item_id", "actual_late"
    )
    before_cutoff = parse_iso_time("event_ts") < time_literal(FIRST_SETTLEMENT_TIME)
    is_early = coalesce(before_cutoff, lit(False))
    sources_by_path = {
        f"{input_dir}/predictions": predictions,
        f"{input_dir}/outcomes": outcomes,
    }
    for path in sources_by_path:
        folders.make_dir(spark, path)
    streams = [
        stream_table(spark, path, dict(df.dtypes))
        for path, df in sources_by_path.items()
    ]
    chunks = (predictions.filter(is_early), outcomes, predictions.filter(~is_early))
    for chunk_df, path in zip(chunks, cycle(sources_by_path), strict=False):
        chunk_df.write.mode("append").parquet(path)
        settlement.reconcile_predictions(*streams, ledger, run_config)
    return ledger.entries.read()


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message volume, invalid message count and arrival lag per ten-minute window."""
    output_path, run_config = _create_run(spark, "lag")
    monitors.monitor_lag(
        load_stream(spark, data_dir, "order_events"), output_path, run_config
    )
    return monitors.read_lag(spark, output_path)


def _run_live_job(spark: SparkSession, data_dir: str) -> live.LiveTables:
    output_path, run_config = _create_run(spark, "live")
    messages = load_stream(spark, data_dir, "order_events")
    tables = live.LiveTables(output_path)
    live.run_live_job(
        messages, saved_standard_model(spark, data_dir), tables, run_config
    )
    return tables


def stream_score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job and return one late-delivery prediction per valid message."""
    return (
        _run_live_job(spark, data_dir)
        .read_predictions(spark)
        .selectExpr(
            "message_id",
            "order_item_id",
            "event_time",
            "market",
            "late_prob",
            "int(prediction)",
            "ingest_batch_id",
        )
    )


def stream_score_market_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job and return the mean predicted risk per minute and market."""
    window_log = _run_live_job(spark, data_dir).read_window_log(spark)
    return window_states(window_log).select(*windows.MARKET_WINDOWS, "batch_id")


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows, throughput, duration, state size and dropped rows per live job batch."""
    output_path, run_config = _create_run(spark, "live", log_progress=True)
    events = load(spark, data_dir, "order_events")
    model = saved_standard_model(spark, data_dir)
    split_points = compute_split_points(events, "received_at", REPLAY_STRETCHES)
    for messages in replay(
        events, "received_at", split_points, new_work_dir(spark, "inbox")
    ):
        live.run_live_job(
            messages,
            model,
            live.LiveTables(output_path),
            run_config,
            windows.ALLOWED_LATENESS,
        )
    return read_progress(spark, run_config.progress_log)


def stream_model_rollover(
    spark: SparkSession, data_dir: str, rollover_time: datetime = ROLLOVER_TIME
) -> DataFrame:
    """Score messages across a model rollover: stop the job, replace the model, and resume.

    The first model is trained on orders before the training cutoff, the second on all orders.
    """
    output_path, run_config = _create_run(spark, "rollover")
    tables = live.LiveTables(output_path)
    model_dir = new_work_dir(spark, "model")
    all_lines = load(spark, data_dir, "order_lines")
    pre_cutoff_lines, _ = split_by_order_time(all_lines, TRAINING_CUTOFF)
    training_tasks = [
        partial(standard_model, train_df) for train_df in (pre_cutoff_lines, all_lines)
    ]
    models = run_concurrently(spark, training_tasks)
    events = load(spark, data_dir, "order_events")
    split_points = [time_literal(rollover_time)]
    streams = replay(events, "received_at", split_points, new_work_dir(spark, "inbox"))
    for model, messages in zip(models, streams, strict=True):
        save_model(spark, model, model_dir)
        live.score_messages(messages, model_dir, tables, run_config)
    stored_df = tables.read_predictions(spark)
    return stored_df.select(
        "message_id", "model_version", "late_prob", "ingest_batch_id"
    )


def stream_prediction_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each scored message to the serving table exactly once."""
    output_path, run_config = _create_run(spark, "serving")
    serving.deliver_predictions(
        load_stream(spark, data_dir, "stream_predictions"), output_path, run_config
    )
    return read_table(spark, output_path, serving.SERVED_PREDICTIONS_SCHEMA)


def stream_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published running average per minute and market."""
    log_path, run_config = _create_run(spark, "window-updates")
    windows.publish_window_updates(
        load_stream(spark, data_dir, "stream_predictions"), log_path, run_config
    )
    return window_states(read_table(spark, log_path, RISK_WINDOW_LOG)).select(
        *windows.MARKET_WINDOWS
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final average per minute and market, emitted after a ten-minute watermark delay."""
    output_path, run_config = _create_run(spark, "closed-windows", log_progress=True)
    predictions = load(spark, data_dir, "stream_predictions").select(
        "ingest_batch_id", "event_ts", "market", "late_prob"
    )
    split_points = compute_split_points(
        predictions, "ingest_batch_id", REPLAY_STRETCHES
    )
    for stream in replay(
        predictions, "ingest_batch_id", split_points, new_work_dir(spark, "inbox")
    ):
        windows.publish_closed_windows(stream, output_path, run_config)
    return read_table(spark, output_path, windows.MARKET_WINDOWS)


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of streamed predictions against known outcomes, per hour and market."""
    output_path, run_config = _create_run(spark, "accuracy")
    predictions = load_stream(spark, data_dir, "stream_predictions")
    monitors.monitor_accuracy(
        predictions,
        get_table_path(data_dir, "delivery_outcomes"),
        output_path,
        run_config,
    )
    return monitors.read_accuracy(spark, output_path)


def window_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per window and market from the append-only aggregate log."""
    output_path, run_config = _create_run(spark, "window-states")
    serving.maintain_window_states(
        load_stream(spark, data_dir, "risk_window_log"), output_path, run_config
    )
    return serving.read_window_states(spark, output_path)
