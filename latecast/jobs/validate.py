"""Jobs that validate predictions against delivery outcomes and backtest the streaming scorer."""

import logging
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull

from latecast.functions.numbers import ratio_or_zero
from latecast.functions.risk import predicted_late
from latecast.functions.times import parse_order_time
from latecast.jobs.ingest import read_order_lines
from latecast.ml.store import save_model
from latecast.ml.training import standard_model
from latecast.operators import audits, metrics, validation
from latecast.operators.features import (
    filter_labelled,
    split_by_order_time,
    repartition_lines,
)
from latecast.operators.frames import with_column_once
from latecast.operators.predictions import latest
from latecast.schemas import DELIVERY_OUTCOMES, ORDER_EVENTS, STREAM_PREDICTIONS
from latecast.session import run_concurrently
from latecast.sources.event_json import build_event_payload
from latecast.sources.tables import (
    Location,
    read_table,
    stream_table,
    write_reports,
    write_table,
)
from latecast.streaming.live import LiveTables, score_messages
from latecast.streaming.runner import StreamRun

logger = logging.getLogger(__name__)

# Maximum number of recent predictions listed in the validation report.
MAX_LISTED_PREDICTIONS = 10


class Replay(NamedTuple):
    """Stored messages in the ``order_events`` schema and their actual delivery outcomes."""

    messages: DataFrame
    outcomes: DataFrame


def _write_validation_reports(
    predictions: DataFrame, outcomes: DataFrame, output: str
) -> dict[str, DataFrame]:
    reports = write_reports(
        {
            "summary": validation.summary(predictions, outcomes),
            "markets": validation.compute_market_gap(predictions, outcomes),
            "latest": latest(predictions, MAX_LISTED_PREDICTIONS),
        },
        output,
    )
    if not reports["summary"].first().n_predictions:
        logger.warning("No prediction was found to validate; is the live job running?")
    class_metrics = metrics.classification_report(reports["summary"])
    return reports | write_reports({"classes": class_metrics}, output)


def validate_predictions(
    spark: SparkSession,
    predictions: Location,
    outcomes: Location,
    output: str,
    outcomes_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Compare stored predictions with actual delivery outcomes.

    Writes four reports: 'summary', 'markets' (per-market rates), 'classes' (per-class metrics)
    and 'latest' (the most recent predictions).
    """
    predictions_df = read_table(spark, predictions, STREAM_PREDICTIONS)
    outcomes_df = read_table(spark, outcomes, DELIVERY_OUTCOMES, outcomes_format)
    return _write_validation_reports(predictions_df, outcomes_df, output)


def _write_replay(lines: DataFrame, output: str, outcomes_format: str) -> Replay:
    """Write labelled, dated lines as events at their order time, plus a separate outcomes table."""
    labelled_lines = repartition_lines(filter_labelled(lines))
    parsed_lines = with_column_once(
        labelled_lines, "order_time", parse_order_time("order_date")
    )
    valid_lines = parsed_lines.filter(isnotnull("order_time"))
    messages = valid_lines.select(
        col("order_item_id").alias("message_id"),
        col("order_time").alias("received_at"),
        "order_item_id",
        build_event_payload(col("order_time")).alias("payload"),
    )
    outcomes = valid_lines.withColumnRenamed(
        "late_delivery_risk", "actual_late"
    ).select(*DELIVERY_OUTCOMES)
    write_tasks = [
        partial(write_table, messages, f"{output}/messages"),
        partial(write_table, outcomes, f"{output}/outcomes", outcomes_format),
    ]
    return Replay(*run_concurrently(lines.sparkSession, write_tasks))


def export_replay(spark: SparkSession, order_lines: str, output: str) -> Replay:
    """Export order history as messages for the streaming job and a CSV of actual outcomes.

    Writes ``output/messages``, ``output/outcomes``, and late-share and delivery-status reports.
    """
    replay = _write_replay(read_order_lines(spark, order_lines), output, "csv")
    n_lines = count("*")
    n_late = count_if(col("actual_late") == 1)
    late_share = replay.outcomes.select(
        n_lines.alias("n_lines"),
        n_late.alias("n_late"),
        ratio_or_zero(n_late, n_lines).alias("late_share"),
    )
    statuses = audits.audit_delivery_status(replay.outcomes, "actual_late")
    write_reports({"late_share": late_share, "statuses": statuses}, output)
    return replay


def backtest(
    spark: SparkSession, order_lines: str, output: str, cutoff: datetime
) -> DataFrame:
    """Train on orders before ``cutoff``, score the rest as a stream, and validate the predictions.

    Returns one row per replayed line and writes the validation reports to ``output/reports``.
    """
    train_lines, test_lines = split_by_order_time(
        read_order_lines(spark, order_lines), cutoff
    )
    model_folder = f"{output}/model"
    live_tables = LiveTables(f"{output}/live")
    _, outcomes = run_concurrently(
        spark,
        [
            lambda: save_model(
                spark, standard_model(train_lines, train_share=1.0), model_folder
            ),
            lambda: _write_replay(test_lines, output, "parquet").outcomes,
        ],
    )
    messages = stream_table(spark, f"{output}/messages", ORDER_EVENTS)
    score_messages(
        messages, model_folder, live_tables, StreamRun(f"{output}/checkpoint")
    )
    predictions = live_tables.read_predictions(spark)
    _write_validation_reports(predictions, outcomes, f"{output}/reports")
    predicted_label = predicted_late().alias("predicted_late")
    scores = predictions.select("order_item_id", "late_prob", predicted_label)
    return outcomes.select("order_item_id", "market", "actual_late").join(
        scores, "order_item_id"
    )
