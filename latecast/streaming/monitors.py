"""Streaming metrics for the live service: feed health and prediction accuracy."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, window

from latecast.functions.risk import predicted_late
from latecast.functions.times import parse_iso_time
from latecast.operators.feed import arrival_lag
from latecast.operators.frames import get_latest_per_key, with_column_once
from latecast.operators.validation import filter_labeled_outcomes, deduplicate_outcomes
from latecast.schemas import DELIVERY_OUTCOMES
from latecast.session import cached
from latecast.sources.event_json import parse_events
from latecast.sources.tables import Location, read_table
from latecast.streaming.copies import deduplicate_stream
from latecast.streaming.runner import Stream, StreamRun, run_streams
from latecast.streaming.sinks import append_batch

LAG_PERIOD = "10 minutes"
LATE_AFTER_SECONDS = 600

LAG_LOG_SCHEMA = {
    "period_start": "timestamp_ntz",
    "n_messages": "bigint",
    "n_unusable": "bigint",
    "n_late": "bigint",
    "mean_lag_seconds": "double",
    "max_lag_seconds": "double",
    "batch_id": "bigint",
}

ACCURACY_LOG_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "market": "string",
    "n_predictions": "bigint",
    "n_correct": "bigint",
    "n_actual_late": "bigint",
    "late_prob_sum": "double",
    "batch_id": "bigint",
}


def compute_lag_metrics(messages: DataFrame) -> DataFrame:
    """Compute volume, invalid message count and lag per arrival window, for a batch or a stream."""
    return (
        parse_events(messages, columns=())
        .withColumn("lag", arrival_lag())
        .groupBy(window("received_at", LAG_PERIOD).start.alias("period_start"))
        .agg(
            count("*").alias("n_messages"),
            count("reason").alias("n_unusable"),
            count_if(col("lag") > LATE_AFTER_SECONDS).alias("n_late"),
            avg("lag").alias("mean_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def monitor_lag(messages: DataFrame, table: str, run: StreamRun) -> None:
    """Log the lag metrics of every window that a batch updates. State has one entry per window."""
    update_writer = compute_lag_metrics(messages).writeStream.outputMode("update")
    writer = update_writer.foreachBatch(partial(append_batch, table=table))
    run_streams(messages.sparkSession, run, Stream("lag", writer, table))


def read_lag(spark: SparkSession, table: str) -> DataFrame:
    """Return the latest metrics logged by ``monitor_lag`` for each window."""
    log_df = read_table(spark, table, LAG_LOG_SCHEMA)
    return get_latest_per_key(log_df, ["period_start"], ["batch_id"]).drop("batch_id")


def _log_accuracy(
    batch: DataFrame, batch_id: int, outcomes: Location, table: str
) -> None:
    """Join a batch with the outcomes available so far and log its totals per hour and market."""
    # Pre-aggregate per order line so that a repeatedly scored line does not skew the join.
    line_totals_df = batch.groupBy(
        "order_item_id",
        window("event_time", "1 hour").start.alias("hour_start"),
        "market",
    ).agg(
        count("*").alias("n"),
        F.sum(predicted_late()).alias("n_predicted_late"),
        F.sum("late_prob").alias("late_prob_sum"),
    )
    with cached(line_totals_df):
        # Push the batch's key range down to the scan so that it can skip older outcomes.
        min_key, max_key = line_totals_df.select(
            F.min("order_item_id"), F.max("order_item_id")
        ).first()
        labeled_df = filter_labeled_outcomes(
            read_table(batch.sparkSession, outcomes, DELIVERY_OUTCOMES)
        )
        outcomes_df = deduplicate_outcomes(
            labeled_df.filter(col("order_item_id").between(min_key, max_key))
        )
        n_correct = expr("if(actual_late = 1, n_predicted_late, n - n_predicted_late)")
        hourly_totals_df = (
            line_totals_df.join(outcomes_df, "order_item_id")
            .groupBy("hour_start", "market")
            .agg(
                F.sum("n").alias("n_predictions"),
                F.sum(n_correct).alias("n_correct"),
                F.sum(col("n") * col("actual_late")).alias("n_actual_late"),
                F.sum("late_prob_sum").alias("late_prob_sum"),
            )
        )
        append_batch(hourly_totals_df, batch_id, table)


def monitor_accuracy(
    predictions: DataFrame, outcomes: Location, table: str, run: StreamRun
) -> None:
    """Evaluate each scored message once against its order line's outcome, if known on arrival."""
    timestamped_df = with_column_once(
        predictions, "event_time", parse_iso_time("event_ts")
    )
    scores_df = timestamped_df.select(
        "message_id", "order_item_id", "event_time", "market", "late_prob"
    )
    deduplicated_df = deduplicate_stream(
        scores_df.dropna(subset=["order_item_id", "event_time"]), "message_id"
    )
    writer = deduplicated_df.writeStream.foreachBatch(
        partial(_log_accuracy, outcomes=outcomes, table=table)
    )
    stream = Stream("accuracy", writer, table, state_on_disk=True)
    run_streams(predictions.sparkSession, run, stream)


def read_accuracy(spark: SparkSession, table: str) -> DataFrame:
    """Return accuracy, mean score and late rate per hour and market, aggregated over all batches."""
    n_predictions = F.sum("n_predictions")
    return (
        read_table(spark, table, ACCURACY_LOG_SCHEMA)
        .groupBy("hour_start", "market")
        .agg(
            n_predictions.alias("n_predictions"),
            F.sum("n_correct").alias("n_correct"),
            (F.sum("n_correct") / n_predictions).alias("accuracy"),
            (F.sum("late_prob_sum") / n_predictions).alias("mean_late_prob"),
            (F.sum("n_actual_late") / n_predictions).alias("actual_late_rate"),
        )
    )
