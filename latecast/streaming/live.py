"""Live scoring job: read order events; write predictions, quarantined messages and market windows."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming.listener import StreamingQueryProgress

from latecast.ml.scoring import with_prediction
from latecast.ml.store import SavedModel, load_model
from latecast.operators.frames import repartition_if_small
from latecast.schemas import RISK_WINDOW_LOG, STREAM_PREDICTIONS
from latecast.session import cached
from latecast.sources import folders
from latecast.sources.database import DatabaseTable
from latecast.sources.event_json import (
    parse_events,
    filter_invalid_events,
    filter_valid_events,
)
from latecast.sources.tables import Location, read_table, stream_table
from latecast.streaming.runner import Stream, StreamRun, run_streams
from latecast.streaming.sinks import append_batch, insert_batch
from latecast.streaming.windows import build_window_log_stream

# A superset of the standard prediction schema, so every monitoring query can read the table.
LIVE_PREDICTIONS_SCHEMA = {
    "event_time": "timestamp_ntz",
    "model_version": "int",
} | STREAM_PREDICTIONS

_BATCH_ID_COLUMN = "ingest_batch_id"
_HANDOFF_SCHEMA = {
    name: LIVE_PREDICTIONS_SCHEMA[name] for name in ("event_ts", "market", "late_prob")
}


@dataclass(frozen=True)
class LiveTables:
    """Locations of the live job's output tables.

    If ``database_predictions`` is set, predictions are also written there. If
    ``database_window_log`` is set, the window log is written there instead of to ``folder``.
    """

    folder: str
    database_predictions: DatabaseTable | None = None
    database_window_log: DatabaseTable | None = None

    @property
    def predictions(self) -> str:
        return f"{self.folder}/predictions"

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine"

    @property
    def window_log(self) -> Location:
        return self.database_window_log or f"{self.folder}/window_log"

    def read_predictions(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.predictions, LIVE_PREDICTIONS_SCHEMA)

    def read_window_log(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.window_log, RISK_WINDOW_LOG)


def score_events(events: DataFrame, model: SavedModel) -> DataFrame:
    """Score the valid parsed events and return prediction rows without the batch id column."""
    # Events do not include an order id.
    overrides = {"order_id": "NULL", "model_version": model.version}
    return with_prediction(filter_valid_events(events), model.pipeline).selectExpr(
        *(
            f"CAST({overrides.get(column, column)} AS {dtype}) AS {column}"
            for column, dtype in LIVE_PREDICTIONS_SCHEMA.items()
            if column != "ingest_batch_id"
        )
    )


def _parse_batch(batch: DataFrame) -> DataFrame:
    """Parse a batch of messages. Only invalid events keep their payload, for the quarantine table."""
    events = parse_events(repartition_if_small(batch, "message_id"))
    return events.withColumn("payload", when(isnotnull("reason"), col("payload")))


def _read_committed_batch(
    spark: SparkSession, tables: LiveTables, batch_id: int
) -> DataFrame:
    """Read a batch's committed predictions, which may differ from those recomputed on restart."""
    partition_path = f"{tables.predictions}/{_BATCH_ID_COLUMN}={batch_id}"
    if folders.exists(spark, partition_path):
        return read_table(spark, partition_path, LIVE_PREDICTIONS_SCHEMA).drop(
            _BATCH_ID_COLUMN
        )
    return (
        tables.read_predictions(spark)
        .filter(col(_BATCH_ID_COLUMN) == batch_id)
        .drop(_BATCH_ID_COLUMN)
    )


def _build_scoring_stream(
    messages: DataFrame,
    model_dir: str,
    tables: LiveTables,
    handoff_dir: str | None = None,
) -> Stream:
    """Build the scoring stream. The current model is loaded once and used until the job restarts."""
    spark = messages.sparkSession
    model = load_model(spark, model_dir)
    folders.make_dir(spark, tables.predictions)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_parse_batch(batch)) as events:
            append_batch(filter_invalid_events(events), batch_id, tables.quarantine)
            append_batch(
                score_events(events, model),
                batch_id,
                tables.predictions,
                _BATCH_ID_COLUMN,
            )
        committed_df = _read_committed_batch(spark, tables, batch_id)
        if tables.database_predictions is not None:
            insert_batch(
                committed_df,
                batch_id,
                tables.database_predictions,
                "message_id",
                _BATCH_ID_COLUMN,
            )
        if handoff_dir is not None:
            append_batch(
                committed_df.select(*_HANDOFF_SCHEMA),
                batch_id,
                handoff_dir,
                _BATCH_ID_COLUMN,
            )

    writer = messages.writeStream.foreachBatch(write_batch)
    return Stream(
        "scoring", writer, tables.predictions, side_outputs=[tables.quarantine]
    )


def _build_window_stream(
    spark: SparkSession,
    handoff_dir: str,
    window_log: Location,
    allowed_lateness: str | None,
) -> Stream:
    """Build the stream that aggregates ``handoff_dir`` by window and deletes processed batches."""
    folders.make_dir(spark, handoff_dir)
    scores_df = stream_table(
        spark, handoff_dir, _HANDOFF_SCHEMA | {_BATCH_ID_COLUMN: "bigint"}
    )
    observed_df = scores_df.observe(
        "handover", F.max(_BATCH_ID_COLUMN).alias("reached")
    )

    def delete_processed_batches(progress: StreamingQueryProgress) -> None:
        (max_batch_id,) = progress.observedMetrics.get("handover", [None])
        partitions = folders.list_names(spark, handoff_dir, f"{_BATCH_ID_COLUMN}=*")
        processed_partitions = (
            name for name in partitions if int(name.split("=")[1]) < (max_batch_id or 0)
        )
        folders.remove_owned_dirs(
            spark, (f"{handoff_dir}/{name}" for name in processed_partitions)
        )

    return replace(
        build_window_log_stream(observed_df, window_log, allowed_lateness),
        after_batch=delete_processed_batches,
    )


def score_messages(
    messages: DataFrame, model_dir: str, tables: LiveTables, run: StreamRun
) -> None:
    """Write one prediction per valid message. Invalid messages are quarantined and never scored."""
    run_streams(
        messages.sparkSession, run, _build_scoring_stream(messages, model_dir, tables)
    )


def run_live_job(
    messages: DataFrame,
    model_dir: str,
    tables: LiveTables,
    run: StreamRun,
    allowed_lateness: str | None = None,
) -> None:
    """Score messages as ``score_messages`` does, and log their mean risk per minute and market.

    Windows are computed from the stored predictions, so each event is scored only once and the two
    tables stay consistent even if the model is replaced between a failure and the restart. Scores
    go through a small handoff directory to avoid listing the whole prediction table on each trigger.
    """
    spark = messages.sparkSession
    handoff_dir = f"{run.checkpoint}/handover"
    scoring_stream = _build_scoring_stream(messages, model_dir, tables, handoff_dir)
    run_streams(
        spark,
        run,
        scoring_stream,
        _build_window_stream(spark, handoff_dir, tables.window_log, allowed_lateness),
    )
