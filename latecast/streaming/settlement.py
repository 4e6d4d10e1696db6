"""Reconcile predictions with delivery outcomes, regardless of arrival order.

Outcomes arrive days after their predictions, which is too long to buffer both sides in the state
of a stream-stream join. They are stored in two keyed tables instead, and each micro-batch looks up
only the order lines it references.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, isnull, when

from latecast.functions.risk import predicted_late
from latecast.operators.frames import broadcast_if_small
from latecast.operators.validation import filter_labeled_outcomes
from latecast.session import cached
from latecast.sources import folders
from latecast.sources.keyed_table import KeyedTable
from latecast.streaming.runner import Stream, StreamRun, run_streams

logger = logging.getLogger(__name__)

_PREDICTION_SCHEMA = {
    "message_id": "bigint",
    "order_item_id": "bigint",
    "market": "string",
    "late_prob": "double",
}
_OUTCOME_SCHEMA = {"order_item_id": "bigint", "actual_late": "int"}
LEDGER_SCHEMA = _PREDICTION_SCHEMA | {
    "status": "string",
    "actual_late": "int",
    "is_correct": "boolean",
    "settled_run": "int",
}


@dataclass(frozen=True)
class Ledger:
    """Directory-backed store of one entry per scored message and all outcomes received so far."""

    spark: SparkSession
    folder: str

    @property
    def entries(self) -> KeyedTable:
        # On upsert, a settled entry replaces a waiting one and is never overwritten.
        return KeyedTable(
            self.spark,
            f"{self.folder}/entries",
            LEDGER_SCHEMA,
            ["message_id"],
            ["is_correct"],
        )

    @property
    def outcomes(self) -> KeyedTable:
        path = f"{self.folder}/outcomes"
        return KeyedTable(
            self.spark, path, _OUTCOME_SCHEMA, ["order_item_id"], ["actual_late"]
        )

    def summary(self) -> DataFrame:
        """Return one row with entry counts by status and the accuracy of settled predictions."""
        statuses = ("settled", "waiting", "no_key")
        return self.entries.read().select(
            count("*").alias("n_predictions"),
            *(
                count_if(col("status") == status).alias(f"n_{status}")
                for status in statuses
            ),
            avg(col("is_correct").cast("int")).alias("accuracy"),
        )

    def begin_run(self) -> int:
        runs_dir = f"{self.folder}/runs"
        folders.make_dir(
            self.spark, folders.get_next_version_path(self.spark, runs_dir)
        )
        return folders.get_latest_version(self.spark, runs_dir)

    def enter(self, batch: DataFrame, run_number: int) -> None:
        """Idempotently upsert a batch of predictions and outcomes into the ledger."""
        new_outcomes = batch.filter(isnull("message_id")).select(*_OUTCOME_SCHEMA)
        pending = batch.filter(isnotnull("message_id")).select(*_PREDICTION_SCHEMA)
        if n_outcomes := new_outcomes.count():
            self.outcomes.upsert(new_outcomes)
            waiting = (
                self.entries.read()
                .filter(col("status") == "waiting")
                .select(*_PREDICTION_SCHEMA)
            )
            outcome_keys = broadcast_if_small(
                new_outcomes.select("order_item_id"), n_outcomes
            )
            pending = pending.unionByName(
                waiting.join(outcome_keys, "order_item_id", "left_semi")
            )
        pending_keys = pending.select("order_item_id").distinct()
        with cached(pending), cached(self.outcomes.look_up(pending_keys)) as actuals:
            joined = pending.join(
                broadcast_if_small(actuals, actuals.count()), "order_item_id", "left"
            )
            is_settled = isnotnull("actual_late")
            unsettled_status = when(isnull("order_item_id"), "no_key").otherwise(
                "waiting"
            )
            settlement_columns = {
                "status": when(is_settled, "settled").otherwise(unsettled_status),
                "is_correct": predicted_late() == col("actual_late"),
                "settled_run": when(is_settled, run_number),
            }
            self.entries.upsert(joined.withColumns(settlement_columns))


def reconcile_predictions(
    predictions: DataFrame, outcomes: DataFrame, ledger: Ledger, run: StreamRun
) -> DataFrame:
    """Update the ledger from both streams and return its summary when the run ends.

    Job runs are numbered from 1, and each entry records the run that settled it.
    """
    spark = ledger.spark
    run_number = ledger.begin_run()

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch.distinct()) as deduped:
            Ledger(batch.sparkSession, ledger.folder).enter(deduped, run_number)

    combined = predictions.select(*_PREDICTION_SCHEMA).unionByName(
        filter_labeled_outcomes(outcomes).select(*_OUTCOME_SCHEMA),
        allowMissingColumns=True,
    )
    run_streams(
        spark,
        run,
        Stream("settlement", combined.writeStream.foreachBatch(process_batch)),
    )
    summary = ledger.summary()
    metrics = summary.first()
    if not metrics.n_predictions:
        logger.warning("No prediction was found; is the live job running?")
    logger.info("The ledger stands at %s.", metrics.asDict())
    return summary
