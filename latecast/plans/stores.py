"""A query that populates the service's three stores and runs cleanup between writes."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs.clean import clean_stores
from latecast.jobs.ingest import upsert_export_lines
from latecast.session import run_concurrently, new_work_dir
from latecast.sources import folders
from latecast.sources.export_files import with_field_order
from latecast.sources.order_table import OrderTable
from latecast.sources.tables import load, read_table
from latecast.streaming import serving
from latecast.streaming.replay import compute_split_points, replay, split_by_arrival
from latecast.streaming.runner import StreamRun

WRITES_PER_STORE = 4


def _stream_with_cleanup(
    source: DataFrame, arrival_col: str, job: Callable, table: str, clean: Callable
) -> None:
    """Run a streaming job on each source chunk, with cleanup before and after the last chunk."""
    split_points = compute_split_points(source, arrival_col, WRITES_PER_STORE)
    # The input and checkpoint directories are temporary: the job never restarts after the last chunk.
    with folders.staging(source.sparkSession, f"{table}-job") as staging_dir:
        run_config = StreamRun(f"{staging_dir}/checkpoint")
        for chunk_num, stream in enumerate(
            replay(source, arrival_col, split_points, f"{staging_dir}/inbox"), 1
        ):
            job(stream, table, run_config)
            if chunk_num >= len(split_points):
                clean()


def _build_prediction_store(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    source = load(spark, data_dir, "stream_predictions")
    clean = partial(clean_stores, spark, [table], spare_batches=0)
    _stream_with_cleanup(
        source, "ingest_batch_id", serving.deliver_predictions, table, clean
    )
    stored_df = read_table(spark, table, serving.SERVED_PREDICTIONS_SCHEMA)
    return stored_df.selectExpr("'predictions'", "message_id", "late_prob")


def _build_window_state_store(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    source = load(spark, data_dir, "risk_window_log")
    clean = partial(clean_stores, spark, window_states=table)
    _stream_with_cleanup(
        source, "batch_id", serving.maintain_window_states, table, clean
    )
    stored_df = serving.read_window_states(spark, table)
    return stored_df.selectExpr("'window_states'", "log_id", "avg_late_prob")


def _build_order_store(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    table = OrderTable(spark, folder)
    export_df = load(spark, data_dir, "order_export_lines")
    table.create(load(spark, data_dir, "order_lines"))
    split_points = compute_split_points(export_df, "line_id", WRITES_PER_STORE - 1)
    for chunk_num, chunk_df in enumerate(
        split_by_arrival(with_field_order(export_df), "line_id", split_points), 1
    ):
        upsert_export_lines(table, chunk_df)
        if chunk_num >= len(split_points):
            clean_stores(spark, order_table=folder)
    return table.read().selectExpr("'orders'", "order_item_id", "order_profit")


def store_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in the prediction, window state and order stores after two cleanups.

    Each store is written in four steps, with cleanup before and after the last write.
    """
    build_tasks = [
        partial(build_store, spark, data_dir, new_work_dir(spark, "store"))
        for build_store in (
            _build_prediction_store,
            _build_window_state_store,
            _build_order_store,
        )
    ]
    return reduce(DataFrame.union, run_concurrently(spark, build_tasks)).toDF(
        "store", "record_id", "figure"
    )
