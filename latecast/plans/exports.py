"""Queries on the raw lines of order CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from latecast.jobs import ingest
from latecast.operators import sales
from latecast.session import new_work_dir
from latecast.sources import order_csv
from latecast.sources.export_files import with_field_order
from latecast.sources.order_table import OrderTable
from latecast.sources.tables import load
from latecast.streaming.replay import compute_split_points, split_by_arrival

MERGE_RUNS = 2


def _load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_field_order(load(spark, data_dir, "order_export_lines"))


def sales_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales and order count per market directly from the raw CSV text."""
    return sales.aggregate_sales_by_market(_load_export_lines(spark, data_dir))


def export_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records with their location and reject reason, for upstream correction."""
    rejected_df = order_csv.rejected(_load_export_lines(spark, data_dir))
    return ingest.quarantine_rejects(rejected_df, new_work_dir(spark, "rejects"))


def order_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports in two runs, ordered by export time, and return the order history."""
    table = OrderTable(spark, new_work_dir(spark, "orders"))
    table.create(load(spark, data_dir, "order_lines"))
    split_points = compute_split_points(
        load(spark, data_dir, "order_export_lines"), "exported_at", MERGE_RUNS
    )
    for batch_df in split_by_arrival(
        _load_export_lines(spark, data_dir), "exported_at", split_points
    ):
        ingest.upsert_export_lines(table, batch_df)
    return table.read()
