"""Jobs that ingest order CSV exports into tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from latecast.operators.frames import broadcast_if_small
from latecast.operators.sales import aggregate_sales_by_market
from latecast.schemas import ORDER_LINES, Schema
from latecast.session import cached, run_concurrently
from latecast.sources import folders, order_csv
from latecast.sources.batch_table import BatchTable
from latecast.sources.export_files import with_line_numbers, scan_exports
from latecast.sources.order_table import OrderTable
from latecast.sources.tables import CATALOG_PREFIX, read_table, write_table
from latecast.streaming.sinks import append_batch

logger = logging.getLogger(__name__)

_SEEN_FILES_SCHEMA = {"digest": "bigint", "exported_at": "timestamp_ntz"}


class LoadedExports(NamedTuple):
    """The accepted and rejected records of a load, read back from their tables."""

    order_lines: DataFrame
    quarantine: DataFrame


def read_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read order lines from a plain table or from one maintained by ``merge_exports``."""
    order_table = OrderTable(spark, location)
    if not location.startswith(CATALOG_PREFIX) and order_table.exists():
        return order_table.read().selectExpr(*ORDER_LINES)
    return read_table(spark, location, ORDER_LINES)


def summarize_sales(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Write mean sales and order counts per market, reading the CSV files as plain text."""
    return write_table(aggregate_sales_by_market(scan_exports(spark, exports)), output)


def _append_new_rows(df: DataFrame, table: str, schema: Schema, key: list[str]) -> int:
    """Append the rows whose key is not already in ``table``, and return their count."""
    spark = df.sparkSession
    folders.make_dir(spark, table)
    with cached(
        df.join(read_table(spark, table, schema), key, "left_anti")
    ) as new_rows_df:
        if n_rows := new_rows_df.count():
            append_batch(
                new_rows_df.select(*schema), BatchTable(spark, table).next_id(), table
            )
    return n_rows


def quarantine_rejects(rejects: DataFrame, output: str) -> DataFrame:
    """Idempotently append rejected records to ``output/quarantine`` and return the full table."""
    table = f"{output}/quarantine"
    schema = order_csv.REJECTS_SCHEMA
    if n_rejected := _append_new_rows(
        rejects, table, schema, ["file_name", "line_no", "line_text"]
    ):
        logger.warning("Rejected %d records; see %s.", n_rejected, table)
    return read_table(rejects.sparkSession, table, schema).select(*schema)


@contextmanager
def _stage_validated_lines(
    lines: DataFrame, parent: str
) -> Iterator[tuple[DataFrame, str]]:
    """Validate lines and stage them, partitioned by outcome, until the context exits."""
    validated_df = order_csv.validate_lines(lines)
    with folders.staging(lines.sparkSession, parent) as staging_path:
        validated_df.write.partitionBy("outcome").parquet(staging_path)
        yield lines.sparkSession.read.schema(validated_df.schema).parquet(
            staging_path
        ), staging_path


def load_exports(spark: SparkSession, exports: str, output: str) -> LoadedExports:
    """Load a directory of Latin-1 order CSV files into a typed table, quarantining invalid records.

    Writes a new version of ``output/order_lines`` without deduplicating, and appends to
    ``output/quarantine`` any rejected records that are not already there.
    """
    table = f"{output}/order_lines"
    with _stage_validated_lines(scan_exports(spark, exports), output) as (
        lines,
        staging_path,
    ):
        rejected_df = with_line_numbers(
            lines.filter(col("outcome") == "rejected"), lines
        )
        quarantine_df = quarantine_rejects(
            order_csv.select_rejected_records(rejected_df), output
        )
        # The accepted records are already staged, so publishing them only takes a rename.
        accepted_path = f"{staging_path}/outcome=accepted"
        folders.make_dir(spark, accepted_path)
        folders.move_folder(
            spark, accepted_path, folders.get_next_version_path(spark, table)
        )
    return LoadedExports(read_table(spark, table, ORDER_LINES), quarantine_df)


def _upsert_validated_lines(table: OrderTable, lines: DataFrame) -> None:
    accepted_df = order_csv.select_accepted_records(
        lines, "exported_at", "line_id", "file_name AS source_file"
    )
    quarantine_task = partial(
        quarantine_rejects, order_csv.select_rejected_records(lines), table.folder
    )
    run_concurrently(table.spark, [partial(table.upsert, accepted_df), quarantine_task])


def upsert_export_lines(table: OrderTable, export_lines: DataFrame) -> None:
    """Upsert valid records from numbered export lines; quarantine the rest alongside the table."""
    with cached(order_csv.validate_lines(export_lines)) as lines:
        _upsert_validated_lines(table, lines)


def _with_first_export_times(lines: DataFrame, seen_files_path: str) -> DataFrame:
    """Set ``exported_at`` from the first delivery of each file's content.

    This prevents a redelivered copy from being treated as newer data.
    """
    digest = bit_xor(xxhash64("line_no", "line_hash")).alias("digest")
    files_df = lines.groupBy("file_name", "exported_at").agg(digest)
    first_exports_df = files_df.groupBy("digest").agg(
        F.min("exported_at").alias("exported_at")
    )
    _append_new_rows(first_exports_df, seen_files_path, _SEEN_FILES_SCHEMA, ["digest"])
    seen_files_df = read_table(lines.sparkSession, seen_files_path, _SEEN_FILES_SCHEMA)
    export_times_df = (
        files_df.drop("exported_at")
        .join(seen_files_df, "digest")
        .select("file_name", "exported_at")
    )
    return lines.drop("exported_at").join(
        broadcast_if_small(export_times_df, files_df.count()), "file_name"
    )


def merge_exports(
    spark: SparkSession,
    exports: str,
    table: str,
    history: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert a directory of order CSV files into an order table; safe to rerun if interrupted.

    If the table does not exist, it is initialized from the order lines in ``history``. Each file
    keeps the export time recorded when its content was first merged, so redelivery is a no-op.
    """
    target = OrderTable(spark, table)
    if history is not None and not target.exists():
        target.create(read_order_lines(spark, history))
    target.require()
    with _stage_validated_lines(scan_exports(spark, exports), table) as (lines, _):
        timestamped_df = _with_first_export_times(
            with_line_numbers(lines, lines), f"{table}/seen_files"
        )
        _upsert_validated_lines(target, timestamped_df)
    if compact:
        target.compact()
    return target.read()
