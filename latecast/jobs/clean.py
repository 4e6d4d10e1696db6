"""Compaction and cleanup for the stores of a long-running service."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from latecast.errors import LatecastError
from latecast.operators.frames import create_literal_df
from latecast.sources import folders
from latecast.sources.batch_table import BatchTable
from latecast.sources.keyed_table import KeyedTable
from latecast.sources.order_table import OrderTable
from latecast.sources.tables import require_table
from latecast.streaming.serving import get_window_state_table

logger = logging.getLogger(__name__)

# A staging directory unmodified for this long is assumed not to belong to a running job.
ABANDONED_AFTER = timedelta(days=7)

CLEANUP_REPORT_SCHEMA = {
    "location": "string",
    "files_before": "bigint",
    "bytes_before": "bigint",
    "files_after": "bigint",
    "bytes_after": "bigint",
    "expired": "array<string>",
}


def clean_stores(
    spark: SparkSession,
    batch_tables: Sequence[str] = (),
    window_states: str | None = None,
    order_table: str | None = None,
    spare_batches: int = 100,
) -> DataFrame:
    """Compact each store's small files without changing its data, and report disk usage.

    Superseded directories are deleted if this process wrote them. The rest, along with abandoned
    writes, are listed as ``expired`` for their owner to delete. Quarantined records are never
    dropped. An interrupted cleanup is safe to rerun. Streams that read a batch table must lag
    behind it by fewer than ``spare_batches`` batches.
    """
    if spare_batches < 0:
        raise LatecastError("The number of batches to spare cannot be negative.")
    stores: list[BatchTable | KeyedTable] = [
        BatchTable(spark, table) for table in batch_tables
    ]
    if window_states is not None:
        stores.append(get_window_state_table(spark, window_states))
    if order_table is not None:
        stores.append(OrderTable(spark, order_table).rows)
    for store in stores:
        require_table(spark, store.folder)
    return create_literal_df(
        spark,
        [_clean_store(store, spare_batches) for store in stores],
        CLEANUP_REPORT_SCHEMA,
    )


def _clean_store(store: BatchTable | KeyedTable, spare_batches: int) -> tuple:
    spark = store.spark
    usage_before = folders.get_disk_usage(spark, store.folder)
    if isinstance(store, BatchTable):
        store.compact(spare_batches)
    else:
        store.compact()
    expired_paths = folders.remove_owned_dirs(spark, store.superseded())
    expired_paths += folders.find_stale_staging_dirs(
        spark, store.folder, ABANDONED_AFTER
    )
    usage_after = folders.get_disk_usage(spark, store.folder)
    logger.info("Cleaned %s from %s to %s.", store.folder, usage_before, usage_after)
    for path in expired_paths:
        logger.info("No longer needed: %s", path)
    return store.folder, *usage_before, *usage_after, expired_paths
