"""Idempotent streaming sinks: replaying a micro-batch leaves the table unchanged.

Sinks never catch errors. A failed write stops the job, and the batch is retried on restart.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from latecast.session import cached
from latecast.sources import folders
from latecast.sources.batch_table import BatchTable
from latecast.sources.database import DatabaseTable
from latecast.sources.tables import Location, write_files


def append_batch(
    batch: DataFrame, batch_id: int, table: str, id_column: str = "batch_id"
) -> None:
    """Commit a batch as table partition ``<id_column>=<batch_id>``, unless already committed."""
    spark = batch.sparkSession
    partition = f"{table}/{id_column}={batch_id}"
    if (
        folders.exists(spark, partition)
        or batch_id <= BatchTable(spark, table).last_merged()
    ):
        # The batch must still be evaluated, or the streaming state would not be updated.
        batch.write.format("noop").mode("append").save()
    else:
        folders.commit_dir(spark, partition, partial(write_files, batch))


def insert_batch(
    batch: DataFrame, batch_id: int, table: DatabaseTable, key: str, id_column: str
) -> None:
    """Insert a batch, skipping rows already written by an earlier failed attempt.

    Tasks commit independently, so a failed attempt can leave a partially written batch.
    """
    with cached(batch.withColumn(id_column, lit(batch_id).cast("bigint"))) as df:
        # An empty append creates the table on first use.
        table.append(df.limit(0))
        existing = (
            table.read(batch.sparkSession)
            .filter(col(id_column) == batch_id)
            .select(key)
        )
        table.append(df.join(existing, key, "left_anti"))


def write_batch(
    batch: DataFrame,
    batch_id: int,
    table: Location,
    key: str,
    id_column: str = "batch_id",
) -> None:
    """Write a batch with its ID to a directory or database table.

    ``key`` must be unique within the batch.
    """
    if isinstance(table, DatabaseTable):
        insert_batch(batch, batch_id, table, key, id_column)
    else:
        append_batch(batch, batch_id, table, id_column)


def build_parquet_writer(stream: DataFrame, table: str) -> DataStreamWriter:
    """Build an append-mode Parquet writer; the file sink's metadata log makes it exactly-once."""
    return (
        stream.writeStream.format("parquet").outputMode("append").option("path", table)
    )
