"""JSON Lines and Kafka sources of order events, mapped to the ``order_events`` schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, shiftleft

from latecast.functions.times import from_instant
from latecast.sources.tables import batch_size_options, require_table

# A Kafka message ID packs the offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 48

# With a new checkpoint, start at the earliest offset and process the backlog in bounded batches.
_KAFKA_DEFAULTS = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "10000000"}


def stream_json_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from JSON Lines files as they arrive in ``folder``.

    The lines have no message envelope, so each gets a random ID, a null ``order_item_id`` and
    its file's modification time.
    """
    require_table(spark, folder)
    lines_df = spark.readStream.options(
        **batch_size_options(spark, files_per_batch)
    ).text(folder)
    return lines_df.select(
        expr("xxhash64(uuid())").alias("message_id"),
        from_instant(col("_metadata.file_modification_time")).alias("received_at"),
        lit(None).cast("bigint").alias("order_item_id"),
        col("value").alias("payload"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert one topic's Kafka records (``order_item_id`` keys, JSON values) to messages."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        from_instant(col("timestamp")).alias("received_at"),
        col("key").cast("string").try_cast("bigint").alias("order_item_id"),
        col("value").cast("string").alias("payload"),
    )


def stream_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream messages from the topic set in ``options``. Requires Spark's Kafka connector."""
    reader = spark.readStream.format("kafka").options(**_KAFKA_DEFAULTS | dict(options))
    return from_kafka_records(reader.load())
