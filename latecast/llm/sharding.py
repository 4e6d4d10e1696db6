"""Split documents into contiguous, byte-balanced shards using a global prefix sum."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    octet_length,
    row_number,
    xxhash64,
    zeroifnull,
)

from latecast.llm.arrays import count_below, literal_array
from latecast.llm.rows import (
    bounded_sample,
    get_parallel_group_count,
    checkpoint_and_release,
    unique_column_name,
)

_SAMPLED_IDS_PER_RANGE = 16


def compute_id_bounds(documents: DataFrame) -> list[int]:
    """Return sorted IDs that split documents into similarly sized ranges, a few per partition."""
    sample_size = get_parallel_group_count(documents) * _SAMPLED_IDS_PER_RANGE
    sample = bounded_sample(documents.select("doc_id").dropna(), sample_size, "doc_id")
    return sorted(set(sample.toArrow()["doc_id"].to_pylist()))[::_SAMPLED_IDS_PER_RANGE]


def id_range_index(bounds: Sequence[int]) -> Column:
    """Return the range index of ``doc_id``. Upper bounds are inclusive, and nulls map to 0."""
    return count_below(literal_array(bounds, "long"), col("doc_id"))


def assign_shards(documents: DataFrame, n_shards: int = 8) -> DataFrame:
    """Add each document's byte ``size``, zero-based ``shard`` and zero-based ``slot`` within it.

    Byte offsets are assigned in ID order. A document's size is its UTF-8 length plus one separator
    byte, and it goes to the shard containing its midpoint, so each shard deviates from the target
    size by less than the largest document. Null text counts as one byte. Null IDs sort first, ties
    are broken by text hash, and duplicate rows get consecutive slots. A shard may be empty if there
    are few documents or one is very large.

    Only totals per ID range are collected to the driver. Each range adds its own running sum to the
    total of the preceding ranges, and the text is shuffled once.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = zeroifnull(octet_length("text")).cast("long") + 1
    sizes_df = checkpoint_and_release(
        documents.select("doc_id", xxhash64("text").alias("tie"), size.alias("size"))
    )
    bounds = compute_id_bounds(sizes_df)
    row_counts = [0] * (len(bounds) + 1)
    byte_counts = [0] * (len(bounds) + 1)
    ranges_df = sizes_df.withColumn("part", id_range_index(bounds))
    for range_id, n_rows, n_bytes in (
        ranges_df.groupBy("part").agg(count("*"), F.sum("size")).collect()
    ):
        row_counts[range_id], byte_counts[range_id] = n_rows, n_bytes
    row_offsets = literal_array(accumulate(row_counts, initial=0), "long")
    byte_offsets = literal_array(accumulate(byte_counts, initial=0), "long")
    total_bytes = sum(byte_counts)
    shard_bounds = literal_array(
        (total_bytes * shard // n_shards for shard in range(1, n_shards)), "long"
    )

    def assign_positions(
        df: DataFrame, range_col: str, tiebreaker: Column
    ) -> DataFrame:
        """Add each row's ``shard``, and set ``slot`` to its global row index."""
        window = Window.partitionBy(range_col).orderBy("doc_id", tiebreaker)
        running_bytes = F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        offsets_df = df.withColumns(
            {
                "shard": byte_offsets[col(range_col)]
                + running_bytes
                - floor(col("size") / 2),
                "slot": row_offsets[col(range_col)] + row_number().over(window) - 1,
            }
        )
        return offsets_df.withColumn(
            "shard", count_below(shard_bounds, col("shard"))
        ).drop(range_col)

    shard_starts = dict(
        assign_positions(ranges_df, "part", col("tie"))
        .groupBy("shard")
        .min("slot")
        .collect()
    )
    first_slots = literal_array(
        (shard_starts.get(shard, 0) for shard in range(n_shards)), "long"
    )
    range_col = unique_column_name(documents, "part")
    sized_documents = documents.withColumns(
        {"size": size, range_col: id_range_index(bounds)}
    )
    slot = col("slot") - first_slots[col("shard")]
    return assign_positions(sized_documents, range_col, xxhash64("text")).withColumn(
        "slot", slot
    )


def write_shards(documents: DataFrame, output_dir: str, n_shards: int = 8) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sharded_df = assign_shards(documents, n_shards).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(output_dir)
