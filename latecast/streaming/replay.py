"""Replay a stored table through a streaming job in arrival order.

The file source reads files by modification time, which is unrelated to row order. For
order-sensitive jobs, such as those with a watermark, the table is sorted into small files with
increasing modification times. A micro-batch of any size then continues where the last one ended.
"""

import time
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, xxhash64

from latecast.sources import folders
from latecast.sources.tables import stream_table

# A micro-batch reads whole files, so they must be small relative to the batch size limit.
ROWS_PER_FILE = 500_000
# Split points allow a relative error of 1 / accuracy, which keeps the quantile sketch small.
_QUANTILE_ACCURACY = 100


def compute_split_points(
    table: DataFrame, arrival_column: str, n_chunks: int
) -> list[Column]:
    """Return values of ``arrival_column`` that split the table into roughly equal chunks."""
    percentiles = [index / n_chunks for index in range(1, n_chunks)]
    quantiles = percentile_approx(arrival_column, percentiles, _QUANTILE_ACCURACY)
    (split_points,) = table.select(quantiles.cast("array<string>")).first()
    return [
        lit(point).cast(dict(table.dtypes)[arrival_column])
        for point in dict.fromkeys(split_points or ())
    ]


def split_by_arrival(
    table: DataFrame, arrival_column: str, split_points: Sequence[Column]
) -> Iterator[DataFrame]:
    """Yield chunks in order of the non-null ``arrival_column``, with exclusive upper bounds."""
    for start, end in pairwise([None, *split_points, None]):
        chunk_df = (
            table if start is None else table.filter(col(arrival_column) >= start)
        )
        yield chunk_df if end is None else chunk_df.filter(col(arrival_column) < end)


def replay(
    table: DataFrame,
    arrival_column: str,
    split_points: Sequence[Column],
    landing_dir: str,
) -> Iterator[DataFrame]:
    """Write one chunk at a time to ``landing_dir``, yielding a stream over it after each write.

    Run the job on every stream with the same checkpoint, so that it resumes where it stopped and
    processes only the new chunk.
    """
    spark = table.sparkSession
    mtimes_ms = count(time.time_ns() // 1_000_000)
    schema = dict(table.dtypes) | {"stretch": "int"}
    for index, chunk_df in enumerate(
        split_by_arrival(table, arrival_column, split_points)
    ):
        # Sorting by a row hash as well avoids skew when many rows share an arrival time.
        sorted_df = chunk_df.orderBy(arrival_column, xxhash64(*table.columns))
        with folders.staging(spark, landing_dir) as path:
            sorted_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
            folders.set_sequential_mtimes(spark, path, mtimes_ms)
            folders.move_folder(spark, path, f"{landing_dir}/stretch={index}")
        yield stream_table(spark, landing_dir, schema).drop("stretch")
