"""Read order CSV exports as raw lines, preserving the exact text and position of bad records.

Lines come from Latin-1 files or the ``order_export_lines`` table. Both get a ``field_order``
column: null if the fields are in the declared order, the positions of the declared fields if the
header reorders them, or an empty array if the header does not list exactly the declared fields.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    coalesce,
    col,
    count,
    crc32,
    decode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    shiftleft,
    size,
    sort_array,
    split,
    transform,
    translate,
    trim,
    url_decode,
    when,
)

from latecast.functions.times import from_instant
from latecast.operators.frames import broadcast_if_small
from latecast.schemas import EXPORT_FIELDS
from latecast.session import checkpointed
from latecast.sources import folders
from latecast.sources.tables import require_table

ENCODING = "ISO-8859-1"

# A first line with at least this many known field names is treated as a header, not a record.
_MIN_HEADER_MATCHES = 3

_BLOCK_KEY = ["file_name", "block_start"]


def field_order(header: Column) -> Column:
    """Derive ``field_order`` from a file's first line, ignoring padding, quotes and case."""
    normalized = translate(trim(header), f'{ascii_uppercase}"', ascii_lowercase)
    names = split(normalized, " *, *")
    expected_names = split(
        lit(",".join(name.lower() for name, _, _ in EXPORT_FIELDS)), ","
    )
    positions = transform(
        expected_names, lambda name: array_position(names, name).cast("int")
    )
    is_header = (names[0] == expected_names[0]) | (
        size(array_intersect(names, expected_names)) >= _MIN_HEADER_MATCHES
    )
    return (
        when((names == expected_names) | ~is_header, None)
        .when(sort_array(names) == sort_array(expected_names), positions)
        .otherwise(array().cast("array<int>"))
    )


def with_field_order(
    lines: DataFrame, first_lines: DataFrame | None = None
) -> DataFrame:
    """Add ``field_order`` based on ``first_lines``, which defaults to line 1 of each file."""
    if first_lines is None:
        first_lines = lines.filter(col("line_no") == 1)
    field_order_agg = F.min(field_order(col("line_text"))).alias("field_order")
    nonstandard_files_df = checkpointed(
        first_lines.groupBy("file_name").agg(field_order_agg).dropna()
    )
    if n_files := nonstandard_files_df.count():
        return lines.join(
            broadcast_if_small(nonstandard_files_df, n_files), "file_name", "left"
        )
    return lines.withColumn("field_order", lit(None).cast("array<int>"))


def scan_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the lines of all files under ``folder``, in parallel blocks.

    ``file_name`` is relative to ``folder`` and ``exported_at`` is the file's modification time.
    ``line_id`` is consecutive within the block at ``block_start``; ``with_line_numbers`` assigns
    the final ID.
    """
    require_table(spark, folder)
    relative_path_pattern = (
        rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{folders.depth(spark, folder)}}}/(.+)"
    )
    encoded_path = regexp_extract("_metadata.file_path", relative_path_pattern, 1)
    relative_path = nullif(
        url_decode(replace(encoded_path, lit("+"), lit("%2B"))), lit("")
    )
    # The text reader passes bytes through unchanged, regardless of encoding.
    raw_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        coalesce(relative_path, "_metadata.file_name").alias("file_name"),
        from_instant(col("_metadata.file_modification_time")).alias("exported_at"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("line_id"),
        "value",
    )
    line_bytes = expr(
        r"substr(binary(value), 1, octet_length(value) - int(endswith(value, '\r')))"
    )
    line_text = decode(line_bytes, ENCODING).alias("line_text")
    first_blocks = raw_df.filter(col("block_start") == 0).groupBy("file_name")
    headers_df = first_blocks.agg(first("value").alias("value")).select(
        "file_name", line_text
    )
    return with_field_order(raw_df.select("*", line_text).drop("value"), headers_df)


def with_line_numbers(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add ``line_no`` and a ``line_id`` that is stable across scans to materialized lines.

    File splits depend on the available executors, so the lines per block are counted in
    ``all_lines``, which must be materialized from the same scan as ``lines``.
    """
    block_stats_df = all_lines.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("n_lines"), F.max("line_id").alias("last_id")
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("block_start")
    offset = F.sum("n_lines").over(cumulative_window) - col("last_id")
    offsets_df = checkpointed(block_stats_df.select(*_BLOCK_KEY, offset.alias("shift")))
    line_no = col("line_id") + col("shift")
    line_id = shiftleft(crc32(col("file_name").cast("binary")), 31) + line_no
    joined_df = lines.join(
        broadcast_if_small(offsets_df, offsets_df.count()), _BLOCK_KEY
    )
    return joined_df.withColumns(
        {"line_id": line_id, "line_no": line_no.cast("int")}
    ).drop("shift")
