"""Directories of numbered writes that can be compacted without exposing duplicates to readers.

A segment is a Parquet directory named after the first and last write it contains. Compaction
commits a segment with a wider range, and readers skip segments covered by another's range.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from latecast.sources import folders

# Target output file size for compaction.
TARGET_FILE_BYTES = 256 * 1024 * 1024

_PREFIX = "writes-"


class Segment(NamedTuple):
    first: int
    last: int
    path: str


def _list_all_segments(spark: SparkSession, folder: str) -> list[Segment]:
    segments = [
        Segment(*map(int, name.removeprefix(_PREFIX).split("-")), f"{folder}/{name}")
        for name in folders.list_names(spark, folder, f"{_PREFIX}*")
    ]
    return sorted(segments, key=lambda segment: (segment.first, -segment.last))


def live(spark: SparkSession, folder: str) -> list[Segment]:
    """Return the live segments, oldest first. Together they cover every write exactly once."""
    live_segments = []
    for segment in _list_all_segments(spark, folder):
        if not live_segments or segment.last > live_segments[-1].last:
            live_segments.append(segment)
    return live_segments


def superseded(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of segments that have been compacted into another segment."""
    all_segments = _list_all_segments(spark, folder)
    live_segments = live(spark, folder)
    return [segment.path for segment in all_segments if segment not in live_segments]


def get_segment_path(folder: str, first: int, last: int) -> str:
    return f"{folder}/{_PREFIX}{first:08d}-{last:08d}"


def select_compaction_candidates(
    spark: SparkSession, older_segments: Sequence[Segment], n_bytes: int
) -> list[Segment]:
    """Select the most recent of ``older_segments`` to compact with ``n_bytes`` of newer data.

    A segment is included only if it is at most twice the size of the data after it. Segment sizes
    then decrease geometrically, which keeps both segment count and write amplification low.
    """
    candidates = []
    for segment in reversed(older_segments):
        size = folders.get_disk_usage(spark, segment.path).n_bytes
        if size > 2 * n_bytes:
            break
        candidates.insert(0, segment)
        n_bytes += size
    return candidates


def commit_compacted(
    df: DataFrame, source_paths: Sequence[str], target_path: str
) -> None:
    """Coalesce ``df`` based on the size of its ``source_paths`` and commit it to ``target_path``."""
    spark = df.sparkSession
    n_files = (
        sum(folders.get_disk_usage(spark, path).n_bytes for path in source_paths)
        // TARGET_FILE_BYTES
        + 1
    )
    folders.commit_dir(spark, target_path, df.coalesce(n_files).write.parquet)
