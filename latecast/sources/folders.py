"""Atomic directory commits on any Hadoop-compatible file system.

Output is written to a hidden staging directory and renamed on completion, so an interrupted job
never exposes a partially written table. Replacing a table or model adds a numbered version and
keeps the old one so that active readers can finish. A directory is deleted only by the process
that created it, so an incorrect path cannot cause data loss.
"""

import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from latecast.errors import LatecastError

_VERSION_DIGITS = 8
# Spark readers ignore names that start with an underscore.
_STAGING_PREFIX = "_staging-"

_created_dirs: set[str] = set()


class DiskUsage(NamedTuple):
    n_files: int
    n_bytes: int


def _get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_dir(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.isDirectory(path)


def make_dir(spark: SparkSession, folder: str) -> None:
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def depth(spark: SparkSession, location: str) -> int:
    """Return the number of components in a location's absolute path."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).depth()


def get_disk_usage(spark: SparkSession, folder: str) -> DiskUsage:
    fs, path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def _glob_entries(spark: SparkSession, folder: str, pattern: str):
    """Return the entries in ``folder`` that match a glob pattern, sorted by name."""
    if not is_dir(spark, folder):
        return ()
    fs, path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(path) or ()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in ``folder`` that match a glob pattern; empty if ``folder`` is missing."""
    return [
        status.getPath().getName() for status in _glob_entries(spark, folder, pattern)
    ]


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a directory, failing if another writer has already created the target."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    moved = not fs.exists(target_path) and fs.rename(source_path, target_path)
    # If a concurrent writer creates the target first, the rename moves the source inside it.
    if not moved or exists(spark, f"{target}/{source_path.getName()}"):
        raise LatecastError(f"Could not commit {target}; is another job writing there?")
    if source_path.toString() in _created_dirs:
        _created_dirs.remove(source_path.toString())
        _created_dirs.add(target_path.toString())


def remove_owned_dirs(spark: SparkSession, locations: Iterable[str]) -> list[str]:
    """Delete the ``locations`` created by this process and return the ones skipped."""
    skipped = []
    for location in locations:
        fs, path = _get_fs_and_path(spark, location)
        if path.toString() in _created_dirs:
            fs.delete(path, True)
            _created_dirs.discard(path.toString())
        else:
            skipped.append(location)
    return skipped


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging path under ``parent`` and delete anything left there on exit."""
    location = f"{parent}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
    _created_dirs.add(_get_fs_and_path(spark, location)[1].toString())
    try:
        yield location
    finally:
        remove_owned_dirs(spark, [location])


def find_stale_staging_dirs(
    spark: SparkSession, folder: str, idle: timedelta
) -> list[str]:
    """Return staging directories left in ``folder`` by killed jobs and unmodified for ``idle``."""
    cutoff_ms = (time.time() - idle.total_seconds()) * 1000
    statuses = _glob_entries(spark, folder, f"{_STAGING_PREFIX}*")
    return [
        f"{folder}/{s.getPath().getName()}"
        for s in statuses
        if s.getModificationTime() < cutoff_ms
    ]


def commit_dir(
    spark: SparkSession, target: str, write: Callable[[str], object]
) -> None:
    """Call ``write`` on a staging directory, then rename that directory to ``target``."""
    with staging(spark, target.rsplit("/", 1)[0]) as staging_dir:
        write(staging_dir)
        move_folder(spark, staging_dir, target)


def set_sequential_mtimes(
    spark: SparkSession, folder: str, milliseconds: Iterator[int]
) -> None:
    """Set increasing modification times on the part files in ``folder``, in row order."""

    def get_sort_key(status) -> list[int]:
        return list(
            map(
                int,
                re.match(r"part-(\d+).*c(\d+)\.", status.getPath().getName()).groups(),
            )
        )

    fs, _ = _get_fs_and_path(spark, folder)
    for status in sorted(_glob_entries(spark, folder, "part-*"), key=get_sort_key):
        fs.setTimes(status.getPath(), next(milliseconds), -1)


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest version number in ``folder``. Versions start at 1; 0 means none."""
    versions = _glob_entries(spark, folder, "v" + "[0-9]" * _VERSION_DIGITS)
    return int(versions[-1].getPath().getName()[1:]) if versions else 0


def get_version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/v{version:0{_VERSION_DIGITS}d}"


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    return get_version_path(folder, get_latest_version(spark, folder) + 1)


def resolve_current_path(spark: SparkSession, location: str) -> str:
    """Return the path of the latest version, or ``location`` itself if it is unversioned."""
    version = get_latest_version(spark, location)
    return get_version_path(location, version) if version else location


def publish_version(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> str:
    """Commit the output of ``write`` as the next version in ``folder`` and return its path."""
    target = get_next_version_path(spark, folder)
    commit_dir(spark, target, write)
    return target
