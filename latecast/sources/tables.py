"""Read tables with their declared schemas, and publish tables and reports.

A location is a Parquet file or directory, a versioned directory written by ``write_table``,
``catalog:<name>`` for a table in Spark's catalog, or a ``DatabaseTable``.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from latecast.errors import MissingInputError
from latecast.schemas import TABLES, Schema, to_ddl
from latecast.session import run_concurrently
from latecast.sources import folders
from latecast.sources.batch_table import BatchTable
from latecast.sources.database import DatabaseTable

logger = logging.getLogger(__name__)

Location = str | DatabaseTable

CATALOG_PREFIX = "catalog:"

# Options that let data round-trip through each format. CSV still reads empty strings as null.
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    },
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Maximum micro-batch input per core, so that a backlog is processed incrementally.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the standard table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def require_table(spark: SparkSession, location: Location) -> None:
    """Raise ``MissingInputError`` if no table exists at ``location``."""
    if isinstance(location, DatabaseTable):
        exists = location.exists(spark)
    elif location.startswith(CATALOG_PREFIX):
        exists = spark.catalog.tableExists(location.removeprefix(CATALOG_PREFIX))
    else:
        exists = folders.exists(spark, location)
    if not exists:
        raise MissingInputError(f"The input {location} does not exist.")


def read_table(
    spark: SparkSession,
    location: Location,
    schema: Schema,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the current version of a table. Catalog and database tables use their own schema."""
    require_table(spark, location)
    if isinstance(location, DatabaseTable):
        return location.read(spark)
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    path = folders.resolve_current_path(spark, location)
    if file_format == "parquet" and folders.is_dir(spark, path):
        return BatchTable(spark, path).read(schema)
    return _read_files(spark, path, schema, file_format)


def stream_table(
    spark: SparkSession,
    location: str,
    schema: Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream: existing files, oldest first, then any new files."""
    require_table(spark, location)
    reader = spark.readStream.options(**batch_size_options(spark, files_per_batch))
    if location.startswith(CATALOG_PREFIX):
        return reader.table(location.removeprefix(CATALOG_PREFIX))
    path = folders.resolve_current_path(spark, location)
    if not folders.is_dir(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    elif (last_compacted_id := BatchTable(spark, path).last_merged()) >= 0:
        logger.warning(
            "A stream may miss batches up to %d of %s, which are merged.",
            last_compacted_id,
            path,
        )
    return reader.schema(to_ddl(schema)).parquet(path)


def batch_size_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int]:
    """Return file source options that limit the size of a micro-batch."""
    if files_per_batch is not None:
        return {"maxFilesPerTrigger": files_per_batch}
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``name`` from ``data_dir``."""
    return read_table(spark, get_table_path(data_dir, name), TABLES[name])


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``name`` from ``data_dir`` as a stream."""
    return stream_table(spark, get_table_path(data_dir, name), TABLES[name])


def write_files(frame: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``frame`` to ``path``, which must not already exist."""
    frame.write.format(file_format).options(**_FORMAT_OPTIONS[file_format]).save(path)


def write_table(
    frame: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish ``frame`` as the next version in ``folder`` and return the stored copy."""
    spark = frame.sparkSession
    path = folders.publish_version(
        spark, folder, partial(write_files, frame, file_format=file_format)
    )
    return _read_files(spark, path, dict(frame.dtypes), file_format)


def write_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Publish each report as JSON under ``folder/<name>`` and return the stored copies."""
    spark = next(iter(reports.values())).sparkSession
    write_tasks = [
        partial(write_table, report, f"{folder}/{name}", "json")
        for name, report in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, write_tasks), strict=True))


def _read_files(
    spark: SparkSession, path: str, schema: Schema, file_format: str
) -> DataFrame:
    reader = spark.read.format(file_format).options(**_FORMAT_OPTIONS[file_format])
    return reader.schema(to_ddl(schema)).load(path)
