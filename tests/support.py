"""Test helpers for building small tables and comparing results."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from latecast.schemas import TABLES, Schema, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def create_df(
    spark: SparkSession, schema: Schema, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from row mappings, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), to_ddl(schema))


def write_parquet(path: Path, schema: Schema, rows: Iterable[Mapping]) -> str:
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(schema, rows), staging_path)
    return str(staging_path.rename(path))


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that it is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_duckdb_query(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(sql)


def _flatten(value) -> list:
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return [len(value), *(leaf for item in value for leaf in _flatten(item))]
    return [value]


def _sort_key(row: list) -> tuple[str, str]:
    """Build a sort key with non-float values first so rounding error cannot change the order."""
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    return repr(exact_values), repr(
        [f"{value:.6g}" for value in row if isinstance(value, float)]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    left, right = (
        sorted(map(_flatten, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for left_row, right_row in zip(left, right, strict=True):
        assert len(left_row) == len(right_row) and all(
            map(_values_match, left_row, right_row)
        ), (left_row, right_row)


def compute_pairwise_auc(
    score_label_pairs: Iterable[tuple[float, int]],
) -> float | None:
    """Compute ROC AUC over all positive-negative pairs, or return None if a class is missing."""
    score_label_pairs = list(score_label_pairs)
    positives, negatives = (
        [score for score, label in score_label_pairs if label == c] for c in (1, 0)
    )
    u_statistic = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def is_near_quantile(value: float, values: Iterable[float], quantile: float) -> bool:
    """Return whether ``value`` occurs in ``values`` within 0.1% rank error of the quantile."""
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = math.ceil(quantile * len(sorted_values))
    tolerance = math.ceil(len(sorted_values) / 1000)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Override a Spark session config for the duration of a ``with`` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def use_tiny_batches(monkeypatch, max_rows: int) -> None:
    """Limit each replay micro-batch to a single file of at most ``max_rows`` rows."""
    monkeypatch.setattr("latecast.streaming.replay.ROWS_PER_FILE", max_rows)
    monkeypatch.setattr("latecast.sources.tables.BATCH_BYTES_PER_CORE", 1)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by dropping all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
