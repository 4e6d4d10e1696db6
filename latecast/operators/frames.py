"""DataFrame utilities shared across operators."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, max_by, struct

from latecast.schemas import Schema, to_ddl

# Maximum row count for broadcasting a narrow lookup table (tens of megabytes).
BROADCAST_ROW_LIMIT = 500_000

# On-disk sizes: the minimum input per task, and the input per core at which a scan uses all cores.
MIN_TASK_BYTES = 128 * 1024
TARGET_BYTES_PER_CORE = 32 * 1024 * 1024


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame. Arrow embeds the rows in the plan and avoids Python workers."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    table = pa.table([pa.array(column) for column in columns], names=list(schema))
    return spark.createDataFrame(table, to_ddl(schema))


def pad_with_keys(df: DataFrame, key: str, values: Iterable) -> DataFrame:
    """Add one null-padded row per key value, so that grouping by ``key`` yields every value."""
    keys_df = create_literal_df(
        df.sparkSession, zip(values), {key: dict(df.dtypes)[key]}
    )
    return df.unionByName(keys_df, allowMissingColumns=True)


def nans_as_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, so that it is evaluated once per row.

    With a plain ``withColumn``, predicate pushdown inlines the expression at every reference in a
    filter. Filters on generator output are not pushed down.
    """
    return df.withColumn(name, explode(array(expr)))


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    value_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format, keeping nulls, so one scan covers all of them."""
    cast_df = df.selectExpr(
        *keep, *(f"CAST({c} AS {value_type}) AS {c}" for c in columns)
    )
    return cast_df.unpivot(list(keep), list(columns), name_col, value_col)


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], name_col: str, **metrics: str
) -> DataFrame:
    """Return one row of metrics per listed column from one aggregation, even if ``df`` is empty.

    Each metric is an SQL aggregate expression with a ``{column}`` placeholder for the column name.
    """
    template = ", ".join(
        [
            f"'{{column}}' AS {name_col}",
            *(f"{sql} AS {metric}" for metric, sql in metrics.items()),
        ]
    )
    structs_sql = ", ".join(
        f"struct({template.format(column=column)})" for column in columns
    )
    return df.selectExpr(f"array({structs_sql}) AS figures").selectExpr(
        "inline(figures)"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, including null keys.

    Partial aggregation means each task shuffles one candidate per key, even for skewed keys.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("newest")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "newest.*")


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` over all of ``df`` as a scalar subquery."""
    return df.select(F.sum(column)).scalar()


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work.

    A Parquet row group is read by a single task, so a few files can leave most cores idle. An input
    with enough bytes or files to keep them busy is not shuffled. ``key`` must be unique.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    n_tasks = min(cores, estimated_bytes // MIN_TASK_BYTES)
    if (
        n_tasks < 2
        or estimated_bytes >= cores * TARGET_BYTES_PER_CORE
        or len(df.inputFiles()) >= n_tasks
    ):
        return df
    return df.repartition(n_tasks, key)


def broadcast_if_small(lookup_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit; leave larger tables unchanged."""
    return broadcast(lookup_df) if n_rows <= BROADCAST_ROW_LIMIT else lookup_df
