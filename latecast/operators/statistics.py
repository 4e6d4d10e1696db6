"""Descriptive statistics for any list of columns, each computed in a single pass over all rows.

Callers must convert NaN to null first; nulls are then ignored per column.
"""

from collections.abc import Mapping, Sequence
from statistics import median_low

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    hll_sketch_agg,
    percentile_approx,
    posexplode_outer,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from latecast.functions.numbers import number_array, sum_or_zero
from latecast.operators.frames import aggregate_per_column, pad_with_keys

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8 percent.
SKETCH_PRECISION = 14
# Relative rank error is at most 1/4,000 from the sketch plus 1/2,000 from the quantile grid.
QUANTILE_ACCURACY = 4_000
LADDER_RUNGS = 2_000
# Number of partitions per group in the first level of the sketch merge.
SKETCHES_PER_MERGE = 1_000
# Number of rows used to pick a candidate median, which is then verified against all rows.
PROPOSING_ROWS = 10_000


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank columns by descending null count, breaking ties by name."""
    counts_df = aggregate_per_column(
        df,
        columns,
        "column_name",
        n_missing="count(*) - count({column})",
        missing_share="try_divide(count(*) - count({column}), count(*))",
    )
    # An unpartitioned window is safe here: there is only one row per column.
    rank_window = Window.orderBy(desc("n_missing"), "column_name")
    return counts_df.withColumn("position", row_number().over(rank_window))


def stddev(column: str) -> str:
    """Return SQL for the sample standard deviation, which is null for fewer than two values."""
    # Merging partial aggregates can give a constant column a standard deviation just above 0.
    return f"if(count({column}) > 1 AND min({column}) = max({column}), 0D, stddev({column}))"


def describe_columns(
    df: DataFrame, columns: Sequence[str], name: str = "measure"
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each column."""
    return aggregate_per_column(
        df,
        columns,
        name,
        n_values="count({column})",
        mean="avg({column})",
        stddev=stddev("{column}"),
        min_value="double(min({column}))",
        max_value="double(max({column}))",
    )


def merge_group() -> Column:
    """Return the partition's first-level merge group, so no single task merges all sketches."""
    return floor(spark_partition_id() / SKETCHES_PER_MERGE).alias("merge_group")


def quantile_summary(column: str) -> Column:
    """Aggregate a column to a struct of ``n_values``, ``n_missing``, ``max_value`` and ``ladder``.

    ``ladder`` is an evenly spaced quantile grid, so each point represents an equal share of values.
    """
    values = col(column).cast("double")
    probabilities = number_array(
        ((i + 1) / LADDER_RUNGS for i in range(LADDER_RUNGS)), "double"
    )
    return struct(
        count(values).alias("n_values"),
        (count("*") - count(values)).alias("n_missing"),
        F.max(values).alias("max_value"),
        percentile_approx(values, probabilities, QUANTILE_ACCURACY).alias("ladder"),
    )


def merge_quantile_summaries(
    summaries_df: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Merge ``quantile_summary`` rows into counts, a maximum and named quantiles per key.

    Each quantile is the lowest grid point whose cumulative weight fraction reaches its probability,
    so it is an observed value. Unlike Spark's mergeable KLL sketches, the grids use no randomness,
    so retraining gives the same medians. Each window partition holds one grid per merge group.
    """
    points_df = summaries_df.select(
        "*", posexplode_outer("ladder").alias("rung", "value")
    )
    key_window = Window.partitionBy(key)
    weighted_df = points_df.drop("ladder").select(
        "*",
        F.sum("n_values").over(key_window.orderBy("value")).alias("reached"),
        F.sum("n_values").over(key_window).alias("weight"),
    )
    cdf = try_divide("reached", "weight")
    is_first_point = zeroifnull("rung") == 0
    return weighted_df.groupBy(key).agg(
        *(
            sum_or_zero(when(is_first_point, col(c))).alias(c)
            for c in ("n_values", "n_missing")
        ),
        F.max("max_value").alias("max_value"),
        *(
            F.min(when(cdf >= q, col("value"))).alias(name)
            for name, q in quantiles.items()
        ),
    )


def approximate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return an observed value at or very near the lower median of each column."""
    grouped = df.select(merge_group(), *columns).groupBy("merge_group")
    wide_df = grouped.agg(
        *(quantile_summary(column).alias(column) for column in columns)
    )
    summaries_df = wide_df.unpivot([], list(columns), "feature", "summary").select(
        "feature", "summary.*"
    )
    padded_df = pad_with_keys(summaries_df, "feature", columns)
    return merge_quantile_summaries(padded_df, "feature", {"median": 0.5}).drop(
        "max_value"
    )


def find_tied_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the medians that lie well inside a run of tied values, omitting other columns.

    Counting the values below and above a candidate is far cheaper than building a quantile sketch.
    The run must cover twice the sketch's error, so ``approximate_medians`` gives the same value.
    """
    sample_rows = df.select(*columns).take(PROPOSING_ROWS)
    samples = {
        c: [row[c] for row in sample_rows if row[c] is not None] for c in columns
    }
    candidates = {
        column: median_low(values) for column, values in samples.items() if values
    }
    if not candidates:
        return {}
    max_tail_fraction = 0.5 - 2 * (1 / QUANTILE_ACCURACY + 1 / LADDER_RUNGS)

    def is_tied_median(column: str) -> Column:
        values = col(column)
        candidate = candidates[column]
        larger_tail_count = greatest(
            count_if(values < candidate), count_if(values > candidate)
        )
        return (larger_tail_count + 1 < max_tail_fraction * count(values)).alias(column)

    verified = df.select(*map(is_tied_median, candidates)).first()
    return {
        column: candidate
        for column, candidate in candidates.items()
        if verified[column]
    }


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the distinct count of each column, counting null as one value.

    Each task emits one small HyperLogLog sketch per column. These are merged in two levels, so the
    scan keeps its parallelism and no single task has to merge all sketches.
    """

    def build_sketch_agg(column: str) -> Column:
        # The sketch skips nulls and empty strings; hashing first makes both count as values.
        sketch = hll_sketch_agg(xxhash64(column), SKETCH_PRECISION)
        return struct(count(column).alias("n_present"), sketch.alias("sketch")).alias(
            column
        )

    grouped = df.select(merge_group(), *columns).groupBy("merge_group")
    return aggregate_per_column(
        grouped.agg(*map(build_sketch_agg, columns)),
        columns,
        "column_name",
        n_present="zeroifnull(sum({column}.n_present))",
        approx_distinct="hll_sketch_estimate(hll_union_agg({column}.sketch))",
    )
