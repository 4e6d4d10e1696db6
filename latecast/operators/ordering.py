"""Exact ranks, running totals, medians and ROC AUC without sorting a group in one task.

A window over a whole group runs in a single task. These operators range-partition the rows first,
then apply windows within each partition and over one summary row per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from latecast.functions.numbers import ratio_or_zero, sum_or_zero
from latecast.operators.frames import broadcast_if_small
from latecast.session import checkpointed

# Number of equal-width score bins used to estimate ROC AUC.
SCORE_BINS = 2**16

_RANGE_ID_COLUMN = "_slice"


def _with_range_id(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition by ``order_by`` and add the zero-based partition ID."""
    return df.repartitionByRange(*order_by).withColumn(
        _RANGE_ID_COLUMN, spark_partition_id()
    )


def _exclusive_running_sum(
    weight: str, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - col(weight)


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    weight: str,
) -> DataFrame:
    """Add each group's exclusive running sum (``weight_before``) and total (``weight_total``).

    The ``group_by`` columns must not be null, and ``order_by`` must have no ties within a group.
    """
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    partitioned_df = checkpointed(_with_range_id(df, [*group_by, *order_by]))
    keys = [*group_by, _RANGE_ID_COLUMN]
    offsets = (
        partitioned_df.groupBy(*keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            _exclusive_running_sum("_weight", group_by, [_RANGE_ID_COLUMN]).alias(
                "_offset"
            ),
            F.sum("_weight").over(Window.partitionBy(*group_by)).alias("weight_total"),
        )
    )
    return partitioned_df.join(offsets, keys).select(
        *df.columns,
        (col("_offset") + _exclusive_running_sum(weight, keys, order_by)).alias(
            "weight_before"
        ),
        "weight_total",
    )


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    name: str,
    start: int,
) -> DataFrame:
    """Number the rows of each group by ``order_by``, beginning at ``start``."""
    totals = with_running_total(
        df.withColumn("_one", lit(1)), group_by, order_by, "_one"
    )
    return totals.select(*df.columns, (col("weight_before") + start).alias(name))


def lower_medians(
    histogram: DataFrame, group: str, value: str, count: str
) -> DataFrame:
    """Compute the exact lower ``median`` per group from counts of distinct non-null values."""
    median_rank = expr("(weight_total + 1) DIV 2")
    weight_before = col("weight_before")
    return (
        with_running_total(histogram, [group], [value], count)
        .filter(
            (weight_before < median_rank) & (median_rank <= weight_before + col(count))
        )
        .select(group, col(value).alias("median"))
    )


def roc_auc(
    df: DataFrame,
    score: str,
    label: str,
    group_by: Sequence[str] = (),
    extra_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC per group, with ``n_late`` and ``n_on_time``.

    AUC is the fraction of late/on-time pairs in which the late row scores higher, with ties counted
    as half; it is null if a class is absent. Pairs are counted from running totals over distinct
    scores and never materialized. Labels other than 0 and 1 are ignored. Rows matching each
    condition in ``extra_counts`` are counted in the same pass.
    """
    conditions = {
        "n_late": col(label) == 1,
        "n_on_time": col(label) == 0,
        **(extra_counts or {}),
    }
    n_late = col("n_late").cast("double")
    n_on_time = col("n_on_time")

    def merge_partials(
        partials: DataFrame, keys: Sequence[str], order_by: str
    ) -> DataFrame:
        """Merge ordered partial aggregates. Late rows outrank on-time rows in earlier partials."""
        concordant_pairs = col("wins") + n_late * _exclusive_running_sum(
            "n_on_time", keys, [order_by]
        )
        totals = (sum_or_zero(name).alias(name) for name in (*conditions, "wins"))
        return partials.withColumn("wins", concordant_pairs).groupBy(*keys).agg(*totals)

    per_score = df.groupBy(*group_by, score).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    ties = _with_range_id(per_score, [*group_by, score]).withColumn(
        "wins", n_late * n_on_time / 2
    )
    per_group = merge_partials(
        merge_partials(ties, [*group_by, _RANGE_ID_COLUMN], score),
        group_by,
        _RANGE_ID_COLUMN,
    )
    auc = try_divide("wins", n_late * n_on_time)
    return per_group.select(*group_by, *conditions, auc.alias("auc"))


def _binned_roc_auc(
    df: DataFrame, score: str, label: str, group_by: Sequence[str]
) -> DataFrame:
    """Estimate ROC AUC by treating scores in a bin as tied, with ``max_error`` as the bound."""
    per_bin = df.groupBy(*group_by, floor(col(score) * SCORE_BINS).alias("bin")).agg(
        count_if(col(label) == 1).alias("late"),
        count_if(col(label) == 0).alias("on_time"),
        (F.min(score) < F.max(score)).alias("mixed"),
    )
    n_late = col("late").cast("double")
    tie_correction = n_late * col("on_time") / 2
    n_pairs = F.sum(n_late) * F.sum("on_time")
    max_pair_error = sum_or_zero(when(col("mixed"), tie_correction))
    # Window partitions have only one row per bin.
    concordant_pairs = (
        n_late * _exclusive_running_sum("on_time", group_by, ["bin"]) + tie_correction
    )
    return (
        per_bin.withColumn("wins", concordant_pairs)
        .groupBy(*group_by)
        .agg(
            F.sum("late").alias("n_late"),
            F.sum("on_time").alias("n_on_time"),
            try_divide(F.sum("wins"), n_pairs).alias("auc"),
            ratio_or_zero(max_pair_error, n_pairs).alias("max_error"),
        )
    )


def estimated_roc_auc(
    df: DataFrame, score: str, label: str, group_by: Sequence[str], tolerance: float
) -> DataFrame:
    """Estimate ``roc_auc`` for scores in [0, 1] to within ``tolerance``, usually without a sort.

    Scores are counted in narrow bins. A group falls back to the exact computation only if too many
    pairs share a bin, which happens with very few rows or tightly clustered scores.
    """
    estimates = checkpointed(_binned_roc_auc(df, score, label, group_by))
    within_tolerance = col("max_error") <= tolerance
    auc_df = estimates.filter(within_tolerance).drop("max_error")
    # Group columns can be null, so wrap them in a struct for a null-safe join.
    join_key = struct(*group_by)
    fallback_groups = estimates.filter(~within_tolerance).select(
        join_key.alias("blurred_group")
    )
    if n_fallback_groups := fallback_groups.count():
        lookup_df = broadcast_if_small(fallback_groups, n_fallback_groups)
        fallback_df = df.join(lookup_df, join_key == col("blurred_group"), "left_semi")
        auc_df = auc_df.unionByName(roc_auc(fallback_df, score, label, group_by))
    return auc_df
