"""Data profiling reports on the order history, as rows of ``(section, item, figure)``."""

from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, when

from latecast.functions.risk import is_labelled
from latecast.operators import statistics
from latecast.operators.correlation import correlation, correlations
from latecast.operators.features import repartition_lines, with_derived_columns
from latecast.operators.frames import unpivot_columns, nans_as_nulls
from latecast.schemas import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ORDER_LINES,
    SAFE_FEATURES,
)
from latecast.session import checkpointed

# Number of columns to report in the 'nulls' section, ranked by null count.
TOP_MISSING_COLUMNS = 15

CARDINALITY_COLUMNS = (
    *CATEGORICAL_FEATURES,
    "order_country",
    "order_city",
    "product_card_id",
    "customer_id",
    "order_id",
)


def column_null_counts(lines: DataFrame) -> DataFrame:
    """Rank all columns by their null and NaN count. Empty strings do not count as missing."""
    return statistics.count_nulls(nans_as_nulls(lines), lines.columns)


def column_cardinalities(lines: DataFrame) -> DataFrame:
    """Estimate the distinct count of each candidate categorical and key column."""
    return statistics.estimate_cardinalities(lines, CARDINALITY_COLUMNS)


def numeric_summary(lines: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min and max of the numeric features, profit and delay."""
    columns = (*NUMERIC_FEATURES, "order_profit", "shipping_delay_days")
    return statistics.describe_columns(with_derived_columns(lines), columns)


def _with_outcome(lines: DataFrame) -> DataFrame:
    """Add the derived columns and ``is_late``: the label if it is 0 or 1, otherwise null."""
    is_late = when(is_labelled("label"), col("label"))
    return with_derived_columns(lines).withColumn("is_late", is_late)


def compute_correlation_matrix(lines: DataFrame) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the label."""
    numeric_df = _with_outcome(repartition_lines(lines)).selectExpr(
        *NUMERIC_FEATURES, "is_late AS label"
    )
    return correlations(numeric_df, list(combinations(numeric_df.columns, 2)))


def _null_count_exprs(columns: Iterable[str]) -> dict[str, str]:
    return {column: f"count(*) - count({column})" for column in columns}


def _build_global_sections(df: DataFrame, **sections: Mapping[str, str]) -> DataFrame:
    """Evaluate all sections' SQL aggregates in one pass, limiting 'nulls' to its top columns."""
    structs_sql = ", ".join(
        f"struct('{section}' AS section, '{item}' AS item, double({agg_sql}) AS figure)"
        for section, items in sections.items()
        for item, agg_sql in items.items()
    )
    metrics_df = df.selectExpr(f"array({structs_sql}) AS figures").selectExpr(
        "inline(figures)"
    )
    rank = row_number().over(
        Window.partitionBy("section").orderBy(desc("figure"), "item")
    )
    is_reported = (col("section") != "nulls") | (rank <= TOP_MISSING_COLUMNS)
    return metrics_df.withColumn("listed", is_reported).filter("listed").drop("listed")


def _count_by_label(lines: DataFrame, *columns: str, **additive_aggs: str) -> DataFrame:
    """Group by label and ``columns``, computing the row count ``n`` and any ``additive_aggs``."""
    agg_exprs = (
        expr(f"{sql} AS {name}")
        for name, sql in ({"n": "count(*)"} | additive_aggs).items()
    )
    return lines.groupBy("label", "is_late", *columns).agg(*agg_exprs)


def _build_grouped_sections(counts_df: DataFrame, *segment_columns: str) -> DataFrame:
    """Compute class balance and per-segment late rates from the output of ``_count_by_label``."""
    sections = ["class_balance", *segment_columns]
    renamed_df = counts_df.withColumnRenamed("label", "class_balance")
    late_rate = "sum(is_late * n) / sum(nvl2(is_late, n, NULL))"
    metric_expr = expr(f"if(section = 'class_balance', sum(n), {late_rate}) AS figure")
    unpivoted_df = unpivot_columns(
        renamed_df, sections, "section", "item", "string", keep=["is_late", "n"]
    )
    return unpivoted_df.groupBy("section", "item").agg(metric_expr)


def build_training_profile(lines: DataFrame) -> DataFrame:
    """Profile the training data: row count, class balance, nulls, correlations and late rates."""
    derived_df = _with_outcome(lines)
    segment_columns = ("shipping_mode", "order_region")
    null_exprs = _null_count_exprs(["label", *SAFE_FEATURES])
    null_aggs = {f"no_{column}": sql for column, sql in null_exprs.items()}
    counts_df = checkpointed(_count_by_label(derived_df, *segment_columns, **null_aggs))
    global_df = _build_global_sections(
        counts_df,
        rows={"all": "coalesce(sum(n), 0)"},
        nulls={column: f"coalesce(sum(no_{column}), 0)" for column in null_exprs},
    )
    label_corr_df = correlations(
        derived_df, [(name, "is_late") for name in NUMERIC_FEATURES]
    ).selectExpr(
        "'label_correlation' AS section", "variable_a AS item", "correlation AS figure"
    )
    return global_df.unionByName(label_corr_df).unionByName(
        _build_grouped_sections(counts_df, *segment_columns)
    )


def build_outcome_profile(lines: DataFrame) -> DataFrame:
    """Profile the full table, including outcomes: nulls, class balance, delay and profit."""
    derived_df = _with_outcome(lines)
    global_df = _build_global_sections(
        derived_df,
        nulls=_null_count_exprs(ORDER_LINES),
        delay={
            "mean": "avg(shipping_delay_days)",
            "discount_correlation": correlation(
                "shipping_delay_days", "discount_ratio"
            ),
        },
        order_profit={
            "count": "count(order_profit)",
            "mean": "avg(order_profit)",
            "stddev": statistics.stddev("order_profit"),
            "min": "min(order_profit)",
            "max": "max(order_profit)",
        },
    )
    return global_df.unionByName(_build_grouped_sections(_count_by_label(derived_df)))
