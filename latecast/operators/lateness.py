"""Historical late delivery analysis by label, category, order time, value and customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    isnotnull,
    try_divide,
    when,
)

from latecast.functions import measures
from latecast.functions.numbers import sum_or_zero
from latecast.functions.risk import is_labelled
from latecast.operators.features import filter_labelled, with_derived_columns
from latecast.operators.frames import grand_total, create_literal_df, unpivot_columns
from latecast.operators.ordering import roc_auc, with_rank, with_running_total
from latecast.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TIME_FEATURES

BANDED_MEASURES = (
    "discount_ratio",
    "order_amount",
    "item_profit_ratio",
    "item_quantity",
)
OUTCOME_MEASURES = (
    "days_real",
    "order_profit",
    "benefit_per_order",
    "item_profit_ratio",
    "shipping_delay_days",
)

# Percentage of lines that must meet a delivery SLA for it to count as dependable.
DEPENDABLE_PCT = 90


def class_balance(lines: DataFrame) -> DataFrame:
    """Return the line count and share per label, including null and invalid labels."""
    counts = lines.groupBy(col("late_delivery_risk").alias("label")).agg(
        count("*").alias("n_lines")
    )
    return counts.withColumn("share", col("n_lines") / grand_total(counts, "n_lines"))


def category_late_rates(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the late rate (of labelled lines) and late share (of all lines) per feature value."""
    values = unpivot_columns(
        lines,
        features,
        "feature",
        "category_value",
        "string",
        keep=["late_delivery_risk"],
    )
    counts = values.groupBy("feature", "category_value").agg(
        count("*").alias("n_lines"),
        count_if(is_labelled()).alias("n_labelled"),
        count_if(col("late_delivery_risk") == 1).alias("n_late"),
    )
    return counts.withColumns(
        {
            "late_rate": try_divide("n_late", "n_labelled"),
            "late_share": try_divide("n_late", "n_lines"),
        }
    )


def late_rate_by_category(
    lines: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Rank the values of each categorical feature by descending late rate."""
    order_by = [desc_nulls_last("late_rate"), asc_nulls_last("category_value")]
    ranked = with_rank(
        category_late_rates(lines, features), ["feature"], order_by, "position", 1
    )
    return ranked.withColumn("position", col("position").cast("int"))


def late_rate_by_order_time(lines: DataFrame) -> DataFrame:
    """Compute the late rate per order hour, weekday and month. Undated lines group under null."""
    labelled_df = with_derived_columns(filter_labelled(lines))
    return (
        labelled_df.unpivot("label", list(TIME_FEATURES), "feature", "time_value")
        .groupBy("feature", "time_value")
        .agg(count("*").alias("n_lines"), F.sum("label").alias("n_late"))
        .withColumn("late_rate", try_divide("n_late", "n_lines"))
    )


def _unpivot_labelled_measures(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one (label, measure, value) row per labelled line and non-null measure."""
    wide_df = with_derived_columns(filter_labelled(lines)).withColumn(
        "order_amount", measures.order_amount()
    )
    long_df = unpivot_columns(
        wide_df, columns, "measure", "value", "double", keep=["label"]
    )
    return long_df.filter(isnotnull("value"))


def late_rate_by_value_band(
    lines: DataFrame, columns: Sequence[str] = BANDED_MEASURES, n_bands: int = 10
) -> DataFrame:
    """Compute the late rate per exact quantile band of each measure. Equal values share a band."""
    histogram = (
        _unpivot_labelled_measures(lines, columns)
        .groupBy("measure", "value")
        .agg(count("*").alias("n_lines"), F.sum("label").alias("n_late"))
    )
    band = expr(f"int(1 + {int(n_bands)} * weight_before DIV weight_total)")
    return (
        with_running_total(histogram, ["measure"], ["value"], "n_lines")
        .groupBy("measure", band.alias("band"))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("n_lines").alias("n_lines"),
            (F.sum("n_late") / F.sum("n_lines")).alias("late_rate"),
        )
    )


def late_rate_by_customer(lines: DataFrame) -> DataFrame:
    """Compute the late rate, late order count and affected sales per customer.

    Lines are pre-aggregated by order to mitigate skew from very large customers.
    """
    is_late = col("label") == 1
    orders = (
        with_derived_columns(lines)
        .groupBy("customer_id", "order_id")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_labelled("label")).alias("n_labelled"),
            count_if(is_late).alias("n_late"),
            F.sum(when(is_late, col("sales_amount"))).alias("late_sales"),
            F.sum("shipping_delay_days").alias("delay_days"),
            count("shipping_delay_days").alias("n_delays"),
        )
    )
    return orders.groupBy("customer_id").agg(
        F.sum("n_lines").alias("n_lines"),
        count("order_id").alias("n_orders"),
        count_if(col("n_late") > 0).alias("n_late_orders"),
        try_divide(F.sum("n_late"), F.sum("n_labelled")).alias("late_rate"),
        sum_or_zero("late_sales").alias("late_sales"),
        try_divide(F.sum("delay_days"), F.sum("n_delays")).alias("avg_delay_days"),
    )


def shipping_sla_compliance(
    lines: DataFrame, target_pct: int = DEPENDABLE_PCT
) -> DataFrame:
    """Compute the SLA breach rate and an achievable SLA per shipping mode and scheduled days.

    ``dependable_days`` is the shortest SLA that at least ``target_pct`` percent of the lines met.
    """
    sla_keys = ("shipping_mode", "days_scheduled")
    valid_df = lines.dropna(subset=["days_scheduled", "days_real"])
    histogram = valid_df.groupBy(*sla_keys, "days_real").agg(count("*").alias("n"))
    # Window partitions are small: one row per distinct number of days.
    sla_window = Window.partitionBy(*sla_keys)
    cumulative_count = F.sum("n").over(sla_window.orderBy("days_real"))
    meets_target = 100 * cumulative_count >= target_pct * F.sum("n").over(sla_window)
    days, n_lines = col("days_real"), F.sum("n")
    n_breached = sum_or_zero(when(days > col("days_scheduled"), col("n")))
    return (
        histogram.withColumn("enough", meets_target)
        .groupBy(*sla_keys)
        .agg(
            n_lines.alias("n_lines"),
            (n_breached / n_lines).alias("broken_share"),
            (F.sum(days * col("n")) / n_lines).alias("mean_days_real"),
            F.min(when(col("enough"), days)).alias("dependable_days"),
        )
    )


def screen_for_leakage(lines: DataFrame) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric column against the late label.

    An AUC far from 0.5 on a column that is not ``is_safe`` indicates target leakage.
    """
    columns = NUMERIC_FEATURES + OUTCOME_MEASURES
    auc_df = roc_auc(
        _unpivot_labelled_measures(lines, columns), "value", "label", ["measure"]
    )
    measures_df = create_literal_df(
        lines.sparkSession,
        [(column, column in NUMERIC_FEATURES) for column in columns],
        {"measure": "string", "is_safe": "boolean"},
    )
    return measures_df.join(auc_df, "measure", "left").fillna(
        0, ["n_late", "n_on_time"]
    )
