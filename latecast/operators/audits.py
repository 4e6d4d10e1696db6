"""Data-quality checks on the order history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from latecast.functions import measures
from latecast.functions.numbers import nan_as_null
from latecast.functions.risk import is_labelled
from latecast.functions.times import parse_order_time, seconds_between
from latecast.operators.frames import (
    grand_total,
    unpivot_columns,
    nans_as_nulls,
    with_column_once,
)

# Absolute tolerance for comparing discount rates.
RATE_TOLERANCE = 1e-6
# Absolute tolerance for comparing amounts, allowing for rounding to whole cents.
CENT_TOLERANCE = 0.0051

LATE_STATUS = "Late delivery"

# String columns with a documented set of allowed values.
VOCABULARY_FIELDS = (
    "customer_segment",
    "delivery_status",
    "market",
    "order_region",
    "order_status",
    "shipping_mode",
)


def find_unparseable_times(lines: DataFrame) -> DataFrame:
    """Return one row per non-null order or shipping timestamp that cannot be parsed."""
    timestamps = lines.unpivot(
        ["order_item_id", "order_id"],
        ["order_date", "shipping_date"],
        "column_name",
        "raw_text",
    )
    is_unparseable = isnotnull("raw_text") & parse_order_time("raw_text").isNull()
    return timestamps.filter(is_unparseable).select(
        "order_item_id", "column_name", "order_id", "raw_text"
    )


def find_shipped_before_ordered(lines: DataFrame) -> DataFrame:
    """Return order lines shipped before their order time, with the difference in minutes."""
    timestamps = struct(
        parse_order_time("order_date").alias("order_time"),
        parse_order_time("shipping_date").alias("ship_time"),
    )
    order_time = col("order_time")
    ship_time = col("ship_time")
    return (
        with_column_once(lines, "times", timestamps)
        .select("order_item_id", "order_id", "times.*")
        .filter(ship_time < order_time)
        .withColumn(
            "minutes_early",
            (seconds_between(ship_time, order_time) / 60).cast("bigint"),
        )
    )


def find_discount_rate_mismatches(lines: DataFrame) -> DataFrame:
    """Return order lines whose raw stored discount rate differs from discount divided by price."""
    abs_diff = nan_as_null(F.abs(col("computed_ratio") - col("item_discount_rate")))
    return (
        lines.select(
            "order_item_id",
            "order_id",
            "item_price",
            "item_discount",
            "item_discount_rate",
            measures.discount_ratio(without_price=None).alias("computed_ratio"),
        )
        .withColumn("abs_diff", abs_diff)
        .filter(col("abs_diff") > RATE_TOLERANCE)
    )


def reconcile_discounts(lines: DataFrame) -> DataFrame:
    """Count order lines by the first rule that reconciles their discount with the stored rate."""

    def is_close(left: Column, right: Column, tolerance: float) -> Column:
        return F.abs(left - right) <= tolerance

    computed_ratio = measures.discount_ratio(without_price=None)
    stored_rate = col("item_discount_rate")
    normalized_rate = measures.discount_rate()
    discount = col("item_discount")
    unit_discount = normalized_rate * col("item_price")
    line_discount = unit_discount * col("item_quantity")
    verdict = (
        when(computed_ratio.isNull() | stored_rate.isNull(), "not_comparable")
        .when(is_close(computed_ratio, stored_rate, RATE_TOLERANCE), "match")
        .when(is_close(computed_ratio, normalized_rate, RATE_TOLERANCE), "percent")
        .when(is_close(discount, unit_discount, CENT_TOLERANCE), "rounding")
        .when(is_close(discount, line_discount, CENT_TOLERANCE), "whole_line")
        .otherwise("unexplained")
    )
    counts = (
        nans_as_nulls(lines)
        .groupBy(verdict.alias("verdict"))
        .agg(count("*").alias("n_lines"))
    )
    return counts.withColumn("share", col("n_lines") / grand_total(counts, "n_lines"))


def audit_delivery_status(
    lines: DataFrame, label_column: str = "late_delivery_risk"
) -> DataFrame:
    """Count order lines per delivery status, along with late, missing and conflicting labels."""

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    # The per-status counts and the grand total reuse this aggregate, so Spark scans the input once.
    valid_label = when(is_labelled(label_column), col(label_column)).alias("label")
    status_label_counts = lines.groupBy("delivery_status", valid_label).count()
    expected_label = (col("delivery_status") == LATE_STATUS).cast("int")
    status_counts = status_label_counts.groupBy("delivery_status").agg(
        F.sum("count").alias("n_lines"),
        count_lines_where(col("label") == 1).alias("n_late"),
        count_lines_where(isnull("label")).alias("n_unlabelled"),
        count_lines_where(col("label") != expected_label).alias("n_conflicts"),
    )
    pct = 100 * col("n_lines") / grand_total(status_label_counts, "count")
    return status_counts.select(
        "delivery_status",
        "n_lines",
        pct.alias("pct"),
        "n_late",
        "n_unlabelled",
        "n_conflicts",
    )


def find_undocumented_values(
    lines: DataFrame,
    allowed_values: DataFrame,
    fields: Sequence[str] = VOCABULARY_FIELDS,
) -> DataFrame:
    """Return non-null values outside their field's allowed values, with order line counts."""
    value_counts = (
        unpivot_columns(lines, fields, "field_name", "found_value", "string")
        .filter(isnotnull("found_value"))
        .groupBy("field_name", "found_value")
        .agg(count("*").alias("n_lines"))
    )
    vocabulary = allowed_values.withColumnRenamed("allowed_value", "found_value")
    return value_counts.join(vocabulary, ["field_name", "found_value"], "left_anti")
