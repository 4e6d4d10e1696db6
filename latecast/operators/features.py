"""Order line features known at order time, and outcome measures for reporting."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from latecast.errors import LeakageError
from latecast.functions import measures
from latecast.functions.risk import is_labelled
from latecast.functions.times import parse_order_time, time_features, time_literal
from latecast.operators.frames import nans_as_nulls, repartition_if_small
from latecast.schemas import (
    DERIVED_OUTCOME_COLUMNS,
    OUTCOME_COLUMNS,
    PII_COLUMNS,
    SAFE_FEATURES,
)

# Inputs of the prototype model, which uses outcome columns only to demonstrate target leakage.
PROTOTYPE_CATEGORICALS = ("shipping_mode", "order_region")
PROTOTYPE_NUMERICS = (
    "item_quantity",
    "item_price",
    "item_discount",
    "order_profit",
    "days_real",
    "days_scheduled",
    "shipping_delay_days",
)


def check_no_leakage(features: Iterable[str]) -> None:
    """Raise ``LeakageError`` if any feature is an outcome or PII column."""
    forbidden = {*OUTCOME_COLUMNS, *DERIVED_OUTCOME_COLUMNS, *PII_COLUMNS}
    if leaked := [feature for feature in features if feature.lower() in forbidden]:
        raise LeakageError(
            f"Outcome or personal columns cannot be features: {', '.join(leaked)}"
        )


def filter_labelled(lines: DataFrame) -> DataFrame:
    """Return the order lines with a known outcome."""
    return lines.filter(is_labelled())


def split_by_order_time(
    lines: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those ordered before and at or after ``cutoff``, dropping undated lines."""
    is_before_cutoff = parse_order_time("order_date") < time_literal(cutoff)
    return lines.filter(is_before_cutoff), lines.filter(~is_before_cutoff)


def with_derived_columns(lines: DataFrame) -> DataFrame:
    """Replace NaN with null and add the label, order time, derived features and shipping delay.

    Columns that the caller does not select are pruned, so they are neither read nor computed.
    """
    derived = {
        "label": col("late_delivery_risk"),
        "order_time": parse_order_time("order_date"),
        "discount_ratio": measures.discount_ratio(),
        "shipping_delay_days": measures.shipping_delay_days(),
    }
    return (
        nans_as_nulls(lines)
        .withColumns(derived)
        .withColumns(time_features("order_time"))
    )


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition a small order line input across cores before expensive per-row work."""
    return repartition_if_small(lines, "order_item_id")


def select_safe_features(
    lines: DataFrame, features: Sequence[str] = SAFE_FEATURES
) -> DataFrame:
    """Check for leakage, then select the line key, label and requested features for training."""
    check_no_leakage(features)
    return with_derived_columns(lines).select("order_item_id", "label", *features)


def select_complete_cases(lines: DataFrame) -> DataFrame:
    """Select the prototype model's training columns, dropping rows with missing values."""
    columns = ("order_item_id", "label", *PROTOTYPE_CATEGORICALS, *PROTOTYPE_NUMERICS)
    return with_derived_columns(lines).select(*columns).dropna()


def outcome_features(lines: DataFrame) -> DataFrame:
    """Return each line's order time, shipping time, shipping delay and profit margin."""
    return lines.select(
        "order_item_id",
        parse_order_time("order_date").alias("order_time"),
        parse_order_time("shipping_date").alias("ship_time"),
        measures.shipping_delay_days().alias("shipping_delay_days"),
        measures.profit_margin_ratio().alias("profit_margin_ratio"),
    )


def line_amounts(lines: DataFrame) -> DataFrame:
    """Return each line's gross and net amounts, profit ratio and comparable discount rates."""
    return lines.select(
        "order_item_id",
        measures.order_amount().alias("order_amount"),
        measures.net_amount().alias("net_amount"),
        measures.profit_ratio().alias("profit_ratio"),
        measures.discount_rate().alias("discount_rate"),
        measures.clamped_discount_ratio().alias("clamped_discount_ratio"),
    )
