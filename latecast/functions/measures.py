"""Monetary and shipping delay measures, computed from the standard order line columns.

NaN is treated as null throughout, and results are not rounded.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, try_subtract, when

from latecast.functions.numbers import nan_as_null


def _ratio_if_positive(
    numerator: str, denominator: str | Column, fallback: float | None
) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, else ``fallback``."""
    denominator = nan_as_null(denominator)
    return when(
        denominator > 0, nan_as_null(try_divide(numerator, denominator))
    ).otherwise(fallback)


def discount_ratio(without_price: float | None = 0.0) -> Column:
    """Return line discount / unit price, or ``without_price`` for a null or non-positive price.

    The discount covers the whole line, so the ratio can exceed 1 for larger quantities.
    """
    return _ratio_if_positive("item_discount", "item_price", without_price)


def clamped_discount_ratio() -> Column:
    """Return the discount ratio clamped to [0, 1]; a null ratio stays null."""
    ratio = discount_ratio()
    return when(ratio < 0, 0.0).when(ratio > 1, 1.0).otherwise(ratio)


def discount_rate() -> Column:
    """Normalize the discount rate to a fraction. Values above 1 were stored as percentages."""
    rate = nan_as_null("item_discount_rate")
    return when(rate > 1, rate / 100).otherwise(rate)


def order_amount() -> Column:
    """Return the line amount before discount."""
    return nan_as_null(col("item_price") * col("item_quantity"))


def net_amount() -> Column:
    """Return the line amount after discount."""
    return nan_as_null(order_amount() - col("item_discount"))


def profit_ratio() -> Column:
    """Return profit / gross line amount if that amount is positive, else null."""
    return _ratio_if_positive("order_profit", order_amount(), None)


def profit_margin_ratio() -> Column:
    """Return profit / recorded sales if sales are positive, else 0."""
    return _ratio_if_positive("order_profit", "sales_amount", 0.0)


def shipping_delay_days() -> Column:
    """Return actual minus scheduled shipping days; negative for early deliveries."""
    return try_subtract("days_real", "days_scheduled")
