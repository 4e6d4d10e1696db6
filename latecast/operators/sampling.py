"""Reproducible splits, folds, samples and class weights for training.

Random values are derived by hashing the order line key and the seed. Unlike ``randomSplit`` and
``sample``, the result is independent of row order, file layout, other rows and task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

# Defaults: a fixed seed, an 80/20 train/test split and three folds.
SEED = 42
TRAIN_FRACTION = 0.8
NUM_FOLDS = 3

# Size and fields of the sample for quick validation runs; none of the fields contains PII.
VALIDATION_SAMPLE_SIZE = 100
VALIDATION_SAMPLE_FIELDS = (
    "order_id",
    "days_scheduled",
    "days_real",
    "benefit_per_order",
    "sales_per_customer",
    "delivery_status",
    "late_delivery_risk",
    "category_name",
    "customer_city",
    "customer_country",
    "customer_segment",
    "customer_state",
    "department_name",
    "market",
    "order_city",
    "order_country",
    "order_region",
    "order_state",
    "order_status",
    "product_price",
    "shipping_mode",
    "payment_type",
    "item_discount",
    "item_quantity",
    "sales_amount",
    "item_total",
)


def _seeded_uniform(salt: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) per order line; different salts give independent values."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), col("order_item_id").cast("bigint"))
    return shiftrightunsigned(key_hash, 11) / float(2**53)


def with_split(
    lines: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'train' with probability ``train_fraction``, otherwise 'test'."""
    split = when(_seeded_uniform("split", seed) < train_fraction, "train").otherwise(
        "test"
    )
    return lines.withColumn("split", split)


def with_subsample(split_df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Add ``sampled``: true for about ``fraction`` of training rows, false for all test rows."""
    is_sampled = (col("split") == "train") & (
        _seeded_uniform("subsample", seed) < fraction
    )
    return split_df.withColumn("sampled", is_sampled)


def assign_fold(num_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Return each row's cross-validation fold, uniform from 0 to ``num_folds - 1``."""
    return floor(_seeded_uniform("fold", seed) * num_folds).cast("int")


def with_fold(
    split_df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold`` to the training rows; it is null for test rows."""
    fold = when(col("split") == "train", assign_fold(num_folds, seed))
    return split_df.withColumn("fold", fold)


def late_weight() -> Column:
    """Return an aggregate for the ratio of on-time to late rows; an absent class counts as 1."""
    on_time_count, late_count = (
        greatest(count_if(col("label") == c), lit(1)) for c in (0, 1)
    )
    return on_time_count / late_count


def with_class_weight(lines: DataFrame, weight: float | None = None) -> DataFrame:
    """Add a ``weight`` column that gives the late and on-time classes equal total weight.

    Pass the late-class ``weight`` if it is already known, to avoid an extra scan of the labels.
    """
    late_class_weight = (
        lines.select(late_weight()).scalar() if weight is None else lit(weight)
    )
    return lines.withColumn(
        "weight", when(col("label") == 1, late_class_weight).otherwise(1.0)
    )


def select_validation_sample(
    lines: DataFrame, size: int = VALIDATION_SAMPLE_SIZE
) -> DataFrame:
    """Return the key and validation fields of the first ``size`` rows by ``order_item_id``."""
    projected_df = lines.select("order_item_id", *VALIDATION_SAMPLE_FIELDS)
    return projected_df.orderBy("order_item_id").limit(size)
