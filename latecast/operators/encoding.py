"""Feature preprocessing as DataFrames: imputation, indexing, encoding and scaling.

These operators expose the fitted statistics and output of each preprocessing step. They use exact
medians and support vocabularies of any size.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    row_number,
    struct,
    try_divide,
    when,
)

from latecast.functions.numbers import number_array, sum_or_zero
from latecast.operators.frames import broadcast_if_small, unpivot_columns, pad_with_keys
from latecast.operators.ordering import lower_medians, with_rank
from latecast.operators.statistics import approximate_medians
from latecast.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SAFE_FEATURES
from latecast.session import checkpointed, run_concurrently

# Maximum cardinality for one-hot encoding. Null counts as a distinct value.
ONE_HOT_LIMIT = 50

# Slot kinds, in feature vector order.
SLOT_KINDS = ("one_hot", "index", "numeric")


def impute_medians(
    features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Impute null numeric features with their medians and count the missing values per line."""
    medians = dict(
        approximate_medians(features, columns).select("feature", "median").collect()
    )
    n_missing = " + ".join(f"int({column} IS NULL)" for column in columns)
    counted_df = features.selectExpr(
        "order_item_id", *columns, f"{n_missing} AS n_missing"
    )
    return counted_df.fillna(
        {name: value for name, value in medians.items() if value is not None}
    )


def category_counts(
    features: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Count lines per feature and value (cast to string). Every feature gets a row for null."""
    keys = ("feature", "category_value")
    counts = unpivot_columns(features, columns, *keys, "string").groupBy(*keys).count()
    n_lines = sum_or_zero("count").alias("n_lines")
    return pad_with_keys(counts, "feature", columns).groupBy(*keys).agg(n_lines)


def encoding_plan(counts: DataFrame, one_hot_limit: int = ONE_HOT_LIMIT) -> DataFrame:
    """Derive each feature's cardinality, encoding and slot count from ``category_counts``."""
    n_distinct = count_if(col("n_lines") > 0)
    is_one_hot = n_distinct <= one_hot_limit
    return counts.groupBy("feature").agg(
        n_distinct.alias("n_distinct"),
        when(is_one_hot, "one_hot").otherwise("index").alias("encoding"),
        when(is_one_hot, count("category_value"))
        .otherwise(1)
        .cast("int")
        .alias("width"),
    )


def index_order() -> list[Column]:
    """Return the category sort order: descending frequency, ties alphabetical, null last."""
    return [isnull("category_value"), desc("n_lines"), asc("category_value")]


def category_index(counts: DataFrame) -> DataFrame:
    """Index each value in ``category_counts``. Null and unseen values share the last index."""
    ranked = with_rank(counts, ["feature"], index_order(), "value_index", 0)
    return ranked.selectExpr("feature", "category_value", "int(value_index)", "n_lines")


def _stddev_from_sums(sum_col: str, sum_squares_col: str) -> Column:
    """Return the sample standard deviation over ``n_all`` lines, or 0 if it is undefined."""
    sum_squared_deviations = (
        f"greatest({sum_squares_col} - {sum_col} * ({sum_col} / n_all), 0)"
    )
    return expr(f"if(n_all > 1, sqrt({sum_squared_deviations} / (n_all - 1)), 0D)")


def _categorical_slots(index_df: DataFrame) -> DataFrame:
    """Build one-hot and index slots, deriving their stddev from counts to avoid another scan."""
    value_index = col("value_index").cast("double")
    top_category = when(
        isnotnull("category_value") & (value_index < ONE_HOT_LIMIT),
        struct("category_value", "value_index", "n_lines"),
    )
    feature_stats = index_df.groupBy("feature").agg(
        (count_if(col("n_lines") > 0) <= ONE_HOT_LIMIT).alias("one_hot"),
        F.sum("n_lines").alias("n_all"),
        F.sum(value_index * col("n_lines")).alias("total"),
        F.sum(value_index * value_index * col("n_lines")).alias("squares"),
        F.max(value_index).alias("fill"),
        collect_list(top_category).alias("leading_values"),
    )
    is_one_hot = col("one_hot")
    # One-hot features get one slot per category; indexed features get one with a null category.
    values = when(is_one_hot, col("leading_values")).otherwise(array(lit(None)))
    slots = feature_stats.select("*", inline(values))
    one_hot_stddev = _stddev_from_sums("n_lines", "n_lines")
    index_stddev = _stddev_from_sums("total", "squares")
    return slots.withColumns(
        {
            "kind": when(is_one_hot, "one_hot").otherwise("index"),
            "stddev": when(is_one_hot, one_hot_stddev).otherwise(index_stddev),
        }
    )


def _numeric_slots(features: DataFrame) -> DataFrame:
    """Build numeric slots from a single scan that counts lines per distinct value.

    Deviations are taken from the median, so imputed values contribute nothing to the sums.
    """
    values = unpivot_columns(features, NUMERIC_FEATURES, "feature", "value", "double")
    histogram = checkpointed(values.groupBy("feature", "value").count())
    medians = lower_medians(
        histogram.filter(isnotnull("value")), "feature", "value", "count"
    )
    deviation = col("value") - col("median")
    return (
        pad_with_keys(histogram, "feature", NUMERIC_FEATURES)
        # Safe to broadcast: there is one median per feature.
        .join(broadcast(medians), "feature", "left")
        .groupBy("feature")
        .agg(
            F.max("median").alias("fill"),
            F.sum("count").alias("n_all"),
            F.sum(deviation * col("count")).alias("total"),
            F.sum(deviation * deviation * col("count")).alias("squares"),
        )
        .withColumns(
            {"kind": lit("numeric"), "stddev": _stddev_from_sums("total", "squares")}
        )
    )


def _index_and_slots(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the category index and the slots with their ``stddev`` and null ``fill`` value."""
    index_df, numeric_slots = run_concurrently(
        features.sparkSession,
        [
            lambda: checkpointed(category_index(category_counts(features))),
            lambda: checkpointed(_numeric_slots(features)),
        ],
    )
    slots = _categorical_slots(index_df).unionByName(
        numeric_slots, allowMissingColumns=True
    )
    # This unpartitioned window is small: one row per slot, at most ONE_HOT_LIMIT per feature.
    slot_window = Window.orderBy(
        array_position(lit(list(SLOT_KINDS)), col("kind")),
        array_position(lit(list(SAFE_FEATURES)), col("feature")),
        "value_index",
    )
    slot = (row_number().over(slot_window) - 1).alias("slot")
    return index_df, slots.select(
        slot, "feature", "kind", "category_value", "stddev", "fill"
    )


def slot_scales(features: DataFrame) -> DataFrame:
    """Describe each feature vector slot, including the standard deviation used to scale it."""
    _, slots = _index_and_slots(features)
    return slots.drop("fill")


def _vector_entry_for_feature(
    feature: str, slots: Sequence[Row]
) -> tuple[Column, Column]:
    """Return expressions for a feature's active slot and its scaled value, which may be null."""
    first_slot = slots[0]
    if first_slot.kind == "one_hot":
        values = lit([slot.category_value for slot in slots])
        position = nullifzero(array_position(values, col(feature).cast("string"))).cast(
            "int"
        )
        scaled = number_array(
            (1 / slot.stddev if slot.stddev else 0 for slot in slots), "double"
        )
        return position + (first_slot.slot - 1), element_at(scaled, position)
    input_col = f"{feature}_index" if first_slot.kind == "index" else feature
    value = coalesce(col(input_col).cast("double"), lit(first_slot.fill))
    return lit(first_slot.slot), try_divide(value, lit(first_slot.stddev))


def with_indexes(
    features: DataFrame, index_df: DataFrame, sizes: Mapping[str, int]
) -> DataFrame:
    """Join ``<feature>_index`` to the lines. ``sizes`` maps each feature to its cardinality."""
    for feature, n_values in sizes.items():
        join_key = f"{feature}_text"
        lookup_df = index_df.filter(col("feature") == feature).selectExpr(
            f"category_value AS {join_key}", f"value_index AS {feature}_index"
        )
        keyed_df = features.withColumn(join_key, col(feature).cast("string"))
        features = keyed_df.join(
            broadcast_if_small(lookup_df, n_values), join_key, "left"
        )
    return features


def scaled_vectors(features: DataFrame) -> DataFrame:
    """Return each line's imputed, encoded and scaled sparse vector as non-zero slots and values.

    Values are divided by their slot's standard deviation but not centred, to preserve sparsity.
    """
    index_df, slots_df = _index_and_slots(features)
    slots = sorted(slots_df.collect())
    by_feature = {
        name: list(group) for name, group in groupby(slots, lambda slot: slot.feature)
    }
    entries = {}
    for name, feature_slots in by_feature.items():
        entries[f"{name}_slot"], entries[f"{name}_scaled"] = _vector_entry_for_feature(
            name, feature_slots
        )

    slots_sql = ", ".join(
        f"if({name}_scaled != 0, {name}_slot, -1)" for name in by_feature
    )
    values_sql = ", ".join(f"coalesce({name}_scaled, 0D)" for name in by_feature)
    # The index assigned to null equals the number of known values.
    sizes = {slot.feature: int(slot.fill) for slot in slots if slot.kind == "index"}
    return (
        with_indexes(features, index_df, sizes)
        .withColumns(entries)
        .selectExpr(
            "order_item_id",
            f"{len(slots)} AS n_slots",
            f"array_remove(array({slots_sql}), -1) AS slots",
            f"array_remove(array({values_sql}), 0D) AS slot_values",
        )
    )
