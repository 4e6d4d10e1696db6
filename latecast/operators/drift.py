"""Feature drift between scored traffic and the order history used to train the model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    first,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from latecast.functions.numbers import sum_or_zero
from latecast.operators.encoding import category_counts
from latecast.operators.features import select_safe_features
from latecast.operators.frames import unpivot_columns, nans_as_nulls, pad_with_keys
from latecast.operators.predictions import deduplicate_messages
from latecast.operators.statistics import describe_columns
from latecast.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def unseen_categories(predictions: DataFrame, lines: DataFrame) -> DataFrame:
    """Count predictions with a value not seen in the order history, per categorical feature.

    The model silently treats unseen values as missing, so they would otherwise go undetected.
    """
    live_counts = category_counts(
        deduplicate_messages(predictions, *CATEGORICAL_FEATURES)
    )
    known_categories = category_counts(lines).select(
        "feature", "category_value", lit(True).alias("seen")
    )
    n_rows = col("n_lines")
    is_null = isnull("category_value")
    is_unseen = ~is_null & isnull("seen")
    n_unseen = sum_or_zero(when(is_unseen, n_rows))
    most_frequent_unseen = min_by(
        "category_value", when(is_unseen, struct(-n_rows, "category_value"))
    )
    return (
        live_counts.join(known_categories, ["feature", "category_value"], "left")
        .groupBy("feature")
        .agg(
            F.sum(n_rows).alias("n_predictions"),
            sum_or_zero(when(is_null, n_rows)).alias("n_null"),
            n_unseen.alias("n_unseen"),
            try_divide(n_unseen, F.sum(n_rows)).alias("unseen_share"),
            most_frequent_unseen.alias("commonest_unseen"),
        )
    )


def numeric_drift(predictions: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each numeric feature's mean shift and count live values outside its historical range.

    The shift is measured in historical standard deviations.
    """
    history_stats = describe_columns(
        select_safe_features(lines), NUMERIC_FEATURES, "feature"
    )
    deduplicated_df = nans_as_nulls(
        deduplicate_messages(predictions, *NUMERIC_FEATURES)
    )
    live_values = unpivot_columns(
        deduplicated_df, NUMERIC_FEATURES, "feature", "value", "double"
    )
    live_mean = avg("value")
    return (
        pad_with_keys(live_values, "feature", NUMERIC_FEATURES)
        # The historical statistics have one row per feature, so they are safe to broadcast.
        .join(broadcast(history_stats), "feature")
        .groupBy("feature")
        .agg(
            first("n_values").alias("n_history"),
            count("value").alias("n_live"),
            first("mean").alias("history_mean"),
            live_mean.alias("live_mean"),
            first("stddev").alias("history_stddev"),
            try_divide(live_mean - first("mean"), first("stddev")).alias("mean_shift"),
            count_if(expr("value < min_value OR value > max_value")).alias(
                "n_out_of_range"
            ),
        )
    )
