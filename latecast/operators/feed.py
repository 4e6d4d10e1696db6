"""Raw message feed quality checks: arrival lag, duplicates, schema drift and ratio mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count

from latecast.functions import measures
from latecast.functions.times import seconds_between
from latecast.operators.frames import repartition_if_small
from latecast.operators.statistics import (
    merge_group,
    merge_quantile_summaries,
    quantile_summary,
)
from latecast.schemas import EVENT_FIELDS
from latecast.sources.event_json import (
    event_dedup_key,
    parse_events,
    explode_payload_keys,
    filter_valid_events,
)

LAG_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Absolute tolerance for sent ratios, since producers provide only four decimal places.
SENT_RATIO_TOLERANCE = 1e-4

# Resend delays are rounded up to a multiple of this many minutes.
RESEND_STEP_MINUTES = 10


def arrival_lag() -> Column:
    """Return seconds from event time to arrival; can be negative with producer clock skew."""
    return seconds_between(col("event_time"), col("received_at")).cast("double")


def _parse_usable_events(messages: DataFrame, *columns: str) -> DataFrame:
    return filter_valid_events(
        parse_events(repartition_if_small(messages, "message_id"), columns)
    )


def lag_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate arrival lag quantiles per market by merging per-task sketches."""
    events = _parse_usable_events(messages, "market").select(
        "market", arrival_lag().alias("lag")
    )
    groups = events.select("*", merge_group()).groupBy("market", "merge_group")
    summaries = groups.agg(quantile_summary("lag").alias("lags")).select(
        "market", "lags.*"
    )
    return merge_quantile_summaries(summaries, "market", LAG_QUANTILES).select(
        "market",
        (col("n_values") + col("n_missing")).alias("n_messages"),
        *LAG_QUANTILES,
        col("max_value").alias("max_lag_seconds"),
    )


def resend_delays(
    messages: DataFrame, step_minutes: int = RESEND_STEP_MINUTES
) -> DataFrame:
    """Count resent events and their duplicates, bucketed by minutes from first to last arrival."""
    delay = seconds_between(F.min("received_at"), F.max("received_at"))
    within_minutes = step_minutes * ceil(delay / (60 * step_minutes)).cast("bigint")
    return (
        _parse_usable_events(messages)
        .groupBy(event_dedup_key())
        .agg((count("*") - 1).alias("n_copies"), within_minutes.alias("within_minutes"))
        .filter("n_copies > 0")
        .groupBy("within_minutes")
        .agg(count("*").alias("n_events"), F.sum("n_copies").alias("n_copies"))
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """List each observed payload key and JSON type with its first and last arrival time."""
    is_declared = col("json_key").isin(*(key for key, _, _ in EVENT_FIELDS))
    return (
        explode_payload_keys(repartition_if_small(messages, "message_id"))
        .groupBy("json_key", "json_type")
        .agg(
            is_declared.alias("is_declared"),
            count("*").alias("n_messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def find_ratio_mismatches(messages: DataFrame) -> DataFrame:
    """Find valid messages whose discount ratio differs from the one training would compute."""
    events = _parse_usable_events(
        messages, "item_price", "item_discount", "discount_ratio"
    )
    return events.select(
        "message_id",
        "item_price",
        "item_discount",
        col("discount_ratio").alias("sent_ratio"),
        measures.discount_ratio().alias("computed_ratio"),
    ).filter(F.abs(col("sent_ratio") - col("computed_ratio")) > SENT_RATIO_TOLERANCE)
