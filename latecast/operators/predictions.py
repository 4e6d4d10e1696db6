"""Prediction table queries: deduplication, latest records, risk tiers and completeness checks.

An at-least-once sink may write a message twice, so rows with the same ``message_id`` are
duplicates. A line may also be rescored under a new ``message_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    max_by,
    min_by,
    negative,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from latecast.functions import measures, risk
from latecast.functions.times import format_iso_time, parse_iso_time
from latecast.operators.frames import get_latest_per_key
from latecast.operators.ordering import with_rank

LATEST_PREDICTIONS = 100

# Sort key that orders a line's predictions from oldest to newest.
SCORING_ORDER = ("ingest_batch_id", "message_id")


def deduplicate_messages(predictions: DataFrame, *columns: str) -> DataFrame:
    """Select ``message_id`` and the given columns, dropping duplicate rows."""
    return predictions.select("message_id", *columns).distinct()


def get_latest_per_line(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest prediction per non-null line ID, by batch then message."""
    valid_df = predictions.filter(isnotnull("order_item_id"))
    scores = valid_df.select("order_item_id", *SCORING_ORDER, *columns)
    return get_latest_per_key(scores, ["order_item_id"], SCORING_ORDER)


def _estimate_top_n_cutoff(df: DataFrame, n: int) -> Column:
    """Return an ISO time with at least ``n`` distinct messages at or after it, or '' if not found.

    Messages are hashed into buckets. The latest rows of ``n`` buckets are ``n`` distinct messages,
    so the bound needs only a small aggregation rather than a full shuffle.
    """
    bucket = pmod(xxhash64("message_id"), lit(16 * n))
    bucket_max_times = df.groupBy(bucket).agg(F.max("event_time").alias("peak"))
    cutoff = when(count("peak") == n, format_iso_time(F.min("peak"))).otherwise("")
    return bucket_max_times.orderBy(desc("peak")).limit(n).select(cutoff).scalar()


def latest(predictions: DataFrame, n: int = LATEST_PREDICTIONS) -> DataFrame:
    """Return the ``n`` distinct predictions with the latest valid event times, ranked from 1."""
    parsed_df = predictions.withColumn("event_time", parse_iso_time("event_ts"))
    # Valid ISO timestamps sort lexicographically, and a string filter is pushed down to the scan.
    recent_df = parsed_df.filter(
        col("event_ts") >= _estimate_top_n_cutoff(parsed_df, n)
    )
    order_by = [desc("event_time"), desc("message_id")]
    return (
        deduplicate_messages(
            recent_df, "event_time", "market", "late_prob", "ingest_batch_id"
        )
        .filter(isnotnull("event_time"))
        .orderBy(*order_by)
        .limit(n)
        .select(
            "message_id",
            row_number().over(Window.orderBy(*order_by)).alias("position"),
            "event_time",
            "market",
            "late_prob",
            risk.predicted_late().alias("predicted_late"),
            "ingest_batch_id",
        )
    )


def risk_tiers(predictions: DataFrame) -> DataFrame:
    """Return each distinct prediction with its risk tier and excess risk over 0.5."""
    return deduplicate_messages(predictions, "order_item_id", "late_prob").withColumns(
        {
            "on_time_prob": 1 - col("late_prob"),
            "tier": risk.risk_tier(),
            "excess_risk": risk.excess_risk(),
        }
    )


def order_watchlist(predictions: DataFrame) -> DataFrame:
    """Return orders with at least one line above the decision threshold, and their amounts."""
    lines = get_latest_per_line(
        predictions, "order_id", "late_prob", "item_price", "item_quantity"
    )
    risk_sort_key = struct(negative("late_prob"), "order_item_id")
    orders = (
        lines.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.max("late_prob").alias("max_late_prob"),
            min_by("order_item_id", risk_sort_key).alias("riskiest_item_id"),
            count("*").alias("n_lines"),
            count_if(col("late_prob") > risk.DECISION_THRESHOLD).alias("n_risky_lines"),
            F.sum(measures.order_amount()).alias("order_amount"),
        )
    )
    tier = risk.risk_tier("max_late_prob").alias("tier")
    return orders.filter("n_risky_lines > 0").select(
        "order_id", tier, *orders.columns[1:]
    )


def find_tier_conflicts(predictions: DataFrame) -> DataFrame:
    """Find lines whose predictions span more than one risk tier."""
    scores = deduplicate_messages(
        predictions, "order_item_id", "ingest_batch_id", "late_prob"
    )
    lines = (
        scores.filter(isnotnull("order_item_id"))
        .groupBy("order_item_id")
        .agg(
            count("*").alias("n_scores"),
            F.min("late_prob").alias("min_late_prob"),
            F.max("late_prob").alias("max_late_prob"),
            max_by("late_prob", struct(*SCORING_ORDER)).alias("newest_late_prob"),
        )
    )
    conflicts = lines.filter(
        risk.risk_tier("min_late_prob") != risk.risk_tier("max_late_prob")
    )
    return conflicts.withColumn("newest_tier", risk.risk_tier("newest_late_prob"))


def audit_batches(predictions: DataFrame) -> DataFrame:
    """Report gaps in batch IDs as 'missing' and batches with duplicate messages as 'replayed'."""
    batches = predictions.groupBy(col("ingest_batch_id").alias("batch_id")).agg(
        (count("*") - count_distinct("message_id")).alias("surplus_rows")
    )
    # Self-join on rank to find the previous batch across any gap without an unpartitioned window.
    ranked = with_rank(batches, [], ["batch_id"], "rank", 0)
    predecessors = ranked.selectExpr("rank + 1 AS rank", "batch_id AS previous_id")
    missing = (
        ranked.join(predecessors, "rank")
        .filter("previous_id + 1 < batch_id")
        .selectExpr("previous_id + 1", "batch_id - 1", "'missing'", "bigint(NULL)")
    )
    replayed = ranked.filter("surplus_rows > 0").selectExpr(
        "batch_id", "batch_id", "'replayed'", "surplus_rows"
    )
    findings = missing.union(replayed)
    return findings.toDF("first_batch_id", "last_batch_id", "finding", "surplus_rows")
