"""Check the physical plan properties that drive cost at scale, which show even on empty tables."""

import re

import pytest

from latecast.operators import frames, profiles
from latecast.plans import monitoring, orders, profiling, validation
from latecast.sources.tables import load, write_table
from tests.support import get_physical_plan


def _get_scanned_columns(plan: str) -> set[str]:
    return set(
        ",".join(
            re.findall(r"FileScan parquet \[(.*?)]", _strip_expression_ids(plan))
        ).split(",")
    )


def _get_shuffle_keys(plan: str) -> list[str]:
    """Return the hash partitioning keys of each shuffle, from the last shuffle to the first."""
    return re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", _strip_expression_ids(plan)
    )


def _strip_expression_ids(plan: str) -> str:
    return re.sub(r"#\d+L?", "", plan)


@pytest.mark.parametrize(
    "query, columns",
    [
        (profiling.class_balance, {"late_delivery_risk"}),
        (profiling.late_rate_by_order_time, {"late_delivery_risk", "order_date"}),
        (orders.delivery_status_audit, {"late_delivery_risk", "delivery_status"}),
        (monitoring.market_freshness, {"market", "event_ts", "window_start"}),
        (
            monitoring.prediction_risk_tiers,
            {"message_id", "order_item_id", "late_prob"},
        ),
    ],
)
def test_unused_columns_are_pruned(spark, empty_tables, query, columns):
    assert (
        _get_scanned_columns(get_physical_plan(query(spark, empty_tables))) == columns
    )


def test_label_filter_is_pushed_down(spark, empty_tables):
    plan = get_physical_plan(profiling.late_rate_by_order_time(spark, empty_tables))
    assert "PushedFilters: [In(late_delivery_risk" in plan


@pytest.mark.parametrize(
    "query",
    [
        profiling.column_null_counts,
        profiling.correlation_matrix,
        profiling.leakage_screen,
        profiling.numeric_summary,
        monitoring.risk_trend,
        monitoring.event_schema_drift,
    ],
)
def test_metrics_use_single_scan_without_python_udfs_or_cross_joins(
    spark, empty_tables, query
):
    plan = get_physical_plan(query(spark, empty_tables))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_dashboard_reads_only_latest_window_states_in_single_scan(spark, empty_tables):
    plan = _strip_expression_ids(
        get_physical_plan(monitoring.dashboard_refresh(spark, empty_tables))
    )
    # The lower-bound subquery runs once, but appears in the plan wherever it is referenced.
    *subquery_scans, state_scan = sorted(
        re.findall(r"FileScan parquet \[(.*?)]", plan), key=len
    )
    assert set(subquery_scans) == {"window_start"} and "avg_late_prob" in state_scan
    assert "window_start >= Subquery" in plan


def test_customer_late_rate_preaggregates_by_order(spark, empty_tables):
    plan = get_physical_plan(profiling.late_rate_by_customer(spark, empty_tables))
    assert _get_shuffle_keys(plan) == ["customer_id", "customer_id, order_id"]


def test_outcome_join_shuffles_each_side_once_after_partial_aggregation(
    spark, empty_tables
):
    plan = get_physical_plan(validation.prediction_outcome_match(spark, empty_tables))
    assert _get_shuffle_keys(plan) == ["order_item_id", "order_item_id"]
    assert "partial_max_by" in plan


def test_only_small_lookup_tables_are_broadcast(spark):
    large_df = spark.range(10**9)
    for n_rows in (frames.BROADCAST_ROW_LIMIT, frames.BROADCAST_ROW_LIMIT + 1):
        plan = get_physical_plan(
            large_df.join(frames.broadcast_if_small(large_df, n_rows), "id")
        )
        assert ("Broadcast" in plan) == (n_rows <= frames.BROADCAST_ROW_LIMIT)


@pytest.mark.parametrize("n_rows", [10, 10**12])
def test_tiny_and_large_inputs_are_not_repartitioned(spark, n_rows):
    assert not _get_shuffle_keys(
        get_physical_plan(frames.repartition_if_small(spark.range(n_rows), "id"))
    )


def test_small_input_is_repartitioned_only_with_fewer_files_than_cores(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    for n_files in {1, n_cores}:
        df = spark.range(100_000, numPartitions=n_files).selectExpr(
            "xxhash64(id) AS id"
        )
        stored_df = write_table(df, str(tmp_path))
        plan = get_physical_plan(frames.repartition_if_small(stored_df, "id"))
        assert bool(_get_shuffle_keys(plan)) == (n_files < n_cores)


def test_profile_reports_scan_order_lines_twice(spark, empty_tables):
    lines_df = load(spark, empty_tables, "order_lines")
    assert (
        get_physical_plan(profiles.build_outcome_profile(lines_df)).count("FileScan")
        == 2
    )
    # This report's counts come from an earlier scan, so only the correlation scan is in the plan.
    assert (
        get_physical_plan(profiles.build_training_profile(lines_df)).count("FileScan")
        == 1
    )


def test_status_audit_reuses_exchange_for_total(spark, odd_tables):
    audit_df = orders.delivery_status_audit(spark, odd_tables)
    audit_df.collect()
    assert "ReusedExchange" in get_physical_plan(audit_df)
