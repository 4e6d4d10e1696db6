"""Tests that check report queries on small literal inputs against hand-calculated results."""

from datetime import datetime, timedelta

import pytest

from latecast.plans.catalog import get_named_queries
from latecast.schemas import TABLES
from tests.samples import (
    NAN,
    NOON,
    make_log_row,
    message,
    make_order_line,
    outcome,
    payload,
    prediction,
)
from tests.support import assert_same_rows, collect_by_key, write_parquet


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on tables containing only the given rows."""

    def run_query(query_name: str, **rows_by_table):
        for table, rows in rows_by_table.items():
            write_parquet(tmp_path / f"{table}.parquet", TABLES[table], rows)
        return get_named_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_dashboard_panels(run):
    first_minute = datetime(2025, 4, 1, 10, 0)
    second_minute = datetime(2025, 4, 1, 10, 1)
    log_rows = [
        make_log_row(9, 1, first_minute.isoformat(), avg_late_prob=0.9),
        make_log_row(1, 2, first_minute.isoformat(), avg_late_prob=0.8),
        make_log_row(
            2,
            2,
            first_minute.isoformat(),
            avg_late_prob=0.25,
            window_end=second_minute.isoformat(),
        ),
        make_log_row(
            3,
            1,
            first_minute.isoformat(),
            avg_late_prob=0.75,
            market=None,
            window_end="soon",
        ),
        make_log_row(4, 1, second_minute.isoformat(), avg_late_prob=0.125),
        make_log_row(5, 9, "2025-04-01 10:02:00"),
    ]
    expected = [
        ("recent", first_minute, second_minute, "Europe", 0.25, 3),
        ("recent", first_minute, None, None, 0.75, 4),
        ("recent", second_minute, None, "Europe", 0.125, 5),
        ("latest", second_minute, None, "Europe", 0.125, 5),
        ("trend", first_minute, None, None, 0.5, None),
        ("trend", second_minute, None, None, 0.125, None),
    ]
    assert_same_rows(
        run("dashboard_refresh", risk_window_log=log_rows).collect(), expected
    )


def test_health_history_at_lookback_boundaries(run):
    event_times = [
        "11:40:00",
        "11:45:00",
        "11:55:00.000001",
        "12:00:00",
        "12:00:00.000001",
    ]
    predictions = [
        prediction(n, event_ts=f"2025-04-02T{event_time}")
        for n, event_time in enumerate(event_times)
    ]
    log_rows = [
        make_log_row(1, 1, "2025-04-02T11:49:59"),
        make_log_row(2, 1, "2025-04-02T11:50:00"),
    ]
    health_checks = collect_by_key(
        run("health_history", stream_predictions=predictions, risk_window_log=log_rows),
        "as_of",
    )
    assert len(health_checks) == 288
    assert [
        health_checks[NOON - timedelta(minutes=minutes_ago)][1:]
        for minutes_ago in (30, 20, 10, 0)
    ] == [
        ("DEGRADED", 0, 0, 0),
        ("DEGRADED", 1, 0, 0),
        ("DEGRADED", 0, 2, 2),
        ("HEALTHY", 2, 2, 1),
    ]


PAIRS = {
    "stream_predictions": [
        prediction(1, 0.0),
        prediction(2, 0.5),
        prediction(2, 0.5),
        prediction(3, 0.57),
        prediction(4, 1.0, ingest_batch_id=2),
        prediction(8, 0.1, order_item_id=4),
        prediction(5, 0.9),
    ],
    "delivery_outcomes": [
        outcome(1, 0),
        outcome(2, 1),
        outcome(3, 0),
        outcome(4, 1),
        outcome(5, -1),
    ],
}


def test_score_equal_to_threshold_is_classified_as_late(run):
    metrics_by_threshold = collect_by_key(
        run("threshold_sweep", **PAIRS), "threshold_pct"
    )
    assert len(metrics_by_threshold) == 101
    expected = [
        (0, 2, 2, 0, 0, 0.5, 1.0, 1.0, 2 / 3),
        (50, 2, 1, 0, 1, 2 / 3, 1.0, 0.5, 0.8),
        (57, 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5),
        (58, 1, 0, 1, 2, 1.0, 0.5, 0.0, 2 / 3),
        (100, 1, 0, 1, 2, 1.0, 0.5, 0.0, 2 / 3),
    ]
    assert_same_rows([metrics_by_threshold[row[0]] for row in expected], expected)


def test_calibration_bins(run):
    expected = [
        (0, 1, 0.0, 0.0, 0.0),
        (5, 2, 0.535, 0.5, 0.28745),
        (9, 1, 1.0, 1.0, 0.0),
    ]
    assert_same_rows(run("score_calibration", **PAIRS).collect(), expected)


def test_detects_missing_and_replayed_batches(run):
    rows = [
        prediction(n, ingest_batch_id=batch_id)
        for n, batch_id in enumerate([3, 4, 6, 10])
    ]
    rows += [rows[1], rows[1], prediction(9, order_item_id=0, ingest_batch_id=3)]
    expected = [(4, 4, "replayed", 2), (5, 5, "missing", None), (7, 9, "missing", None)]
    assert_same_rows(
        run("batch_delivery_audit", stream_predictions=rows).collect(), expected
    )


def test_tied_values_fall_in_same_bin(run):
    cases = [(1, 1), (1, 0), (1, 0), (2, 1), (5, 0), (None, 1), (9, -1)]
    order_lines = [
        make_order_line(
            n, item_quantity=quantity, late_delivery_risk=label, item_profit_ratio=NAN
        )
        for n, (quantity, label) in enumerate(cases)
    ]
    expected = [
        ("discount_ratio", 1, 0.1, 0.1, 6, 0.5),
        ("item_quantity", 1, 1.0, 1.0, 3, 1 / 3),
        ("item_quantity", 7, 2.0, 2.0, 1, 1.0),
        ("item_quantity", 9, 5.0, 5.0, 1, 0.0),
        ("order_amount", 1, 100.0, 100.0, 3, 1 / 3),
        ("order_amount", 7, 200.0, 200.0, 1, 1.0),
        ("order_amount", 9, 500.0, 500.0, 1, 0.0),
    ]
    assert_same_rows(
        run("late_rate_by_value_band", order_lines=order_lines).collect(), expected
    )


def test_discount_audit_applies_first_matching_rule(run):
    cases = [
        {},
        {"item_discount_rate": 1.0, "item_discount": 100.0},
        {"item_discount_rate": 10.0},
        {"item_discount": 10.005},
        {"item_discount": 10.006},
        {"item_discount": 30.0, "item_quantity": 3},
        {"item_price": 0.0},
        {"item_discount_rate": NAN},
    ]
    order_lines = [make_order_line(n, **overrides) for n, overrides in enumerate(cases)]
    expected = [(verdict, 2, 0.25) for verdict in ("match", "not_comparable")]
    expected += [
        (verdict, 1, 0.125)
        for verdict in ("percent", "rounding", "whole_line", "unexplained")
    ]
    assert_same_rows(
        run("discount_audit_summary", order_lines=order_lines).collect(), expected
    )


def test_market_rates_round_half_to_even_and_keep_unmatched_markets(run):
    predictions = [
        prediction(1, 0.5),
        prediction(1, 0.5),
        prediction(2, 0.125),
        prediction(3, 1.0, market=None),
    ]
    outcomes = [
        outcome(1, 1),
        outcome(2, 0),
        outcome(3, 0),
        outcome(4, -1),
        outcome(5, 1, market="europe"),
    ]
    expected = [
        ("Europe", 2, 0.312, 0.5, 3, 0.333, 1 / 6),
        ("europe", 0, None, None, 1, 1.0, None),
        (None, 1, 1.0, 1.0, 0, None, None),
    ]
    result_df = run(
        "market_prediction_gap",
        stream_predictions=predictions,
        delivery_outcomes=outcomes,
    )
    assert_same_rows(result_df.collect(), expected)


def test_watchlist_rates_orders_by_riskiest_line_using_latest_predictions(run):
    predictions = [
        prediction(0, 0.5),
        prediction(4, 0.7, item_price=10.0, item_quantity=3),
        prediction(5, 0.7, item_price=NAN, item_quantity=1),
        prediction(6, 0.99),
        prediction(
            20, 0.2, order_item_id=6, order_id=1, item_price=5.0, item_quantity=1
        ),
        prediction(8, 0.71),
        prediction(9, 0.9, order_id=None),
    ]
    expected = [(1, "monitor", 0.7, 4, 3, 2, 35.0), (2, "act", 0.71, 8, 1, 1, None)]
    assert_same_rows(
        run("order_risk_watchlist", stream_predictions=predictions).collect(), expected
    )


def test_drift_counts_values_strictly_outside_historical_range(run):
    order_lines = [
        make_order_line(n, item_price=price)
        for n, price in enumerate([10.0, 20.0, 30.0, NAN])
    ]
    predictions = [
        prediction(n, item_price=price, latitude=41.0)
        for n, price in enumerate([30.0, 50.0])
    ]
    drift_by_feature = collect_by_key(
        run(
            "numeric_feature_drift",
            order_lines=order_lines,
            stream_predictions=predictions * 2,
        ),
        "feature",
    )
    assert len(drift_by_feature) == 10
    expected = [
        ("item_price", 3, 2, 20.0, 40.0, 10.0, 2.0, 1),
        ("latitude", 4, 2, 40.5, 41.0, 0.0, None, 2),
        ("item_quantity", 4, 0, 1.0, None, 0.0, None, 0),
    ]
    assert_same_rows([drift_by_feature[row[0]] for row in expected], expected)


def test_shipping_promise_is_reliable_at_exactly_90_percent_on_time(run):
    order_lines = [
        make_order_line(n, days_real=days)
        for n, days in enumerate([*[4] * 8, 5, 9, None])
    ]
    expected = [("Standard Class", 4, 10, 0.2, 4.6, 5)]
    assert_same_rows(
        run("shipping_promise_audit", order_lines=order_lines).collect(), expected
    )


def test_scores_conflict_only_across_tier_boundary(run):
    scores = [(1, 0.51), (1, 0.7), (2, 0.51), (2, 0.5), (None, 0.1), (None, 0.9)]
    predictions = [
        prediction(n, score, order_item_id=key) for n, (key, score) in enumerate(scores)
    ]
    result_df = run("conflicting_predictions", stream_predictions=predictions * 2)
    assert_same_rows(result_df.collect(), [(2, 2, 0.5, 0.51, 0.5, "normal")])


def test_resend_delays_are_rounded_up_to_ten_minutes(run):
    arrivals = [
        (1, 0),
        (1, 300),
        (1, 600),
        (2, 0),
        (2, 601),
        (3, 0),
        (None, 5),
        (None, 5),
    ]
    messages = [
        message(
            n,
            payload(),
            order_item_id=key,
            received_at=NOON + timedelta(seconds=seconds),
        )
        for n, (key, seconds) in enumerate(arrivals)
    ]
    result_df = run("event_resend_delays", order_events=messages)
    assert_same_rows(result_df.collect(), [(0, 1, 1), (10, 1, 2), (20, 1, 1)])


def test_overflowing_number_parses_as_infinity_with_or_without_extra_field(run):
    payloads = [
        payload(changes=extra_fields).replace("40.5", "1e999")
        for extra_fields in ({}, {"Parcel": {}})
    ]
    messages = [message(n, text) for n, text in enumerate(payloads)]
    features_df = run("stream_event_features", order_events=messages).select(
        "latitude", "has_type_error"
    )
    assert features_df.collect() == [(float("inf"), False)] * 2
