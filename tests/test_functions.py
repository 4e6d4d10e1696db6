"""Edge case tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import unix_micros

from latecast.functions import measures, risk, times
from latecast.schemas import ORDER_LINES
from tests.samples import NAN
from tests.support import create_df

ORDER_TIMES = {
    "1/31/2018 22:56": datetime(2018, 1, 31, 22, 56),
    "  01/02/2023 09:05 ": datetime(2023, 1, 2, 9, 5),
    "2/29/2024 0:00": datetime(2024, 2, 29),
    "3/9/2025 2:30": datetime(2025, 3, 9, 2, 30),
} | dict.fromkeys(
    [
        "2/29/2023 0:00",
        "13/1/2023 1:00",
        "1/1/2023 24:00",
        "1/1/2023 1:60",
        "1/1/23 1:00",
    ]
    + [
        "1/1/2023",
        "1/1/2023 1:5",
        "1/1/2023 1:00:00",
        "1/1/2023 1:00\n",
        "\t1/1/2023 1:00",
    ]
    + ["1/1/0000 1:00", "2023-01-01 01:00", "bad", "", None]
)

ISO_TIMES = {
    "2025-04-01T10:15:30": datetime(2025, 4, 1, 10, 15, 30),
    "2025-04-01T10:15:30.5": datetime(2025, 4, 1, 10, 15, 30, 500_000),
    "2025-03-09T02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
} | dict.fromkeys(
    ["2025-04-01T10:15:30.1234567", "2025-04-01T10:15:30.", "2025-04-01T10:15:30Z"]
    + [
        "2025-04-01 10:15:30",
        "2025-4-1T10:15:30",
        "2025-02-30T10:00:00",
        "2025-04-01T24:00:00",
    ]
    + ["2025-04-01T23:59:60", " 2025-04-01T10:15:30", "2025-04-01T10:15:30\n", "", None]
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    "parse, expected",
    [(times.parse_order_time, ORDER_TIMES), (times.parse_iso_time, ISO_TIMES)],
)
def test_parses_only_valid_timestamps_in_exact_format(any_mode, parse, expected):
    df = create_df(any_mode, {"text": "string"}, [{"text": text} for text in expected])
    assert dict(df.select("text", parse("text")).collect()) == expected


@pytest.mark.parametrize(
    "time",
    [
        datetime(2025, 3, 9, 2, 30, 0, 120),
        datetime(2025, 11, 2, 5, 30),
        datetime(1969, 12, 31, 1),
    ],
)
def test_timestamps_round_trip_around_dst_transitions(spark, time):
    time_col = times.time_literal(time)
    result_df = spark.range(1).select(
        times.from_instant(times.to_instant(time_col)),
        times.parse_iso_time(times.format_iso_time(time_col)),
        unix_micros(times.to_instant(time_col)) / 1e6,
    )
    assert tuple(result_df.first()) == (
        time,
        time,
        (time - times.EPOCH).total_seconds(),
    )


def test_week_starts_on_sunday(spark):
    sunday = times.time_literal(datetime(2025, 3, 9, 2, 30))
    assert tuple(
        spark.range(1).select(*times.time_features(sunday).values()).first()
    ) == (2, 1, 3)


@pytest.mark.parametrize(
    "price, discount, feature, audited, clamped",
    [
        (10.0, 2.5, 0.25, 0.25, 0.25),
        (10.0, 30.0, 3.0, 3.0, 1.0),
        (10.0, -5.0, -0.5, -0.5, 0.0),
        (10.0, None, None, None, None),
        (10.0, NAN, None, None, None),
        (0.0, 5.0, 0.0, None, 0.0),
        (-1.0, 5.0, 0.0, None, 0.0),
        (None, 5.0, 0.0, None, 0.0),
        (NAN, 5.0, 0.0, None, 0.0),
    ],
)
def test_discount_ratios(spark, price, discount, feature, audited, clamped):
    line_df = create_df(
        spark, ORDER_LINES, [{"item_price": price, "item_discount": discount}]
    )
    ratios_df = line_df.select(
        measures.discount_ratio(),
        measures.discount_ratio(None),
        measures.clamped_discount_ratio(),
    )
    assert tuple(ratios_df.first()) == (feature, audited, clamped)


def test_predictions_and_risk_tiers_at_thresholds(spark):
    rows = [{"late_prob": score} for score in (0.5, 0.7, 0.75, None)]
    scores_df = create_df(spark, {"late_prob": "double"}, rows)
    classified_df = scores_df.select(
        risk.predicted_class(), risk.predicted_late(), risk.risk_tier()
    )
    assert [tuple(row) for row in classified_df.collect()] == [
        (0, 1, "normal"),
        (1, 1, "monitor"),
        (1, 1, "act"),
        (None, None, None),
    ]
