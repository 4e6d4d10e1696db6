"""Test data factories. All data, including personal details and corrupted text, is synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta

from latecast.schemas import EXPORT_FIELDS, ORDER_LINES

NAN = float("nan")
NOON = datetime(2025, 4, 2, 12)
HEADER = ",".join(name for name, _, _ in EXPORT_FIELDS)

# Shipping mode: (scheduled days, probability of late delivery).
SHIPPING_MODE_PARAMS = {
    "Standard Class": (4, 0.1),
    "Second Class": (2, 0.6),
    "First Class": (1, 0.95),
    "Same Day": (0, 0.35),
}


def make_order_line(key: int, **values) -> dict:
    return {
        "order_item_id": key,
        "order_id": 1000 + key // 3,
        "payment_type": "CARD",
        "days_real": 4,
        "days_scheduled": 4,
        "delivery_status": "Shipping on time",
        "late_delivery_risk": 0,
        "category_id": 7,
        "product_category_id": 7,
        "department_id": 2,
        "customer_id": 50,
        "customer_email": "nobody@example.invalid",
        "customer_segment": "Consumer",
        "customer_zipcode": "00725",
        "latitude": 40.5,
        "longitude": -100.25,
        "market": "Europe",
        "order_region": "North",
        "order_status": "COMPLETE",
        "order_date": "1/31/2023 22:56",
        "shipping_date": "2/4/2023 22:56",
        "shipping_mode": "Standard Class",
        "item_price": 100.0,
        "item_discount": 10.0,
        "item_discount_rate": 0.1,
        "item_quantity": 1,
        "sales_amount": 100.0,
        "order_profit": 25.0,
    } | values


def make_synthetic_lines(n: int = 3000) -> list[dict]:
    """Generate 2023-2024 order lines whose late probability depends only on shipping mode."""
    rng = random.Random(1)
    lines = []
    for key in range(n):
        mode = rng.choice(list(SHIPPING_MODE_PARAMS))
        scheduled_days, late_prob = SHIPPING_MODE_PARAMS[mode]
        is_late = int(rng.random() < late_prob)
        day = f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.choice([2023, 2023, 2024])}"
        lines.append(
            make_order_line(
                key,
                shipping_mode=mode,
                days_scheduled=scheduled_days,
                days_real=scheduled_days + is_late,
                late_delivery_risk=is_late if key % 100 else rng.choice([None, -1]),
                market=rng.choice(["Europe", "LATAM", "USCA", "", None]),
                category_id=rng.randrange(70),
                item_price=rng.choice([None, NAN, 0.0, *range(5, 500, 15)]),
                latitude=rng.uniform(25, 55),
                order_date=f"{day} {rng.randrange(24)}:05" if key % 70 else "unknown",
            )
        )
    return lines


def csv_record(
    line: dict, columns=tuple(column for _, column, _ in EXPORT_FIELDS)
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        line.get(column) for column in columns
    )
    return buffer.getvalue()


def make_export_rows(
    file_name: str, exported_at: datetime, first_id: int, texts: list[str]
) -> list[dict]:
    """Build the ``order_export_lines`` rows for one file."""
    file_metadata = {"file_name": file_name, "exported_at": exported_at}
    return [
        file_metadata | {"line_id": first_id + i, "line_no": i + 1, "line_text": text}
        for i, text in enumerate(texts)
    ]


def payload(event_ts="2025-04-01T10:15:30.123456", changes: dict | None = None) -> str:
    fields = {
        "event_ts": event_ts,
        "Shipping Mode": "First Class",
        "Market": "Europe",
        "Order Region": "North",
        "Customer Segment": "Consumer",
        "Department Id": 2,
        "Category Id": 7,
        "Product Category Id": 7,
        "Days for shipment (scheduled)": 1,
        "Order Item Quantity": 2,
        "Order Item Product Price": 30.0,
        "Order Item Discount": 10.0,
        "discount_ratio": 0.3333,
        "Latitude": 40.5,
        "Longitude": -100.25,
    }
    return json.dumps(fields | (changes or {}))


def message(message_id: int, text: str | None, **values) -> dict:
    return {
        "message_id": message_id,
        "received_at": datetime(2025, 4, 1, 10, 16),
        "order_item_id": 9000 + message_id,
        "payload": text,
    } | values


def prediction(message_id: int, late_prob: float = 0.6, **values) -> dict:
    return {
        "message_id": message_id,
        "order_item_id": message_id,
        "order_id": message_id // 4,
        "market": "Europe",
        "shipping_mode": "First Class",
        "prediction": float(late_prob > 0.5),
        "late_prob": late_prob,
        "event_ts": "2025-04-02T11:58:00",
        "ingest_batch_id": 0,
    } | values


def outcome(key: int, actual_late: int | None, **values) -> dict:
    row = {"order_item_id": key, "order_id": key // 4, "actual_late": actual_late}
    return row | {"market": "Europe"} | values


def make_log_row(
    log_id: int, batch_id: int, window_start: str | None, **values
) -> dict:
    row = {"log_id": log_id, "batch_id": batch_id, "window_start": window_start}
    return (
        row
        | {"market": "Europe", "avg_late_prob": 0.5, "event_count": log_id + 1}
        | values
    )


_MARKETS = ["Europe", "Europe", "europe", "Europe ", "Zürich", "", None]
_ORDER_TIMES = [
    "3/9/2025 2:30",
    " 01/02/2023 09:05  ",
    "2/29/2024 23:59",
    "12/31/2022 0:00",
    "2/30/2023 10:00",
    "7/4/23 16:20",
    "3/8/2024",
    "2023-06-14 09:30",
    "1/1/2023 24:00",
    "",
    None,
]
_BAD_ISO_TIMES = [
    "2025-02-30T10:00:00",
    "2025-04-02 11:59:00",
    "2025-04-02T11:59:00Z",
    "soon",
    "",
]


def _random_iso_time(rng: random.Random) -> str | None:
    """Return a timestamp, usually at or near a health check threshold, sometimes invalid or null."""
    if rng.random() < 0.15:
        return rng.choice([*_BAD_ISO_TIMES, None])
    minutes = rng.choice([-3, 0, 1, 5, 10, 15, 20, 2870, 2875, 2880, 5000])
    return (
        NOON - timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 1, -1]))
    ).isoformat()


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    amounts = [None, NAN, 0.0, -5.0, 0.1, 10.0, 10.0, 20.0, 99.99]
    choices = {
        "late_delivery_risk": [0, 0, 1, 1, 1, -1, 7, None],
        "delivery_status": [
            "Late delivery",
            "Shipping canceled",
            "late delivery",
            "",
            None,
        ],
        "market": _MARKETS,
        "order_region": ["Europe", "South", None],
        "shipping_mode": [*SHIPPING_MODE_PARAMS, None],
        "customer_segment": [None],
        "customer_id": [1, 1, 1, 2, None],
        "department_id": [9, 10, None],
        "category_id": [None, *range(60)],
        "days_real": [None, 0, 3, 6],
        "days_scheduled": [None, 0, 2, 4],
        "item_quantity": [None, 1, 2],
        "item_discount_rate": [None, NAN, 0.0, 0.01, 0.5, 1.0, 50.0, 0.1],
        "latitude": [0.1],
        "longitude": [None, NAN],
        "order_date": _ORDER_TIMES,
        "shipping_date": _ORDER_TIMES,
    } | dict.fromkeys(
        ["item_price", "item_discount", "sales_amount", "order_profit"], amounts
    )
    return [
        make_order_line(
            key, **{column: rng.choice(values) for column, values in choices.items()}
        )
        for key in range(400)
    ]


def _make_edge_case_exports(rng: random.Random) -> list[dict]:
    overrides = [
        {},
        {},
        {"market": None, "product_description": 'Größe 12", "XL", ' + "x," * 8000},
        {"market": "europe", "sales_amount": "1.5e2", "days_real": "+3"},
        {"sales_amount": "129,90"},
        {"sales_amount": "N/A", "days_real": "2.0"},
        {"item_quantity": "3000000000"},
        {"order_id": None, "sales_amount": "$45.00"},
        {"order_item_id": None},
    ]
    rows = []
    for file_index, day in enumerate([9, 2, 9]):
        texts = [
            csv_record(
                make_order_line(rng.randrange(392, 408), item_total=i)
                | rng.choice(overrides)
            )
            for i in range(40)
        ]
        valid_record = csv_record(make_order_line(1))
        texts += [
            "",
            HEADER,
            valid_record[:60],
            valid_record + ",extra",
            valid_record.replace("Standard", '"Standard'),
        ]
        exported_at = datetime(2025, 1, day)
        rows += make_export_rows(
            f"{file_index}.csv",
            exported_at,
            100 * file_index,
            [HEADER, *texts, texts[0]],
        )
    return rows


def _make_edge_case_events(rng: random.Random) -> list[dict]:
    changes = [
        {},
        {"Market": None, "Order Item Product Price": 0},
        {
            "Market": 'Zürich "Süd"',
            "Parcel": {"Market": "depot"},
            "Tags": [1],
            "Gift": True,
        },
        {"Market": 5, "Order Item Quantity": 2.0, "market": "lower case"},
        {"Order Item Product Price": "30.0", "Order Item Discount": None},
        {"discount_ratio": 0.5},
    ]
    invalid_payloads = [None, "", "keepalive", "503", "[1, 2]", "null", "{}"]
    invalid_payloads += [payload()[:70], payload() + " x"]
    payloads = invalid_payloads + [
        payload(_random_iso_time(rng), rng.choice(changes)) for _ in range(120)
    ]
    arrival_times = [NOON - timedelta(minutes=minutes) for minutes in (0, 1, 10, 700)]
    return [
        message(
            i,
            text,
            received_at=rng.choice(arrival_times),
            order_item_id=rng.choice([1, 2, None]),
        )
        for i, text in enumerate(payloads + payloads[5:30])
    ]


def _make_edge_case_predictions(rng: random.Random) -> list[dict]:
    rows = [
        prediction(
            message_id,
            rng.choice([0.0, 0.07, 0.29, 0.5, 0.57, 0.7, 1.0, rng.random()]),
            order_item_id=rng.choice([None, 5, 5, *rng.sample(range(200), 4)]),
            order_id=rng.choice([None, *range(30)]),
            prediction=rng.choice([0.0, 1.0]),
            market=rng.choice([*_MARKETS, "Atlantis", "Lemuria"]),
            department_id=rng.choice([9, 11, 100, None]),
            item_price=rng.choice([None, NAN, 10.0, 5000.0]),
            item_quantity=rng.choice([None, 1, 3]),
            latitude=rng.choice([0.1, 0.2]),
            longitude=3.0,
            event_ts=_random_iso_time(rng),
            ingest_batch_id=rng.choice([3, 4, 6, 20, 21, 10**15]),
        )
        for message_id in range(300)
    ]
    return rows + rows[:20] + rows[:1] * 150


def _make_edge_case_requests(rng: random.Random) -> list[dict]:
    choices = {
        "shipping_mode": [*SHIPPING_MODE_PARAMS, "Carrier pigeon", None],
        "market": _MARKETS,
        "days_scheduled": [None, 0, 1, 4, 10, 11],
        "item_price": [None, 0.0, 20.0, 10000.0, -1.0],
        "item_discount": [None, 5.0],
    }
    return [
        {"request_id": key}
        | {column: rng.choice(values) for column, values in choices.items()}
        for key in range(60)
    ]


def odd_tables() -> dict[str, list[dict]]:
    """Build all tables with nulls, NaN, ties, duplicates, hot keys, boundary values and bad text."""
    rng = random.Random(7)
    outcomes = [
        outcome(
            key,
            rng.choice([0, 0, 1, 1, -1, None]),
            market=rng.choice([*_MARKETS, "Eurpoe"]),
        )
        for key in range(0, 260)
        if key % 7
    ]
    log_rows = [
        make_log_row(
            i,
            rng.randrange(4),
            _random_iso_time(rng),
            window_end=_random_iso_time(rng),
            market=rng.choice([*_MARKETS, *(f"Zone {n}" for n in range(25))]),
            avg_late_prob=rng.random(),
        )
        for i in range(1500)
    ]
    allowed_values = [
        ("market", "Europe"),
        ("order_region", "South"),
        ("order_status", "COMPLETE"),
    ]
    return {
        "order_lines": [
            {name: line.get(name) for name in ORDER_LINES}
            for line in _make_edge_case_lines(rng)
        ],
        "order_export_lines": _make_edge_case_exports(rng),
        "order_events": _make_edge_case_events(rng),
        "stream_predictions": _make_edge_case_predictions(rng),
        "delivery_outcomes": outcomes + outcomes[:30],
        "risk_window_log": log_rows,
        "scoring_requests": _make_edge_case_requests(rng),
        "allowed_values": [
            {"field_name": f, "allowed_value": value} for f, value in allowed_values
        ],
    }
