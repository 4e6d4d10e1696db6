"""Tests for JSON event parsing and serialization. All payloads and their errors are synthetic."""

import json
from datetime import datetime

from latecast.functions.times import parse_order_time
from latecast.schemas import EVENT_FIELDS, ORDER_EVENTS, ORDER_LINES
from latecast.sources.event_json import (
    build_event_payload,
    parse_events,
    explode_payload_keys,
)
from latecast.sources.messages import from_kafka_records
from tests.samples import NAN, message, make_order_line, payload
from tests.support import collect_by_key, create_df

EVENT_TS_FIELD = '"event_ts": "2025-04-01T10:15:30"'


def _create_messages_df(spark, payloads):
    return create_df(
        spark, ORDER_EVENTS, [message(i, text) for i, text in enumerate(payloads)]
    )


def _parse_payloads(spark, payloads, *columns) -> dict:
    rows = collect_by_key(parse_events(_create_messages_df(spark, payloads)), "payload")
    return {
        text: tuple(row[column] for column in columns) for text, row in rows.items()
    }


def test_payload_must_be_single_json_object_with_valid_timestamp(spark):
    valid = f"{{{EVENT_TS_FIELD}}}"
    malformed = [None, "", " ", "null", "503", '"text"', "keepalive"]
    malformed += [f"[{valid}]", valid[:-1], valid[:-3]]
    malformed += [
        f"{valid} x",
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]",
        valid.replace('"', "'"),
    ]
    malformed += [
        f"{{{EVENT_TS_FIELD},}}",
        f'{{{EVENT_TS_FIELD}, "a": NaN}}',
        f'{{{EVENT_TS_FIELD}, "a": 01}}',
    ]
    malformed += [
        f'{{{EVENT_TS_FIELD}, "Market": "\\q"}}',
        f'{valid},{{"event_ts":"end"}}]',
    ]
    bad_floats = (
        "01.5",
        "01.5e3",
        "1.",
        ".5",
        "+1.5",
        "--1.5",
        "1.5.3",
        "1e",
        "1.5 2.5",
    )
    malformed += [f'{{{EVENT_TS_FIELD}, "a": {number}}}' for number in bad_floats] + [
        f"{{{EVENT_TS_FIELD}, 1.5: 2}}"
    ]
    missing_time = ["{}", '{"event_ts": null}', valid.upper(), f'{{"inner": {valid}}}']
    missing_time += [f'{{{EVENT_TS_FIELD}, "event_ts": null}}']
    bad_time = ['{"event_ts": ""}', '{"event_ts": 5}', '{"event_ts": {}}']
    bad_time += [payload("2025-02-30T10:00:00")]
    accepted = [
        valid,
        f" \n{valid}\t",
        f'{{"event_ts": 1, {EVENT_TS_FIELD}}}',
        f'{{{EVENT_TS_FIELD}, "Latitude": "north"}}',
    ]
    by_reason = {
        "malformed": malformed,
        "missing_time": missing_time,
        "bad_time": bad_time,
        None: accepted,
    }
    expected = {
        text: (reason,) for reason, texts in by_reason.items() for text in texts
    }
    assert _parse_payloads(spark, expected, "reason") == expected


def test_numeric_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        '"Category Id": 2, "Latitude": 2': (2, 2.0, False),
        '"Category Id": null, "Latitude": -1.5e1': (None, -15.0, False),
        '"Category Id": 2.0, "Latitude": 1': (None, 1.0, True),
        '"Category Id": 2e0, "Latitude": 1': (None, 1.0, True),
        '"Category Id": "2", "Latitude": 1': (None, 1.0, True),
        '"Category Id": 3000000000, "Latitude": 1': (None, 1.0, True),
        '"Category Id": [2], "Latitude": true': (None, None, True),
        '"Category Id": 2, "Latitude": "NaN"': (2, None, True),
        '"Category Id": 2, "Latitude": ""': (2, None, True),
        '"Category Id": 2, "Category Id": "2"': (None, None, True),
        '"Category Id": "2", "Category Id": 3': (3, None, False),
        '"category id": "2", "box": {"Latitude": "x"}': (None, None, False),
    }
    expected = {
        f"{{{fields}, {EVENT_TS_FIELD}}}": (*values, None)
        for fields, values in cases.items()
    }
    columns = ("category_id", "latitude", "has_type_error", "reason")
    assert _parse_payloads(spark, expected, *columns) == expected


def test_string_fields_are_preserved_verbatim(spark):
    texts = [
        "",
        "s",
        " padded ",
        ":",
        '":"',
        "a\\",
        '\\"',
        "Zürich 🚚\n",
        "$1",
        'x"' * 20_000,
    ]
    expected = {
        payload(changes={"Market": text, text: text}): (text,) for text in texts
    }
    for value in (5, True, ["s", {"k": "v"}]):
        expected[payload(changes={"Market": value})] = (
            json.dumps(value, separators=(",", ":")),
        )
    assert _parse_payloads(spark, expected, "market") == expected


def test_number_in_string_field_preserves_original_formatting(spark):
    values = [
        "1.50",
        "-0.0",
        "1e2",
        "12345678.90",
        "1e999",
        '[1.50,"2.50",{"3.50":4E-1,"s":"s"}]',
    ]
    cases = {value: value for value in values} | {'"1.50, 2.50]"': "1.50, 2.50]"}
    expected = {
        f'{{"Market": {value}, "Latitude": 2.50, {EVENT_TS_FIELD}{extra}}}': (
            text,
            2.5,
            False,
            None,
        )
        for value, text in cases.items()
        for extra in ("", ', "box": {"weight": 0.10}')
    }
    assert (
        _parse_payloads(
            spark, expected, "market", "latitude", "has_type_error", "reason"
        )
        == expected
    )


def test_extra_fields_do_not_affect_numeric_parsing(spark):
    expected = {
        f'{{"Latitude": {number}, {EVENT_TS_FIELD}{extra}}}': (float(number), False)
        for number in ("1e999", "-1e999", "1e-999", "0.1000000000000000055", "7")
        for extra in ("", ', "box": {}')
    }
    assert _parse_payloads(spark, expected, "latitude", "has_type_error") == expected


def test_json_type_is_inferred_from_last_value_of_each_key(spark):
    text = """{"a": 1, "b": "1", "c": 2.0, "d": 1e2,
        "e": -123456789012345678901234567890, "f": null,
        "g": "true", "h": false, "i": "[]", "j": [], "k": {"a": 1, "a": 2}, "": "", "a": null}"""
    rows_by_key = collect_by_key(
        explode_payload_keys(_create_messages_df(spark, [text, "[1]", None])),
        "json_key",
    )
    assert {key: row.json_type for key, row in rows_by_key.items()} == {
        **dict.fromkeys(["b", "g", "i", ""], "string"),
        **dict.fromkeys("af", "null"),
        **dict.fromkeys("cd", "float"),
        **{"e": "integer", "h": "boolean", "j": "array", "k": "object"},
    }


def test_order_line_is_serialized_with_exactly_the_event_fields(spark):
    line = make_order_line(
        1, item_price=30.0, latitude=NAN, longitude=float("inf"), market=None
    )
    payload_col = build_event_payload(parse_order_time("order_date"))
    payload_df = create_df(spark, ORDER_LINES, [line]).select(payload_col)
    event = json.loads(payload_df.first()[0])
    assert list(event) == [key for key, _, _ in EVENT_FIELDS]
    assert (event["event_ts"], event["discount_ratio"]) == (
        "2023-01-31T22:56:00",
        0.3333,
    )
    assert event["Latitude"] is event["Longitude"] is event["Market"] is None


def test_kafka_records_are_converted_to_messages(spark):
    records_df = spark.sql(
        """VALUES (binary('17'), binary('{}'), 0, 5L, TIMESTAMP '2025-04-01 10:00:00Z'),
                  (binary('none'), NULL, 1, 5L, TIMESTAMP '2025-04-01 10:00:00Z')
           AS records(key, value, partition, offset, timestamp)"""
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == list(ORDER_EVENTS.items())
    arrival_time = datetime(2025, 4, 1, 10)
    rows = collect_by_key(messages_df, "message_id").values()
    assert [row[1:] for row in rows] == [
        (arrival_time, 17, "{}"),
        (arrival_time, None, None),
    ]
