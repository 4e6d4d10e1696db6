"""Tests for the per-message processing cost of the upgrade. Malformed payloads are synthetic."""

from pyspark.sql.functions import expr, isnotnull

from latecast.schemas import EVENT_FIELDS, ORDER_EVENTS, ORDER_LINES
from latecast.session import cached
from latecast.sources import event_json
from latecast.streaming import upgrade
from tests.samples import message, make_order_line, payload
from tests.support import collect_by_key, create_df, get_physical_plan, setting
from tests.test_streaming import StreamHarness

_EDGE_CASE_VALUES = (
    """null true 2 -0 -0.0 2.0 2.5 1.50 1e2 1e999 1e-999 02 +2 NaN 2147483648
    9007199254740993 123456789012345678901234567890 "" "2" "s2" "NaN" "Infinity" "\\u00e9\\"" "}"
    [] [1.50,"a"] {"a":1.50} 'a'""".split()
)


def _run_upgrade(spark, payloads, order_lines=()):
    messages_df = create_df(
        spark, ORDER_EVENTS, [message(n, text) for n, text in enumerate(payloads)]
    )
    id_lookup = upgrade.get_most_frequent_ids(
        create_df(spark, ORDER_LINES, order_lines)
    )
    return upgrade.upgrade_events(messages_df, id_lookup, 2 * len(order_lines))


def test_exact_parser_runs_only_on_messages_needing_recovery(spark, monkeypatch):
    parsed_ids = []
    with_marked_values = event_json.with_marked_values

    def spy_with_marked_values(*args):
        parsed_df, values = with_marked_values(*args)
        parsed_ids.extend(
            parsed_df.filter(isnotnull("marked")).select("message_id").collect()
        )
        return parsed_df, values

    monkeypatch.setattr(event_json, "with_marked_values", spy_with_marked_values)
    cases = [
        {},
        {"Latitude": None, "Carrier": "K"},
        {"Market": None},
        {"Latitude": "1"},
    ]
    _run_upgrade(spark, [payload(changes=overrides) for overrides in cases])
    assert sorted(parsed_ids) == [(2,), (3,)]


def test_fast_path_matches_exact_parser_on_edge_case_payloads(spark, monkeypatch):
    extra_fields = {"market": "LATAM", "Product Price": 5, "Category Name": "Tees"}
    valid_json = payload(changes=extra_fields)
    payloads = [
        None,
        "",
        "{}",
        "null",
        f"[{valid_json}]",
        f" {valid_json}",
        valid_json * 2,
        valid_json[:40],
        valid_json,
        valid_json,
    ]
    for key in [*(key for key, _, _ in EVENT_FIELDS), *extra_fields, "_fault"]:
        template = payload(changes=extra_fields | {key: "?"})
        payloads += [template.replace('"?"', value) for value in _EDGE_CASE_VALUES]
        payloads += [
            f'{valid_json[:-1]}, "{key}": {value}}}' for value in _EDGE_CASE_VALUES
        ]
    order_lines = [make_order_line(1, category_name="Tees", category_id=8)]
    fast_path_rows = sorted(
        map(repr, _run_upgrade(spark, payloads, order_lines).collect())
    )
    with_typed_event = event_json.with_typed_event

    def with_null_typed_event(*args):
        return with_typed_event(*args).withColumn(
            "typed", expr("if(false, typed, NULL)")
        )

    monkeypatch.setattr(event_json, "with_typed_event", with_null_typed_event)
    assert fast_path_rows == sorted(
        map(repr, _run_upgrade(spark, payloads, order_lines).collect())
    )


def test_joins_once_per_name_column_and_resolves_ids_independently(spark):
    columns = ("department_name", "category_name", *upgrade.NAMED_IDS)
    history = [
        ("Golf", "Golf", 3, 9, None),
        ("Golf", "Golf", 2, 9, 6),
        (None, "Golf", 1, 8, 5),
        ("", "Tees", 4, None, 7),
        ("Toys", None, None, 1, 1),
    ]
    order_lines = [
        make_order_line(1, **dict(zip(columns, row, strict=True))) for row in history
    ]
    null_ids = dict.fromkeys(["Department Id", "Category Id", "Product Category Id"])
    expected = {"Golf": (2, 9, 5), "Tees": (None, None, 7), "": (4, None, None)}
    expected |= dict.fromkeys(["Toys", None], (None, None, None))
    payloads = [
        payload(changes=null_ids | {"Department Name": name, "Category Name": name})
        for name in expected
    ]
    events_df = _run_upgrade(spark, payloads, order_lines).select(
        "message_id", *upgrade.NAMED_IDS
    )
    assert get_physical_plan(events_df).count("BroadcastHashJoin") == 2
    assert [row[1:] for row in sorted(events_df.collect())] == list(expected.values())


def test_only_invalid_payloads_are_cached(spark, tmp_path, monkeypatch):
    cached_rows = {}

    def spy_cached(events_df):
        cached_rows.update(collect_by_key(events_df, "message_id"))
        return cached(events_df)

    monkeypatch.setattr(upgrade, "cached", spy_cached)
    harness = StreamHarness(spark, tmp_path, ORDER_EVENTS)
    messages_df = harness.send([message(1, payload()), message(2, "{cut")])
    upgrade.upgrade_messages(
        messages_df, create_df(spark, ORDER_LINES, []), harness.output, harness.run
    )
    assert {key: row.payload for key, row in cached_rows.items()} == {
        1: None,
        2: "{cut",
    }


def test_numeric_fields_are_parsed_once_and_codegen_succeeds(spark):
    events_df = _run_upgrade(spark, [payload(changes={"Order Item Quantity": "3"})])
    with setting(spark, "spark.sql.debug.maxToStringFields", "1000"):
        parse_count = get_physical_plan(events_df).count(upgrade._JSON_NUMBER)
    assert parse_count == sum(data_type != "string" for _, _, data_type in EVENT_FIELDS)
    with setting(spark, "spark.sql.codegen.fallback", "false"):
        assert events_df.first().item_quantity == 3
