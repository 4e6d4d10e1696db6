"""Parse JSON order events from message payloads and serialize order lines as events.

Nearly every payload is a single flat, well-typed object, which ``from_json`` parses with the
declared schema. Only the rest fall back to the slower ``strict_json`` parser for exact diagnosis.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from latecast.functions import measures, strict_json
from latecast.functions.times import format_iso_time, parse_iso_time, time_features
from latecast.operators.frames import with_column_once
from latecast.schemas import EVENT_FIELDS, to_ddl

# Producers round the discount ratio to this many decimal places.
SENT_RATIO_DECIMALS = 4

# First characters of values the parser may have reformatted: numbers, arrays or quoted overflows.
_RESPELT_STARTS = [ord(character) for character in '-0123456789["']


def _with_typed_object(messages: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add ``typed``: the parsed payload if it is a single flat, valid object, otherwise null."""
    options = strict_json.STRICT_OPTIONS | {"columnNameOfCorruptRecord": "_fault"}
    parsed = from_json("payload", to_ddl({**schema, "_fault": "string"}), options)
    # If the first closing brace is the last character, the object has no trailing content.
    payload = col("payload")
    all_but_last_byte = expr(
        "string(substr(binary(payload), 1, octet_length(payload) - 1))"
    )
    is_flat = (
        payload.startswith("{")
        & payload.endswith("}")
        & ~all_but_last_byte.contains("}")
    )
    parsed_df = with_column_once(messages, "typed", when(is_flat, parsed))
    is_valid = isnull("typed._fault")
    # Skip event_ts: timestamps always start with a digit, and a number is invalid in any format.
    for key in (
        key for key, dtype in schema.items() if dtype == "string" and key != "event_ts"
    ):
        is_valid &= ~zeroifnull(F.ascii(col("typed")[key])).isin(_RESPELT_STARTS)
    return parsed_df.withColumn("typed", when(is_valid, col("typed")))


def _with_tagged_object(
    messages: DataFrame, payload: Column, object_type: str
) -> DataFrame:
    """Add ``marked``: the payload's type-tagged values, or null unless it is one JSON object."""
    elements = strict_json.parse_tagged_elements(payload, object_type, "event_ts")
    parsed_df = with_column_once(messages, "marked", elements)
    return parsed_df.withColumn(
        "marked", strict_json.extract_single_object(col("marked"), "event_ts")
    )


def with_typed_event(messages: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add ``typed``: the fields of a flat, valid event with all ``required`` keys, or null."""
    payload = col("payload")
    has_required_keys = lit(True)
    has_required_values = parse_iso_time("typed.event_ts").isNotNull()
    for key in required:
        has_required_keys &= payload.contains(f'"{key}"')
        has_required_values &= col("typed")[key].isNotNull()
    # Skip parsing payloads that do not contain the required key names.
    candidates_df = messages.withColumns(
        {"sent": payload, "payload": when(has_required_keys, payload)}
    )
    parsed_df = _with_typed_object(
        candidates_df, {key: dtype for key, _, dtype in EVENT_FIELDS}
    )
    complete_event = when(has_required_values, col("typed"))
    return parsed_df.withColumns(
        {"payload": col("sent"), "typed": complete_event}
    ).drop("sent")


def with_marked_values(
    messages: DataFrame, keys: Sequence[str], payload: Column
) -> tuple[DataFrame, dict[str, Column]]:
    """Add ``marked`` (null unless the payload is one object) and return each key's tagged value."""
    parsed_df = _with_tagged_object(
        messages, payload, f"struct<{to_ddl(dict.fromkeys(keys, 'string'))}>"
    )
    # Use positional names: JSON keys may differ only in case, but struct field names cannot.
    positional_schema = {f"key_{index}": "string" for index in range(len(keys))}
    renamed_df = parsed_df.withColumn(
        "marked", col("marked").cast(f"struct<{to_ddl(positional_schema)}>")
    )
    return renamed_df, {
        key: col("marked")[field]
        for key, field in zip(keys, positional_schema, strict=True)
    }


def rejection_reason(malformed: Column) -> Column:
    """Return the rejection reason, or null if valid. Requires ``event_ts`` and ``event_time``."""
    return (
        when(malformed, "malformed")
        .when(isnull("event_ts"), "missing_time")
        .when(isnull("event_time"), "bad_time")
    )


def parse_events(
    messages: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse batch or streaming messages into typed event fields. Invalid payloads never raise.

    In addition to the event fields (limited to ``columns`` if given), the result contains:

    * ``event_time`` and its hour, weekday and month;
    * ``has_type_error``: whether a numeric field was set to null because of a type mismatch;
    * ``reason``: null for a valid message, otherwise 'malformed', 'missing_time' or 'bad_time'.
    """
    fields = [
        (key, column, dtype)
        for key, column, dtype in EVENT_FIELDS
        if columns is None or column in (*columns, "event_ts")
    ]
    schema = {key: dtype for key, _, dtype in fields}
    parsed_df = _with_tagged_object(
        _with_typed_object(messages, schema),
        payload=expr("if(typed IS NULL, payload, NULL)"),
        object_type=f"struct<{to_ddl(dict.fromkeys(schema, 'string'))}>",
    )
    values, type_errors = {}, ["false"]
    for key, column, dtype in fields:
        typed_field = f"typed.`{key}`"
        tagged_field = f"marked.`{key}`"
        if dtype == "string":
            values[column] = coalesce(
                typed_field, strict_json.extract_text(col(tagged_field))
            )
        else:
            values[column] = coalesce(
                typed_field, strict_json.extract_number(col(tagged_field), dtype)
            )
            type_errors.append(f"{tagged_field} IS NOT NULL AND {column} IS NULL")
    reason = rejection_reason(isnull("typed") & isnull("marked"))
    events_df = with_column_once(
        parsed_df.withColumns(values), "event_time", parse_iso_time("event_ts")
    )
    validation_columns = {
        "has_type_error": expr(" OR ".join(type_errors)),
        "reason": reason,
    }
    return events_df.withColumns(time_features("event_time") | validation_columns).drop(
        "typed", "marked"
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the parsed messages that are JSON objects with a valid event time."""
    return events.filter(isnull("reason")).drop("reason")


def filter_invalid_events(events: DataFrame) -> DataFrame:
    """Return the rejected messages as received, with their rejection reason."""
    invalid_df = events.filter(isnotnull("reason"))
    return invalid_df.select(
        "message_id", "received_at", "order_item_id", "reason", "payload"
    )


def event_dedup_key() -> Column:
    """Return the deduplication key: a SHA-256 hash of ``order_item_id`` and the payload."""
    return expr(
        "unhex(sha2(coalesce(string(order_item_id), '') || ':' || payload, 256))"
    )


def explode_payload_keys(messages: DataFrame) -> DataFrame:
    """Return a row per message and top-level ``json_key``, with its last value's ``json_type``."""
    last_entry_per_key = """
        if(size(array_distinct(map_keys(marked))) = size(marked),
           map_entries(marked),
           filter(reverse(map_entries(marked)),
                  (entry, i) -> array_position(reverse(map_keys(marked)), entry.key) = i + 1))"""
    json_type = strict_json.get_json_type(col("value"))
    return (
        _with_tagged_object(messages, col("payload"), "map<string, string>")
        .selectExpr(*messages.columns, f"inline({last_entry_per_key})")
        .select(
            *messages.columns,
            col("key").alias("json_key"),
            json_type.alias("json_type"),
        )
    )


def build_event_payload(event_time: Column) -> Column:
    """Serialize an order line as single-line JSON containing only the event fields."""
    ratio = bround(measures.discount_ratio(), SENT_RATIO_DECIMALS)
    return serialize_event_fields(
        event_ts=format_iso_time(event_time), discount_ratio=ratio
    )


def serialize_event_fields(**overrides: Column) -> Column:
    """Serialize the event fields as JSON, taking each from ``overrides`` or else its column."""
    values = []
    for key, column, dtype in EVENT_FIELDS:
        value = overrides[column] if column in overrides else col(column)
        if dtype == "double":
            # JSON has no NaN or infinity.
            value = when(F.abs(value) < float("inf"), value)
        values.append(value.alias(key))
    return to_json(struct(*values), {"ignoreNullFields": "false"})
