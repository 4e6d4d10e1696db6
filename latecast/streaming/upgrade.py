"""Upgrade messages from other schemas to the current event schema.

Without this step, renamed or mistyped fields reach the scorer as nulls and are imputed with
medians. The upgrade recovers the actual values and writes messages with only the event fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    min_by,
    negative,
    regexp_extract,
    rint,
    struct,
    when,
)

from latecast.functions import measures, strict_json
from latecast.functions.times import parse_iso_time
from latecast.operators.frames import (
    broadcast_if_small,
    repartition_if_small,
    with_column_once,
)
from latecast.schemas import EVENT_FIELDS, FEATURE_TYPES, ORDER_EVENTS
from latecast.session import cached, checkpointed
from latecast.sources import event_json
from latecast.streaming.runner import Stream, StreamRun, run_streams
from latecast.streaming.sinks import append_batch

# Alternative JSON keys used by other producers, by column.
FORMER_KEYS = {"market": "market", "item_price": "Product Price"}

# IDs that can be looked up by name: ID column -> (message key, order history column) of the name.
NAMED_IDS = {
    "department_id": ("Department Name", "department_name"),
    "category_id": ("Category Name", "category_name"),
    "product_category_id": ("Category Name", "category_name"),
}

_VALUES = {
    column: FEATURE_TYPES[column]
    for _, column, _ in EVENT_FIELDS
    if column != "event_ts"
}
UPGRADED_EVENTS = ORDER_EVENTS | {"event_time": "timestamp_ntz"} | _VALUES

_JSON_NUMBER = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


def get_most_frequent_ids(order_lines: DataFrame) -> DataFrame:
    """Return each name's most frequent IDs as ``usual_<column>``, breaking ties by lowest ID."""
    pairs = ", ".join(
        f"'{column}', {name}, {column}" for column, (_, name) in NAMED_IDS.items()
    )
    unpivoted = order_lines.selectExpr(
        f"stack({len(NAMED_IDS)}, {pairs}) AS (id_column, name, id)"
    )
    sort_key = struct(negative("count"), "id")
    mode_exprs = [
        min_by("id", when(col("id_column") == column, sort_key)).alias(
            f"usual_{column}"
        )
        for column in NAMED_IDS
    ]
    return (
        unpivoted.dropna()
        .groupBy(*unpivoted.columns)
        .count()
        .groupBy("name")
        .agg(*mode_exprs)
    )


def _fill_missing_ids(events: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Fill null IDs with the most frequent ID for the name, using one join per name column."""
    for name in dict(NAMED_IDS.values()).values():
        fallbacks = {
            column: f"usual_{column}"
            for column, (_, join_key) in NAMED_IDS.items()
            if join_key == name
        }
        lookup = ids.selectExpr(f"name AS {name}", *fallbacks.values())
        known_ids = lookup.dropna(how="all", subset=list(fallbacks.values()))
        events = events.join(broadcast_if_small(known_ids, n_ids), name, "left")
        events = events.withColumns(
            {column: coalesce(column, fallbacks[column]) for column in fallbacks}
        )
    return events


def _coerce_to_double(raw_value: Column) -> Column:
    """Parse a quoted or unquoted JSON number as a double; return null for other values."""
    return regexp_extract(
        strict_json.extract_text(raw_value), _JSON_NUMBER, 0
    ).try_cast("double")


def _cast_to_declared_type(raw_value: Column, number: Column, kind: str) -> Column:
    """Cast a JSON value to its declared type; a mistyped or quoted ``number`` must fit the type."""
    if kind == "string":
        return strict_json.extract_text(raw_value)
    if kind == "int":
        return when(number == rint(number), number.try_cast("int"))
    finite = when(F.abs(number) < float("inf"), number)
    return coalesce(strict_json.extract_number(raw_value, kind), finite)


def upgrade_events(messages: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """Add the recovered event fields and the rejection ``reason`` to each message.

    ``ids`` is the lookup table returned by ``get_most_frequent_ids``.
    """
    keys = [key for key, _, _ in EVENT_FIELDS]
    keys += [*FORMER_KEYS.values(), *dict(NAMED_IDS.values())]
    recoverable_keys = [
        key for key, column, _ in EVENT_FIELDS if column in FORMER_KEYS | NAMED_IDS
    ]
    # Fast path: a valid message with all these keys needs no recovery and skips the strict parser.
    typed_events = event_json.with_typed_event(messages, recoverable_keys)
    payload_to_recover = when(isnull("typed"), col("payload"))
    parsed, raw_values = event_json.with_marked_values(
        typed_events, keys, payload_to_recover
    )
    numbers, values = {}, {}
    for key, column, kind in EVENT_FIELDS:
        raw_value = coalesce(raw_values[key], raw_values[FORMER_KEYS.get(column, key)])
        if kind != "string":
            numbers[column] = _coerce_to_double(raw_value)
        values[column] = coalesce(
            col("typed")[key], _cast_to_declared_type(raw_value, col(column), kind)
        )
    names = {
        name: strict_json.extract_text(raw_values[key])
        for key, name in NAMED_IDS.values()
    }
    # Parse numbers in a separate projection so that validating them does not parse them again.
    recovered = parsed.withColumns(numbers).withColumns(values | names)
    events = with_column_once(recovered, "event_time", parse_iso_time("event_ts"))
    events = _fill_missing_ids(events, ids, n_ids)
    derived_columns = {
        "discount_ratio": coalesce("discount_ratio", measures.discount_ratio()),
        "reason": event_json.rejection_reason(isnull("typed") & isnull("marked")),
    }
    return events.withColumns(derived_columns).select(
        *UPGRADED_EVENTS, "event_ts", "reason"
    )


def upgrade_messages(
    messages: DataFrame, order_lines: DataFrame, output: str, run: StreamRun
) -> None:
    """Append upgraded messages to ``output/messages`` and invalid ones to ``output/quarantine``.

    The upgraded table can be used as the source of the live scorer. Names are resolved against a
    snapshot of the order history taken when the job starts.
    """
    ids = checkpointed(get_most_frequent_ids(order_lines))
    n_ids, table = ids.count(), f"{output}/messages"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = upgrade_events(repartition_if_small(batch, "message_id"), ids, n_ids)
        # Only quarantined rows need the original payload.
        invalid_payload = when(isnotnull("reason"), col("payload"))
        with cached(parsed.withColumn("payload", invalid_payload)) as events:
            append_batch(
                event_json.filter_invalid_events(events),
                batch_id,
                f"{output}/quarantine",
            )
            upgraded = event_json.filter_valid_events(events).withColumn(
                "payload", event_json.serialize_event_fields()
            )
            append_batch(upgraded.select(*UPGRADED_EVENTS), batch_id, table)

    writer = messages.writeStream.foreachBatch(process_batch)
    stream = Stream("upgrade", writer, table, side_outputs=[f"{output}/quarantine"])
    run_streams(messages.sparkSession, run, stream)
