"""DuckDB SQL expressions and CTEs shared across queries."""

from latecast.schemas import CATEGORICAL_FEATURES, EVENT_FIELDS, NUMERIC_FEATURES


def number(column: str) -> str:
    return f"if(isnan({column}), NULL, {column})"


def order_time(column: str) -> str:
    pattern = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}"
    trimmed = f"trim({column}, ' ')"
    parsed = f"try_strptime({trimmed}, '%m/%d/%Y %H:%M')"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {parsed} END"


def parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast({column} AS TIMESTAMP) END"


def safe_divide_sql(numerator: str, denominator: str, if_zero: str = "NULL") -> str:
    return f"CASE WHEN ({denominator}) <> 0 THEN ({numerator}) / ({denominator}) ELSE {if_zero} END"


def union_all_sql(template: str, columns) -> str:
    """Build a UNION ALL of one SELECT per column, substituting the column for ``{0}`` in the template."""
    return "\nUNION ALL\n".join(template.format(column) for column in columns)


FEATURES_CTE = f"""
clean AS (
    SELECT * REPLACE (
        {number("item_price")} AS item_price, {number("item_discount")} AS item_discount,
        {number("latitude")} AS latitude, {number("longitude")} AS longitude,
        {number("order_profit")} AS order_profit, {number("sales_amount")} AS sales_amount,
        {number("item_profit_ratio")} AS item_profit_ratio,
        {number("benefit_per_order")} AS benefit_per_order,
        {number("item_discount_rate")} AS item_discount_rate),
        {order_time("order_date")} AS order_time,
        {order_time("shipping_date")} AS ship_time
    FROM order_lines),
features AS (
    SELECT *, late_delivery_risk AS label,
        CASE WHEN item_price > 0 THEN item_discount / item_price ELSE 0 END AS discount_ratio,
        hour(order_time)::INT AS order_hour,
        (dayofweek(order_time) + 1)::INT AS order_dow,
        month(order_time)::INT AS order_month,
        days_real - days_scheduled AS shipping_delay_days,
        item_price * item_quantity AS order_amount
    FROM clean)"""

_CATEGORY_TEMPLATE = "SELECT order_item_id, label, '{0}' AS feature, {0}::TEXT AS category_value FROM features"
CATEGORY_VALUES_CTE = (
    f"category_values AS ({union_all_sql(_CATEGORY_TEMPLATE, CATEGORICAL_FEATURES)})"
)

_NUMERIC_TEMPLATE = (
    "SELECT order_item_id, '{0}' AS feature, {0}::DOUBLE AS value FROM features"
)
NUMERIC_VALUES_CTE = (
    f"numeric_values AS ({union_all_sql(_NUMERIC_TEMPLATE, NUMERIC_FEATURES)})"
)

SCORED_CTE = f"scored AS (SELECT *, {parse_timestamp_sql('event_ts')} AS event_time FROM stream_predictions)"

LATEST_PREDICTIONS_CTE = """
newest AS (
    SELECT * FROM stream_predictions WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id ORDER BY ingest_batch_id DESC, message_id DESC) = 1)"""

WINDOW_STATES_CTE = f"""
logged AS (
    SELECT * REPLACE (
        {parse_timestamp_sql("window_start")} AS window_start, {parse_timestamp_sql("window_end")} AS window_end)
    FROM risk_window_log),
states AS (
    SELECT * FROM logged WHERE window_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY window_start, market ORDER BY batch_id DESC, log_id DESC) = 1)"""

_JSON_TYPES = {"int": "('integer')", "double": "('integer', 'float')"}


def _event_field_sql(key: str, column: str, dtype: str) -> str:
    value_expr = "text"
    if dtype != "string":
        value_expr = f"CASE WHEN json_type IN {_JSON_TYPES[dtype]} THEN try_cast(text AS {dtype}) END"
    return f"max({value_expr}) FILTER (json_key = '{key}') AS {column}"


_NUMERIC_KEYS = ", ".join(
    f"'{key}'" for key, _, dtype in EVENT_FIELDS if dtype != "string"
)

EVENTS_CTE = f"""
objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]')
        THEN payload END AS object
    FROM order_events),
members AS (
    SELECT message_id, received_at, member.key AS json_key, member.value ->> '$' AS text,
        CASE member.type WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(member.type) END AS json_type
    FROM objects, json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1),
fields AS (
    SELECT message_id, {", ".join(_event_field_sql(*field) for field in EVENT_FIELDS)},
        count(*) FILTER (json_key IN ({_NUMERIC_KEYS}) AND json_type <> 'null') AS numbers_sent
    FROM members GROUP BY message_id),
parsed AS (
    SELECT *, {parse_timestamp_sql("event_ts")} AS event_time,
        (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag
    FROM objects LEFT JOIN fields USING (message_id)),
usable AS (SELECT * FROM parsed WHERE event_time IS NOT NULL)"""
