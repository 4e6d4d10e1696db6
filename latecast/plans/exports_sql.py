"""DuckDB reference SQL for the queries in ``exports``."""

from latecast.schemas import EXPORT_FIELDS, ORDER_LINES

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*),'
_NUMBER_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?",
}
_RAW_FIELD_EXPRS = {
    column: f"f[{i}]" for i, (_, column, _) in enumerate(EXPORT_FIELDS, 1)
}
_COLUMNS = ", ".join(ORDER_LINES)


def _cast_field_sql(column: str, dtype: str) -> str:
    raw_expr = _RAW_FIELD_EXPRS[column]
    if dtype == "string":
        return raw_expr
    return f"if(regexp_full_match({raw_expr}, '{_NUMBER_PATTERNS[dtype]}'), try_cast({raw_expr} AS {dtype}), NULL)"


_FIRST_INVALID_NUMBER = " ".join(
    f"WHEN {_RAW_FIELD_EXPRS[column]} IS NOT NULL AND {column} IS NULL THEN '{column}'"
    for _, column, dtype in EXPORT_FIELDS
    if dtype != "string"
)

VALIDATED_RECORDS_CTE = f"""
tokens AS (
    SELECT *, regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1) AS raw,
        regexp_full_match(line_text || ',', '({_FIELD_PATTERN})*') AND len(raw) = 52 AS well_formed,
        [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM order_export_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'Type,')),
typed AS (
    SELECT *,
        {", ".join(f"{_cast_field_sql(column, dtype)} AS {column}" for column, dtype in ORDER_LINES.items())}
    FROM tokens),
faults AS (
    SELECT *, CASE {_FIRST_INVALID_NUMBER} END AS bad_number,
        CASE WHEN {_RAW_FIELD_EXPRS["order_id"]} IS NULL THEN 'order_id'
            WHEN {_RAW_FIELD_EXPRS["order_item_id"]} IS NULL THEN 'order_item_id' END AS missing_key
    FROM typed),
checked AS (
    SELECT *, if(well_formed, coalesce(missing_key, bad_number), NULL) AS bad_column,
        CASE WHEN NOT well_formed THEN 'bad_shape' WHEN missing_key IS NOT NULL THEN 'missing_key'
            WHEN bad_number IS NOT NULL THEN 'bad_number' END AS reason
    FROM faults)"""

SALES_BY_MARKET = f"""
WITH {VALIDATED_RECORDS_CTE}
SELECT market, avg(sales_amount) AS avg_sales, count({_RAW_FIELD_EXPRS["order_id"]}) AS n_orders
FROM checked WHERE well_formed GROUP BY market
"""

EXPORT_REJECT_REPORT = f"""
WITH {VALIDATED_RECORDS_CTE}
SELECT line_id, file_name, line_no, line_text, reason, bad_column
FROM checked WHERE reason IS NOT NULL
"""

ORDER_EXPORT_MERGE = f"""
WITH {VALIDATED_RECORDS_CTE},
winners AS (
    SELECT * FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id ORDER BY exported_at DESC, line_id DESC) = 1)
SELECT {_COLUMNS}, file_name AS source_file,
    if(order_item_id IN (SELECT order_item_id FROM order_lines), 'updated', 'inserted')
        AS merge_action
FROM winners
UNION ALL
SELECT {_COLUMNS}, NULL, 'kept' FROM order_lines ANTI JOIN winners USING (order_item_id)
"""
