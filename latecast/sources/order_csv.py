"""Parse and validate the raw order CSV lines produced by ``export_files``.

Spark's CSV parser tolerates unclosed quotes and accepts ' 2', '2d' and 'NaN' as numbers. A single
regex therefore accepts clearly valid records first, and only the rest are validated field by field.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    element_at,
    expr,
    from_csv,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from latecast.operators.frames import repartition_if_small, with_column_once
from latecast.schemas import EXPORT_FIELDS, ORDER_LINES, to_ddl

HEADER_PREFIX = "Type,"
KEY_COLUMNS = ("order_id", "order_item_id")
REJECTS_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
    "reason": "string",
    "bad_column": "string",
}

_FILE_SCHEMA = {column: dtype for _, column, dtype in EXPORT_FIELDS}
_TEXT_SCHEMA = dict.fromkeys(_FILE_SCHEMA, "string")
# The parser allocates a buffer of maxColumns values for every line.
_CSV_OPTIONS = {"escape": '"', "maxColumns": str(2 * len(EXPORT_FIELDS))}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_PLAIN_FIELD = r'[^,"]++(?:"[^,"]*+"[^,"]*+)*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_PLAIN_FIELD})?+"
_WELL_FORMED_RECORD = rf"\A{_FIELD}(?:,{_FIELD}){{{len(EXPORT_FIELDS) - 1}}}+\z"

_INTEGER = r"[+-]?\d++"
_DOUBLE = rf"{_INTEGER}(?:\.\d++)?+(?:[eE]{_INTEGER})?+"
_NUMBER_PATTERNS = {"int": _INTEGER, "bigint": _INTEGER, "double": _DOUBLE}
# Limit the digit count so that a match cannot overflow its type.
_BOUNDED_NUMBER_PATTERNS = {
    "int": r"[+-]?\d{1,9}+",
    "bigint": r"[+-]?\d{1,18}+",
    "double": _DOUBLE,
}


def _valid_field_pattern(column: str, dtype: str) -> str:
    if dtype == "string":
        return _FIELD
    return (
        _BOUNDED_NUMBER_PATTERNS[dtype]
        if column in KEY_COLUMNS
        else f"(?:{_BOUNDED_NUMBER_PATTERNS[dtype]})?+"
    )


_VALID_RECORD = (
    r"\A"
    + ",".join(_valid_field_pattern(*field) for field in _FILE_SCHEMA.items())
    + r"\z"
)


def _is_record() -> Column:
    return (col("line_text") != "") & ~col("line_text").startswith(HEADER_PREFIX)


def _with_record(lines: DataFrame) -> DataFrame:
    """Add ``record``: the line with its fields in schema order (no fields for an unknown header)."""
    text = col("line_text")
    source_fields = regexp_extract_all(concat(text, lit(",")), lit(rf"\G({_FIELD}),"))
    ordered_fields = transform(
        "field_order", lambda position: element_at(source_fields, position)
    )
    can_reorder = isnotnull("field_order") & text.rlike(_WELL_FORMED_RECORD)
    record = when(can_reorder, array_join(ordered_fields, ",")).otherwise(text)
    return repartition_if_small(lines, "line_id").withColumn("record", record)


def _with_fields(
    records: DataFrame, condition: Column, schema: Mapping[str, str]
) -> DataFrame:
    """Parse records matching ``condition`` into a ``fields`` struct. Empty fields become null."""
    fields = when(condition, from_csv("record", to_ddl(schema), _CSV_OPTIONS))
    return with_column_once(records, "fields", fields)


def parse_text_records(lines: DataFrame) -> DataFrame:
    """Parse records with balanced quotes and the expected field count into string columns."""
    records = _with_record(lines.filter(_is_record()))
    parsed_df = _with_fields(
        records, col("record").rlike(_WELL_FORMED_RECORD), _TEXT_SCHEMA
    )
    return parsed_df.filter(isnotnull("fields")).select("fields.*")


def parse_number_sql(column: str, dtype: str) -> str:
    """Return SQL that casts a string ``column`` to the numeric ``dtype``, or null if invalid."""
    return f"try_cast(if({column} RLIKE r'\\A{_NUMBER_PATTERNS[dtype]}\\z', {column}, NULL) AS {dtype})"


def _with_validation_error(records: DataFrame) -> DataFrame:
    """Add ``fault``: null for a valid record, else a ``reason`` and the first ``bad_column``."""

    def when_clause(condition: str, reason: str, column: str | None = None) -> str:
        bad_column = f"'{column}'" if column else "string(NULL)"
        return f"WHEN {condition} THEN struct('{reason}' AS reason, {bad_column} AS bad_column)"

    clauses = [
        when_clause("size(field_order) = 0", "bad_header"),
        when_clause("fields IS NULL", "bad_shape"),
    ]
    clauses += [
        when_clause(f"fields.{key} IS NULL", "missing_key", key) for key in KEY_COLUMNS
    ]
    for column, dtype in _FILE_SCHEMA.items():
        if dtype != "string":
            field = f"fields.{column}"
            is_invalid_number = (
                f"{field} IS NOT NULL AND {parse_number_sql(field, dtype)} IS NULL"
            )
            clauses.append(when_clause(is_invalid_number, "bad_number", column))

    prechecked_df = with_column_once(
        records, "cleared", col("record").rlike(_VALID_RECORD)
    )
    needs_validation = ~col("cleared") & col("record").rlike(_WELL_FORMED_RECORD)
    error = expr(f"CASE WHEN cleared THEN NULL {' '.join(clauses)} END")
    return with_column_once(
        _with_fields(prechecked_df, needs_validation, _TEXT_SCHEMA), "fault", error
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate every line in a single pass, adding its ``outcome`` and ``line_hash``.

    'accepted' lines have the order line columns. 'rejected' lines keep their ``line_text`` and
    have a ``reason``: 'bad_header', 'bad_shape', 'missing_key' or 'bad_number'. The last two also
    set ``bad_column``. Headers and empty lines are 'skipped'.
    """
    is_valid = _is_record() & isnull("fault")
    is_invalid = _is_record() & isnotnull("fault")
    typed_df = _with_fields(
        _with_validation_error(_with_record(lines)), is_valid, _FILE_SCHEMA
    )
    return typed_df.select(
        *(
            column
            for column in lines.columns
            if column not in ("line_text", "field_order")
        ),
        xxhash64("line_text").alias("line_hash"),
        when(is_invalid, col("line_text")).alias("line_text"),
        "fault.*",
        "fields.*",
        when(is_valid, "accepted")
        .when(is_invalid, "rejected")
        .otherwise("skipped")
        .alias("outcome"),
    )


def select_accepted_records(
    validated_lines: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the order lines accepted by ``validate_lines``, with any ``extra_columns``."""
    return validated_lines.filter(col("outcome") == "accepted").selectExpr(
        *ORDER_LINES, *extra_columns
    )


def select_rejected_records(validated_lines: DataFrame) -> DataFrame:
    """Return lines rejected by ``validate_lines`` with their location, raw text and first error."""
    return validated_lines.filter(col("outcome") == "rejected").select(*REJECTS_SCHEMA)


def rejected(lines: DataFrame) -> DataFrame:
    """Return the ``select_rejected_records`` result for raw lines without parsing valid records."""
    invalid_df = _with_validation_error(
        _with_record(lines.filter(_is_record()))
    ).filter(isnotnull("fault"))
    return invalid_df.select("*", "fault.*").select(*REJECTS_SCHEMA)
