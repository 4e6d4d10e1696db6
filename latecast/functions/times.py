"""Timestamp parsing, formatting and conversion.

All timestamps are UTC wall-clock values (``timestamp_ntz``). Nothing here depends on the session
time zone, and unparseable input yields null regardless of ANSI mode.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofweek,
    expr,
    hour,
    lit,
    month,
    regexp_replace,
    replace,
    rlike,
    timestamp_seconds,
    unix_micros,
    when,
)

# M/d/yyyy H:mm, as written in order exports, possibly padded with spaces.
ORDER_TIME_PATTERN = r"\A *(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d) *\z"
# yyyy-MM-ddTHH:mm:ss with up to six fractional digits, as sent in events.
ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

EPOCH = datetime(1970, 1, 1)


def parse_order_time(text: str | Column) -> Column:
    """Parse an order or shipping timestamp in the export format; null if it is invalid."""
    year_first = regexp_replace(text, ORDER_TIME_PATTERN, "$3-$1-$2 $4")
    return when(
        rlike(text, lit(ORDER_TIME_PATTERN)), year_first.try_cast("timestamp_ntz")
    )


def parse_iso_time(text: str | Column) -> Column:
    """Parse an event or window timestamp in ISO format; null if it is invalid."""
    column = col(text) if isinstance(text, str) else text
    return when(column.rlike(ISO_TIME_PATTERN), column.try_cast("timestamp_ntz"))


def format_iso_time(timestamp: Column) -> Column:
    """Format a timestamp for ``parse_iso_time``, omitting the fraction for whole seconds."""
    return replace(timestamp.cast("string"), lit(" "), lit("T"))


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive UTC ``datetime``."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def time_features(timestamp: str | Column) -> dict[str, Column]:
    """Extract hour (0-23), day of week (1-7, Sunday = 1) and month from an order timestamp."""
    return {
        "order_hour": hour(timestamp),
        "order_dow": dayofweek(timestamp),
        "order_month": month(timestamp),
    }


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a zoned ``timestamp``, the only type watermarks accept."""
    return timestamp_seconds(seconds_between(time_literal(EPOCH), timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a zoned ``timestamp`` to a UTC ``timestamp_ntz``."""
    return time_literal(EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)
