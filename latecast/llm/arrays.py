"""Array expressions not available as Spark built-in functions."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    highest_bit = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)
