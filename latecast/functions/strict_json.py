"""Strict JSON object parsing that rejects trailing content and preserves JSON value types.

By default, Spark's JSON parser ignores anything after the first object, returns ``"2"`` and ``2``
as the same string, and normalizes ``1.50`` to ``1.5``. Three preprocessing steps prevent this:
every string value is prefixed with a tag, every float is quoted without a tag, and the input is
wrapped in an array with a trailing sentinel object that must parse as the last of two elements.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    substr,
    when,
)

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# No JSON number, literal, array or object starts with this letter.
_STRING_TAG = "s"
# The sentinel has no string tag, so it cannot collide with a tagged input value.
_END_SENTINEL = "end"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_UP_TO_NEXT_VALUE = rf'\G((?:[^"]++|"{_STRING_BODY}"\s*+:)*+")'

_FLOAT = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,}\]])"
_NEXT_FLOAT = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++|(?!{_FLOAT})[\d-]++)*+)({_FLOAT})'
_NEXT_QUOTED_FLOAT = (
    rf'\G((?:[^"]++|"{_STRING_BODY}":|"{_STRING_TAG}{_STRING_BODY}")*+)"([^"]*+)"'
)


def parse_tagged_elements(text: Column, object_type: str, sentinel_key: str) -> Column:
    """Tag and parse ``text`` into the array expected by ``extract_single_object``.

    ``object_type`` is a struct or map of strings, and ``sentinel_key`` is any key valid for it.
    """
    tagged_json = regexp_replace(
        text, f'{_UP_TO_NEXT_VALUE}({_STRING_BODY}")', f"$1{_STRING_TAG}$2"
    )
    quoted_json = regexp_replace(tagged_json, _NEXT_FLOAT, '$1"$2"')
    array_json = concat(
        lit("["), quoted_json, lit(f',{{"{sentinel_key}":"{_END_SENTINEL}"}}]')
    )
    return from_json(array_json, f"array<{object_type}>", STRICT_OPTIONS)


def extract_single_object(elements: Column, sentinel_key: str) -> Column:
    """Return the object with tagged values; null unless the input was exactly one JSON object."""
    is_single_object = (size(elements) == 2) & (
        get(elements, 1)[sentinel_key] == _END_SENTINEL
    )
    return when(is_single_object, elements[0])


def extract_text(tagged_value: Column) -> Column:
    """Return the content of a tagged string, or the JSON text of any other value."""
    unquoted_json = regexp_replace(tagged_value, _NEXT_QUOTED_FLOAT, "$1$2")
    untagged_json = regexp_replace(
        unquoted_json, f'{_UP_TO_NEXT_VALUE}{_STRING_TAG}({_STRING_BODY}")', "$1$2"
    )
    return when(
        tagged_value.startswith(_STRING_TAG), substr(tagged_value, lit(2))
    ).otherwise(untagged_json)


def extract_number(tagged_value: Column, data_type: str) -> Column:
    """Cast a tagged value to ``data_type``; null unless it is a JSON number of that type."""
    return tagged_value.try_cast(data_type)


def get_json_type(tagged_value: Column) -> Column:
    """Return a tagged value's JSON type; a number with a fraction or an exponent is a 'float'."""
    return (
        when(tagged_value.isNull(), "null")
        .when(tagged_value.startswith(_STRING_TAG), "string")
        .when(tagged_value.startswith("{"), "object")
        .when(tagged_value.startswith("["), "array")
        .when(tagged_value.isin("true", "false"), "boolean")
        .when(tagged_value.rlike(r"\A-?\d++\z"), "integer")
        .otherwise("float")
    )
