"""Strict JSON parsing built on ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value, coerces numbers and objects into string
fields, and drops an entire array if one element has the wrong type. All three cases occur in ingested HTTP bodies.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

# Prepended to every JSON string before parsing, so that "12" and 12 remain distinguishable when read as strings.
_STRING_MARKER = "~"


def parse_strict(text: Column, schema: str) -> Column:
    """Parse a single JSON value using a schema of strings, bigints, structs, arrays and maps.

    Returns null unless the entire text is valid JSON of the declared type. A field or element with a
    mismatched type becomes null without affecting its siblings. A map is returned as an array of
    ``(key, value)`` entries in source order, because JSON allows duplicate keys.
    """
    marked_json = regexp_replace(text, _STRING_TOKEN_PATTERN, f'"{_STRING_MARKER}$1')
    return _evaluate_once(
        _parse_single_value(marked_json, xxhash64(text)),
        lambda value: _decode(value, DataType.fromDDL(schema)),
    )


def is_json_array(text: Column) -> Column:
    """Check whether ``parse_strict`` would parse the text as an array, in one pass and without decoding elements."""
    return _parse_single_value(text, xxhash64(text)).startswith("[")


def _parse_single_value(text: Column, sentinel: Column) -> Column:
    """Return the JSON value as a string, or null unless the text contains exactly one value.

    Validates this by checking that ``[text, sentinel]`` parses to two elements and ends with the sentinel.
    """
    sentinel = sentinel.cast("string")
    pair = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")), "array<string>", _OPTIONS
    )
    return _evaluate_once(
        pair,
        lambda parsed: when(
            (size(parsed) == 2) & (get(parsed, 1) == sentinel), get(parsed, 0)
        ),
    )


def _decode(value: Column, data_type: DataType) -> Column:
    match data_type:
        case LongType():
            return value.try_cast("bigint")
        case StringType():
            return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))
        case ArrayType():
            elements = from_json(value, "array<string>", _OPTIONS)
            return when(
                value.startswith("["),
                transform(elements, lambda item: _decode(item, data_type.elementType)),
            )
        case MapType():
            entries = map_entries(from_json(value, "map<string,string>", _OPTIONS))
            fields = [
                StructField("key", data_type.keyType),
                StructField("value", data_type.valueType),
            ]
            return when(
                value.startswith("{"),
                transform(entries, lambda entry: _decode_fields(entry, fields, "")),
            )
        case StructType():
            string_schema = StructType(
                [
                    StructField(_STRING_MARKER + field.name, StringType())
                    for field in data_type
                ]
            )
            raw_struct = from_json(value, string_schema, _OPTIONS)
            decoded = _evaluate_once(
                raw_struct,
                lambda parsed: _decode_fields(parsed, data_type.fields, _STRING_MARKER),
            )
            return when(value.startswith("{"), decoded)
    raise TypeError(f"Cannot read JSON as {data_type.simpleString()}")


def _decode_fields(
    raw_struct: Column, fields: list[StructField], prefix: str
) -> Column:
    return struct(
        *[
            _decode(raw_struct[prefix + field.name], field.dataType).alias(field.name)
            for field in fields
        ]
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return get(transform(array(value), func), 0)
