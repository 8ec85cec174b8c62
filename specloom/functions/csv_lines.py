"""Strict RFC 4180 parsing of individual CSV records.

Spark's CSV reader silently repairs malformed quoting and applies one header to all files. Uploaded
sheets need strict quote validation and per-file headers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from specloom.schema import quote_identifier

# Field values that are treated as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "#N/A",
    "<NA>",
)

# Possessive quantifiers keep matching linear-time and avoid JVM stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'


def null_if_missing(name: str) -> Column:
    """Replace ``NULL_MARKERS`` values in the named string column with null."""
    return expr(
        f"if({quote_identifier(name)} IN {NULL_MARKERS}, NULL, {quote_identifier(name)})"
    )


def is_complete_record(line: Column) -> Column:
    """Check whether the line is a complete record with valid quoting."""
    return line.rlike(_LINE_PATTERN)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether an otherwise valid line ends inside a quoted field."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_fields(line: Column) -> Column:
    """Split the line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    unquoted = transform(raw_fields, _unquote)
    return when(~line.contains('"'), split(line, ",")).when(
        is_complete_record(line), unquoted
    )


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
