"""Parse string request parameters into Python values for a single request, or into columns for a request log."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, least, lit, when

from specloom.functions.text import WHITE_SPACE, strip

DEFAULT_LIMIT = 200
MAX_LIMIT = 2000

_INTEGER_PATTERN = "[+-]?[0-9]+"

# Integer parameters can be arbitrarily large. Clamping to this magnitude preserves comparisons with any bigint.
WIDE_INTEGER_TYPE = "decimal(20)"
BIGINT_OVERFLOW_VALUE = 10**19


def parse_text_parameter(value: str | None) -> str | None:
    """Return the stripped text, or ``None`` if it is blank."""
    return (value or "").strip(WHITE_SPACE) or None


def parse_integer_parameter(value: str | int | None) -> int | None:
    """Parse an integer. Returns ``None`` unless the stripped text is an optional sign followed by ASCII digits."""
    text = str(value).strip(WHITE_SPACE)
    if not re.fullmatch(_INTEGER_PATTERN, text):
        return None
    digits = text.lstrip("+-0") or "0"
    magnitude = (
        int(digits)
        if len(digits) < len(str(BIGINT_OVERFLOW_VALUE))
        else BIGINT_OVERFLOW_VALUE
    )
    return -magnitude if text.startswith("-") else magnitude


def parse_limit_parameter(value: str | int | None) -> int:
    """Parse a row limit, capped at ``MAX_LIMIT``. Returns ``DEFAULT_LIMIT`` unless the value is a positive integer."""
    limit = parse_integer_parameter(value)
    return DEFAULT_LIMIT if limit is None or limit < 1 else min(limit, MAX_LIMIT)


def parse_integer_column(value: Column | str) -> Column:
    """Parse a column using the same rules as ``parse_integer_parameter``."""
    text = strip(value)
    clamped = when(text.startswith("-"), str(-BIGINT_OVERFLOW_VALUE)).otherwise(
        str(BIGINT_OVERFLOW_VALUE)
    )
    return when(
        text.rlike(rf"\A{_INTEGER_PATTERN}\z"),
        coalesce(text.try_cast(WIDE_INTEGER_TYPE), clamped.cast(WIDE_INTEGER_TYPE)),
    )


def parse_limit_column(value: Column | str) -> Column:
    """Parse a column using the same rules as ``parse_limit_parameter``."""
    limit = parse_integer_column(value)
    return (
        when(limit > 0, least(limit, lit(MAX_LIMIT)))
        .otherwise(DEFAULT_LIMIT)
        .cast("int")
    )
