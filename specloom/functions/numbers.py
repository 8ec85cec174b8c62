"""Numeric parsing, validation and bucketing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    length,
    regexp_extract,
    shiftrightunsigned,
    when,
    xxhash64,
)

from specloom.schema import quote_identifier

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL_PATTERN = r"(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER_PATTERN = rf"\A\s*[+-]?{_DECIMAL_PATTERN}\s*\z"
_NUMBER_OR_INFINITY_PATTERN = (
    rf"\A\s*[+-]?(?:{_DECIMAL_PATTERN}|(?i:inf|infinity))\s*\z"
)
_ZERO_PATTERN = r"\A[^1-9eE]*+(?:[eE]|\z)"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate through aggregates."""
    return expr(
        f"if(abs(double({quote_identifier(name)})) < double('inf'), {quote_identifier(name)}, NULL)"
    )


def nan_to_null(name: str) -> Column:
    """Replace NaN with null."""
    return expr(f"if(isnan({quote_identifier(name)}), NULL, {quote_identifier(name)})")


def is_number(text: Column) -> Column:
    """Check whether the text is a plain decimal number. Spark's cast would also accept ``1d`` and ``0x1p3``."""
    return text.rlike(_NUMBER_PATTERN)


def is_whole_number(text: Column) -> Column:
    """Check whether text that passes ``is_number`` has an integer value, such as ``12.0`` or ``1e3``.

    Inspects the digits directly, since a double cannot distinguish ``1.00000000000000000001`` from 1.
    """
    scale = length(regexp_extract(text, r"\.(\d*[1-9])", 1))
    trailing_zeros = length(regexp_extract(text, r"\A\s*[+-]?\d*[1-9](0*)", 1))
    exponent = regexp_extract(text, r"[eE]([+-]?\d+)", 1).try_cast("double")
    is_integer_after_scaling = exponent >= when(scale > 0, scale).otherwise(
        -trailing_zeros
    )
    has_exponent = text.contains("e") | text.contains("E")
    return when(
        has_exponent, text.rlike(_ZERO_PATTERN) | is_integer_after_scaling
    ).otherwise(scale == 0)


def parse_double(text: Column) -> Column:
    """Parse the text as a double. Returns null unless it is a decimal number or infinity."""
    return when(text.rlike(_NUMBER_OR_INFINITY_PATTERN), text.try_cast("double"))


def parse_long(text: Column) -> Column:
    """Parse the text as a bigint without precision loss. Returns null unless it is an integer that fits in 64 bits."""
    exact_value = when(text.rlike(_ZERO_PATTERN), 0).otherwise(
        text.try_cast("decimal(20)").try_cast("bigint")
    )
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        is_number(text) & is_whole_number(text), exact_value
    )


def power_of_two_floor(name: str) -> Column:
    """Round a positive integer down to a power of two, avoiding the floating-point error of a logarithm."""
    return expr(f"shiftleft(1L, length(bin({quote_identifier(name)})) - 1)")


def floor_to_step(name: str, step: float) -> Column:
    """Round the value down to a multiple of ``step``."""
    value = col(name)
    # Beyond 2**53 steps the quotient has no fractional part, and floor could overflow its bigint result.
    return when(F.abs(value) < step * 2**53, floor(value / step) * step).otherwise(
        value
    )


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in (0, 1] that is stable across row orderings and task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 11) + 1) / float(2**53)
