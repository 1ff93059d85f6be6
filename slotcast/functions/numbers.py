"""Numeric parsing, cleaning and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    repeat,
    rint,
    rpad,
    substr,
    substring_index,
    when,
)

# A cast alone would also accept "5d", "NaN" and surrounding whitespace.
_DECIMAL = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(value: Column) -> Column:
    """Check that a value is finite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal number as a double, returning null for invalid input."""
    return when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even in floating point, normalizing negative zero to zero."""
    scale = 10.0**digits
    return rint(value * scale) / scale + 0.0


def plain_decimal(value: Column) -> Column:
    """Format a positive number with a decimal point and no exponent, e.g. 15.0, 29.9, 0.0005."""
    text = value.cast("string")
    digits = regexp_replace(text, r"\.0E.*|\.|E.*", "")
    exponent = substring_index(text, "E", -1).try_cast("int")
    padded = rpad(digits, greatest(length(digits), exponent + 2), "0")
    small_decimal = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    large_decimal = concat(
        left(padded, exponent + 1), lit("."), substr(padded, exponent + 2)
    )
    return (
        when(~text.contains("E"), text)
        .when(exponent < 0, small_decimal)
        .otherwise(large_decimal)
    )
