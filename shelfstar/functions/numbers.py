"""Numeric parsing and integer division helpers.

Spark's casts also accept ``12d``, ``NaN`` and ``Infinity``, so every cast here is guarded by a
regex that matches only plain ASCII notation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign, decimal point and exponent; null if invalid."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def first_integer(text: Column) -> Column:
    """Extract the first digit sequence as an int; null if there is none or it overflows 32 bits."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("int")


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer; null for anything else, including ``3.0``."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def int_or_default(text: Column, default: int = 0) -> Column:
    """Parse an integer with :func:`parse_integer`, falling back to ``default``."""
    return F.coalesce(parse_integer(text), F.lit(default))


def coerce_count(value: Column, default: int = 0) -> Column:
    """Truncate a number or numeric string to a 32-bit integer, falling back to ``default``."""
    number = parse_decimal(F.trim(value.try_cast("string")))
    return F.coalesce(number.try_cast("int"), F.lit(default))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and discard the remainder, without losing precision by casting to double."""
    return F.call_function("div", dividend, divisor)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide exactly by a positive divisor and round to an integer, half away from zero."""
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return integer_divide(dividend * 2 + rounding_offset, divisor * 2)
