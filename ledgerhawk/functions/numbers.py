"""Numeric expressions that return null or zero for invalid input instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from ledgerhawk.functions.shaping import let

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite; null for null input.

    Spark sorts NaN above infinity, so two comparisons suffice, and both can be pushed down to
    Parquet.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, or 0 if ``whole`` is zero or null."""
    return safe_divide(as_column(part) * 100.0, whole)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with an optional sign and exponent; null for any other input."""
    return _parse_double(text, _DECIMAL_PATTERN)


def parse_plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part; null for any other input."""
    return _parse_double(text, _PLAIN_DECIMAL_PATTERN)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign; null for any other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def _parse_double(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), let(text.try_cast("double"), finite))
