"""Numeric expressions that return null instead of raising when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, when

_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus as a bigint. Return null if invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_decimal(text: Column) -> Column:
    """Check whether text is a number with an optional minus sign, fraction and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark counts NaN and sorts it above every number."""
    return when(~isnan(value), value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
