"""Date parsing, formatting and arithmetic, independent of the session time zone."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    trunc,
    weekday,
    when,
)

# Spark's cast alone would also accept a bare year, a sign or surrounding spaces.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?"
_DATE_ONLY_PATTERN = _DATE_PATTERN + r"\z"
_TIME_PATTERN = (
    r"(?:[01]?\d|2[0-4]):[0-5]\d(?::(?:[0-5]\d|60)(?:[.,]\d+)?)?(?: ?[AaPp][Mm])?"
)
_TIMEZONE_PATTERN = r" ?(?:Z|UTC|[+-]\d\d(?::?\d\d)?)"
_DATE_OPTIONAL_TIME_PATTERN = (
    rf"{_DATE_PATTERN}(?:\z|[ T]{_TIME_PATTERN}(?:{_TIMEZONE_PATTERN})?\z)"
)

WEEKDAYS = range(1, 8)
SATURDAY = 6
SUNDAY = 7


def parse_date(text: Column) -> Column:
    """Parse a yyyy-M-d date, ignoring a trailing time. Return null for any other input."""
    return when(text.rlike(_DATE_OPTIONAL_TIME_PATTERN), text.try_cast("date"))


def parse_exact_date(text: Column) -> Column:
    """Parse a date that is exactly yyyy-M-d. Return null for any other input."""
    return when(text.rlike(_DATE_ONLY_PATTERN), text.try_cast("date"))


def parse_date_or_fail(text: Column) -> Column:
    """Parse like `parse_date`, but fail the query on invalid non-null input."""
    parse_error = raise_error(concat(lit("not a date: "), text))
    return coalesce(parse_date(text), when(text.isNotNull(), parse_error))


def matches_date(text: Column, day: date) -> Column:
    """Check whether `text` parses to `day`, in a form that allows predicate pushdown."""
    month_variants, day_variants = (
        {f"{number}", f"{number:02}"} for number in (day.month, day.day)
    )
    prefixes = sorted(
        f"{day.year:04}-{m}-{d}" for m in month_variants for d in day_variants
    )
    return reduce(or_, map(text.startswith, prefixes)) & parse_date(text).eqNullSafe(
        day
    )


def format_iso_date(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("string")


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return iso_weekday(day) >= SATURDAY
