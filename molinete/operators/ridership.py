"""Cleaning and validating published ridership."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from molinete.functions.dates import parse_date, matches_date
from molinete.schemas import RIDERSHIP, RIDERSHIP_RAW, UNUSED_COLUMNS, require_columns


def clean_ridership(
    raw_df: DataFrame,
    *,
    keep: Sequence[str] = (),
    date_rule: Callable[[Column], Column] = parse_date,
    excuse_unused: bool = False,
) -> DataFrame:
    """Return the seven typed ridership columns, followed by the columns in `keep`.

    No rows are dropped: an invalid date becomes a null `fecha`. A missing source column raises an
    error, unless it is one of the three `UNUSED_COLUMNS` and `excuse_unused` is set.
    """
    optional_columns = UNUSED_COLUMNS if excuse_unused else []
    required_columns = [
        name for name in RIDERSHIP_RAW.names if name not in optional_columns
    ]
    require_columns(raw_df.columns, required_columns, "ridership")
    derived_columns = {
        "fecha": date_rule(col("dia_transporte")),
        "empresa": col("nombre_empresa"),
    }
    return raw_df.withColumns(derived_columns).select(*RIDERSHIP.names, *keep)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace all empty strings with null, matching how the published file is read."""
    return df.replace("", None)


def filter_by_day(raw_df: DataFrame, day: date) -> DataFrame:
    """Return the published rows for one calendar day."""
    return raw_df.filter(matches_date(col("dia_transporte"), day))


def first_validation_error(year: int) -> Column:
    """Return the error code of the first rule a published row fails, or null if it is valid."""
    parsed_date = parse_date(col("dia_transporte"))
    return (
        when(parsed_date.isNull(), "bad_date")
        .when(F.year(parsed_date) != year, "outside_year")
        .when(isnull("provincia") | isnull("municipio"), "no_place")
        .when(isnull("nombre_empresa") | isnull("linea"), "no_route")
        .when(isnull("cantidad") | (col("cantidad") < 0), "bad_count")
    )
