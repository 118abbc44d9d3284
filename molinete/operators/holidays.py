"""Parse national holidays from one stored JSON response per year."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    format_string,
    from_json,
    inline,
    lit,
    posexplode,
    replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from molinete.functions.dates import parse_date
from molinete.functions.responses import failure_reason, is_valid_array_response
from molinete.schemas import HOLIDAY_RECORD

# Fallback holidays for the notices of a year whose response failed. `{anio}` is the year placeholder.
DEFAULT_HOLIDAYS = ({"fecha": "{anio}-01-01", "nombre": "Inicio de año"},)
DEFAULT_GREETING = "Hello! :)"


def _parse_records(body: Column) -> Column:
    return from_json(body, ArrayType(HOLIDAY_RECORD))


def clean_holidays(records: DataFrame, date_column: str = "fecha") -> DataFrame:
    """Parse holiday dates, keeping duplicates and records with shared or invalid dates."""
    return records.select(parse_date(col("fecha")).alias(date_column), "tipo", "nombre")


def parse_holidays(responses: DataFrame) -> DataFrame:
    """Return cleaned holidays from valid responses. Invalid responses are skipped entirely."""
    valid_responses = responses.filter(is_valid_array_response())
    return clean_holidays(valid_responses.select(inline(_parse_records(col("body")))))


def get_failed_years(responses: DataFrame) -> DataFrame:
    """Return the `anio` and `error` of every response without a valid holiday array."""
    error = coalesce(failure_reason(), lit("not a JSON array"))
    return responses.filter(~is_valid_array_response()).select(
        "anio", error.alias("error")
    )


def build_holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Return one row per holiday date, with its distinct types sorted and comma-joined as `tipos`."""
    holiday_types = array_join(array_sort(collect_set("tipo")), ",")
    return (
        holidays.dropna(subset="fecha")
        .groupBy("fecha")
        .agg(holiday_types.alias("tipos"))
    )


def flag_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a 0/1 `is_feriado` flag, without multiplying rows where holidays share a date."""
    flags = holidays.select("fecha").distinct().withColumn("is_feriado", lit(1))
    return df.join(flags, "fecha", "left").fillna({"is_feriado": 0})


def build_holiday_notices(
    responses: DataFrame,
    default_holidays: Sequence[Mapping[str, str]] = DEFAULT_HOLIDAYS,
    greeting: str = DEFAULT_GREETING,
) -> DataFrame:
    """Format one notice per holiday, using `default_holidays` for years whose response failed."""
    fallback_body = replace(
        lit(json.dumps([dict(record) for record in default_holidays])),
        lit("{anio}"),
        col("anio").cast("string"),
    )
    body = when(col("used_default"), fallback_body).otherwise(col("body"))
    parsed = responses.withColumn(
        "used_default", ~is_valid_array_response()
    ).withColumn("records", _parse_records(body))
    notice = format_string(
        "%s falls on %s! %s", "record.nombre", "record.fecha", lit(greeting)
    )
    return parsed.select("*", posexplode("records").alias("index", "record")).select(
        "anio",
        (col("index") + 1).alias("record_no"),
        size("records").alias("n_records"),
        "used_default",
        notice.alias("notice"),
    )
