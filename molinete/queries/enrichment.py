"""Ridership enrichment jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from molinete.functions.text import NameRule, sql_key
from molinete.operators.enrichment import attach_weather
from molinete.plans import daily, delivery, yearly
from molinete.plans.inputs import Inputs
from molinete.queries.defaults import DAY, FEBRUARY, YEAR
from molinete.sources.scratch import create_scratch_folder
from molinete.sources.weather_service import Period


def enrich_year(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest a year of ridership and enrich it with daily weather by place and a holiday flag."""
    output_dir = output_dir or create_scratch_folder(spark)
    return yearly.enrich_year(spark, data_dir, output_dir, date.today(), year).rows


def enrich_year_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    names: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the yearly job, using the provincial capital's weather for municipalities in `names`."""
    output_dir = output_dir or create_scratch_folder(spark)
    job = yearly.enrich_year_with_fallback
    return job(spark, data_dir, output_dir, date.today(), year, names).rows


def enrich_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FEBRUARY,
    year: int = YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Return all ridership with weather for `period` only, matching names with `spanish_key`."""
    output_dir = output_dir or create_scratch_folder(spark)
    range_args = f"{period.start}_{period.end}", period.start, period.end, period.tz
    return yearly.enrich_date_range(
        spark, data_dir, output_dir, *range_args, year=year
    ).rows


def enrich_ridership(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Run only the final join against stored weather, using `sql_key` and no deduplication."""
    output_dir = output_dir or create_scratch_folder(spark)
    return yearly.enrich_from_stored_weather(
        spark, data_dir, output_dir, date.today(), year
    ).rows


def enrich_day_by_place(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Join one day's ridership to weather by place and write that day's partition."""
    return daily.enrich_day_by_place(
        spark, data_dir, output_dir or create_scratch_folder(spark), day
    )


def enrich_single_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Join each of one day's ridership rows to every place's weather for that day."""
    output_dir = output_dir or create_scratch_folder(spark)
    return daily.enrich_single_day(spark, data_dir, output_dir, date.today(), day).rows


def enrich_first_day(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Add holiday names to a year of ridership and join its first day to every place's weather."""
    output_dir = output_dir or create_scratch_folder(spark)
    return daily.enrich_first_day(spark, data_dir, output_dir, date.today(), year).rows


def publish_all_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the yearly, fallback and single-day datasets and return their totals."""
    output_dir = output_dir or create_scratch_folder(spark)
    return delivery.publish_all(spark, data_dir, output_dir, date.today(), day).rows


def weather_inner_join(
    spark: SparkSession, data_dir: str, *, rule: NameRule = sql_key
) -> DataFrame:
    """Inner join ridership to stored weather, returning one row per matching pair."""
    inputs = Inputs(spark, data_dir)
    joined = attach_weather(inputs.ridership(), inputs.stored_weather(), rule)
    return joined.filter("has_weather").drop("has_weather")
