"""Queries that fetch and store weather data for places and lookup requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from molinete.operators import lookups
from molinete.operators.geocoding import geocode, locate, locate_with_fallback
from molinete.operators.places import normalize_places, distinct_raw_places
from molinete.operators.totals import daily_weather
from molinete.operators.weather import interpolate_gaps, weather_at
from molinete.plans import stages
from molinete.plans.inputs import NO_LIVE_SOURCES, Inputs, LiveSources
from molinete.plans.questions import serve_lookups
from molinete.plans.run import Run
from molinete.queries.defaults import DAY, FEBRUARY, WHOLE_YEAR
from molinete.schemas import POINT, TEMPERATURES, WEATHER
from molinete.sources.answers import Service
from molinete.sources.monthly import read_date_range, write_by_month
from molinete.sources.scratch import materialize, create_scratch_folder
from molinete.sources.weather_service import (
    Period,
    RecordedWeatherService,
    CachedWeatherService,
)


def fetch_weather_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = WHOLE_YEAR,
    service: Service | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch and cache weather responses for every geocoded point, keeping failures as rows."""
    inputs = Inputs(spark, data_dir)
    places = geocode(distinct_raw_places(inputs.ridership()), inputs.gazetteer())
    cached_service = CachedWeatherService(
        service or RecordedWeatherService(inputs.table("weather_responses")),
        f"{output_dir or create_scratch_folder(spark)}/landing/weather_answers",
    )
    responses = cached_service.answer(materialize(period.requests(places)))
    return responses.select(*POINT, isnotnull("error").alias("failed"), "body", "error")


def weather_range(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = WHOLE_YEAR,
    live: LiveSources = NO_LIVE_SOURCES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily weather for all geocoded places over a date range."""
    inputs = Inputs(spark, data_dir, live)
    run = Run(
        inputs,
        output_dir or create_scratch_folder(spark),
        "weather_range",
        "latest",
        period=period,
    )
    run.extract(
        "places",
        lambda: geocode(distinct_raw_places(inputs.ridership()), inputs.gazetteer()),
    )
    return run.finish(
        stages.extract_weather(run, period, once_per_date=False, csv=True)
    ).rows


def weather_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one weather row for each place with ridership on the given day."""
    inputs = Inputs(spark, data_dir)
    run = Run(
        inputs,
        output_dir or create_scratch_folder(spark),
        "weather_day",
        "latest",
        day=day,
    )
    places = distinct_raw_places(inputs.ridership(day))
    run.extract("places", lambda: normalize_places(geocode(places, inputs.gazetteer())))
    return run.finish(stages.extract_day_weather(run, Period.day(day), csv=True)).rows


def weather_with_fallback(
    spark: SparkSession, data_dir: str, *, period: Period = WHOLE_YEAR
) -> DataFrame:
    """Return daily weather per normalized place, using its capital if geocoding fails."""
    inputs = Inputs(spark, data_dir)
    gazetteer = inputs.gazetteer()
    capitals = locate(inputs.table("capitals"), gazetteer)
    geocoded = locate_with_fallback(
        distinct_raw_places(inputs.ridership()), gazetteer, capitals
    )
    places = materialize(normalize_places(geocoded).distinct())
    responses = RecordedWeatherService(inputs.table("weather_responses")).answer(
        period.requests(places)
    )
    return weather_at(places, responses).select(*WEATHER.names, "coord_source")


def point_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    service: Service | None = None,
    strict: bool = False,
    live: LiveSources = NO_LIVE_SOURCES,
) -> DataFrame:
    """Return the temperatures or a failure reason for each (place, date) lookup."""
    inputs = Inputs(spark, data_dir, live)
    requests = inputs.table("weather_lookups")
    service = service or inputs.temperature_service()
    return lookups.lookup_point_weather(
        requests, inputs.official_places_for(requests), service, strict
    )


def fetch_lookup_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    live: LiveSources = NO_LIVE_SOURCES,
    output_dir: str | None = None,
) -> DataFrame:
    """Send the deduplicated place and weather requests for the lookups and write the responses."""
    return serve_lookups(
        Inputs(spark, data_dir, live), output_dir or create_scratch_folder(spark)
    )


def store_and_slice_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = FEBRUARY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write typed daily weather partitioned by month, then read back a date range."""
    folder = f"{output_dir or create_scratch_folder(spark)}/weather_by_month"
    write_by_month(Inputs(spark, data_dir).stored_weather(), folder)
    return read_date_range(spark, folder, WEATHER, period.start, period.end)


def interpolate_weather_gaps(
    spark: SparkSession, data_dir: str, *, max_days: int = 3
) -> DataFrame:
    """Interpolate short gaps in stored temperature and wind. Rain is too erratic to interpolate."""
    daily = daily_weather(Inputs(spark, data_dir).stored_weather())
    return interpolate_gaps(daily, [*TEMPERATURES, "viento"], max_days)
