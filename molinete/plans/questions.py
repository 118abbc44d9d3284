"""Resolve a table of weather lookups using the place and weather services."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from molinete.operators.lookups import (
    build_lookup_results,
    to_weather_requests,
    resolve_places,
)
from molinete.operators.totals import sum_by_normalized_keys
from molinete.plans.inputs import Inputs
from molinete.schemas import PLACE, PLACE_KEY, POINT, REQUEST
from molinete.sources.place_service import CachedPlaceService, parse_place_responses
from molinete.sources.scratch import materialize
from molinete.sources.weather_service import CachedWeatherService

_REQUEST_KEY = ["service", *PLACE, *POINT, "fecha", "tz"]
_LOG_COLUMNS = [*_REQUEST_KEY, "lookups", "failed", "municipio_id", "body"]


def serve_lookups(inputs: Inputs, output_dir: str) -> DataFrame:
    """Write one result per lookup to `answers` and return a log of the distinct service requests.

    Responses are cached under `landing`, so a restart only sends requests that have not yet
    succeeded. The `lookups` column counts the lookups that depend on each request.
    """
    lookups = inputs.table("weather_lookups")
    place_requests = materialize(
        sum_by_normalized_keys(lookups.dropna(subset=PLACE), PLACE, lookups=count("*"))
    )
    place_service = CachedPlaceService(
        inputs.place_service(), f"{output_dir}/landing/place_answers"
    )
    official_places = parse_place_responses(
        place_service.answer(place_requests.select(*PLACE))
    )

    resolved = materialize(
        to_weather_requests(resolve_places(lookups, official_places))
    )
    weather_requests = (
        resolved.dropna(subset=REQUEST)
        .groupBy(*REQUEST)
        .agg(count("*").alias("lookups"))
    )
    weather_service = CachedWeatherService(
        inputs.temperature_service(),
        f"{output_dir}/landing/temperature_answers",
        inputs.live.weather_instalments,
    )
    responses = weather_service.answer(weather_requests.select(*REQUEST))
    build_lookup_results(resolved, responses).write.mode("overwrite").parquet(
        f"{output_dir}/answers"
    )

    matches = official_places.withColumnsRenamed(
        dict(zip(PLACE_KEY, PLACE))
    ).withColumn("hit", lit(True))
    place_log = place_requests.join(matches, PLACE, "left").withColumns(
        {"service": lit("place"), "failed": isnull("hit")}
    )
    weather_log = weather_requests.join(responses, REQUEST, "left").withColumns(
        {
            "service": lit("weather"),
            "failed": isnull("body"),
            "fecha": col("start_date"),
        }
    )
    return place_log.unionByName(weather_log, allowMissingColumns=True).select(
        *_LOG_COLUMNS
    )
