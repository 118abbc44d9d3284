"""Resolve a table of weather lookups, each with a user-entered place name and a date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from molinete.functions.dates import format_iso_date, parse_date
from molinete.operators.joins import join_summary
from molinete.operators.places import with_place_keys
from molinete.operators.weather import parse_first_readings
from molinete.schemas import PLACE, PLACE_KEY, POINT, REQUEST, TEMPERATURES
from molinete.sources.answers import Service
from molinete.sources.scratch import materialize
from molinete.sources.weather_service import DEFAULT_TIME_ZONE

OFFICIAL_COLUMNS = ["municipio_id", "nombre", *POINT]


class UnresolvedLookupError(LookupError):
    """Raised in strict mode when a lookup cannot be resolved."""


def get_official_places(gazetteer: DataFrame) -> DataFrame:
    """Deduplicate the gazetteer by normalized place key.

    Keeps the first record per key, ordered by (id, name, lat, lon) with nulls last.
    """
    keyed = with_place_keys(gazetteer.dropna(subset=PLACE)).withColumnsRenamed(
        {"municipio": "nombre", "provincia": "provincia_nombre"}
    )
    fields = [*OFFICIAL_COLUMNS, "provincia_nombre"]
    sort_key = struct(*(expr for name in fields for expr in (isnull(name), col(name))))
    deduplicated = keyed.groupBy(*PLACE_KEY).agg(F.min(sort_key).alias("record"))
    return deduplicated.select(*PLACE_KEY, *(f"record.{name}" for name in fields))


def resolve_places(
    lookups: DataFrame,
    official_places: DataFrame,
    strict: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Join lookups to the output of `get_official_places` and add an `error` column.

    The error is 'not_found' for an unmatched place, 'no_centroid' for missing coordinates and
    null otherwise. In `strict` mode, any error raises `UnresolvedLookupError`. Set `stored` if
    `official_places` is already materialized.
    """
    error = when(isnull("nombre"), "not_found").when(
        isnull("lat") | isnull("lon"), "no_centroid"
    )
    joined = join_summary(with_place_keys(lookups), official_places, PLACE_KEY, stored)
    resolved = joined.select(*lookups.columns, *OFFICIAL_COLUMNS, error.alias("error"))
    return _raise_on_lookup_errors(resolved) if strict else resolved


def to_weather_requests(resolved: DataFrame) -> DataFrame:
    """Convert resolved lookups to single-day weather requests, defaulting missing time zones."""
    request_date = parse_date(col("fecha"))
    time_zone = coalesce("tz", lit(DEFAULT_TIME_ZONE))
    return resolved.withColumns(
        {"start_date": request_date, "end_date": request_date, "tz": time_zone}
    )


def lookup_point_weather(
    lookups: DataFrame,
    official_places: DataFrame,
    service: Service,
    strict: bool = False,
) -> DataFrame:
    """Return each lookup with its official place and daily temperatures, or an error code.

    Error codes are those of `resolve_places`, plus 'bad_date', 'request_failed' and 'no_data'.
    Requests are deduplicated, so the service is called once per distinct request.
    """
    requests = materialize(
        to_weather_requests(resolve_places(lookups, official_places))
    )
    responses = materialize(
        service.answer(requests.select(*REQUEST).dropna().distinct())
    )
    return build_lookup_results(requests, responses, strict)


def build_lookup_results(
    requests: DataFrame, responses: DataFrame, strict: bool = False
) -> DataFrame:
    """Join `to_weather_requests` rows to responses to build the `lookup_point_weather` output."""
    temperatures = parse_first_readings(responses, REQUEST, TEMPERATURES).drop("fecha")
    parsed_responses = responses.select(*REQUEST, col("error").alias("failure")).join(
        temperatures, REQUEST, "left"
    )
    error = (
        when(isnotnull("error"), col("error"))
        .when(isnull("start_date"), "bad_date")
        .when(isnotnull("failure"), "request_failed")
        .when(isnull("position"), "no_data")
    )
    results = join_summary(requests, parsed_responses, REQUEST).withColumn(
        "error", error
    )
    return (_raise_on_lookup_errors(results) if strict else results).select(
        "lookup_id",
        "provincia",
        col("nombre").alias("municipio"),
        "municipio_id",
        format_iso_date(col("start_date")).alias("fecha"),
        *TEMPERATURES,
        *POINT,
        col("tz").alias("timezone"),
        "error",
    )


def _raise_on_lookup_errors(lookups: DataFrame) -> DataFrame:
    failed = lookups.filter(isnotnull("error")).orderBy("lookup_id").first()
    if failed is not None:
        raise UnresolvedLookupError(
            f"lookup {failed.lookup_id} for {failed.municipio!r} in {failed.provincia!r}: {failed.error}"
        )
    return lookups
