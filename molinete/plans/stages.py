"""Pipeline stages shared by the enrichment jobs.

Each stage reads the sources or earlier extracts from its run and writes one extract, so it can
also run on its own once its upstream stages have completed.
"""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, isnotnull, isnull

from molinete.functions.text import NameRule, as_written, fold
from molinete.operators.enrichment import attach_holidays, attach_weather
from molinete.operators.geocoding import (
    geocode,
    locate,
    locate_with_fallback,
    find_unmatched_places,
)
from molinete.operators.holidays import clean_holidays, get_failed_years
from molinete.operators.joins import broadcast_if_small
from molinete.operators.places import (
    count_by_place,
    normalize_places,
    distinct_raw_places,
)
from molinete.operators.profile import get_first_places
from molinete.operators.ridership import clean_ridership, filter_by_day
from molinete.operators.weather import get_failed_requests, weather_at
from molinete.plans.inputs import SourceError
from molinete.plans.run import Run
from molinete.schemas import PLACE, UNUSED_COLUMNS
from molinete.sources import landing
from molinete.sources.scratch import materialize
from molinete.sources.weather_service import Period


def land_ridership(run: Run, year: int) -> str:
    """Land the published ridership, or reuse a completed landing, and return its directory."""
    landing_dir = run.landing(f"ridership_{year}")
    reused = landing.land_ridership(
        run.spark, run.inputs.published_ridership, landing_dir
    )
    run.note("ridership_landing_reused", reused)
    return landing_dir


def land_holidays(run: Run, year: int, strict: bool = False) -> str:
    """Land a year's holidays, or reuse a completed landing, and return its directory.

    A failed response is reported and leaves the year without holidays, or raises if `strict`.
    """

    def fetch_and_validate() -> DataFrame:
        response = run.inputs.holiday_response(year)
        error = _get_holiday_error(response)
        if error and strict:
            raise SourceError(f"the holidays of {year} failed: {error}")
        if error:
            run.warn("holiday_error", error)
        return response

    landing_dir = run.landing(f"holidays_{year}")
    reused = landing.land_holidays(run.spark, fetch_and_validate, landing_dir, year)
    run.note("holiday_landing_reused", reused)
    return landing_dir


def _get_holiday_error(response: DataFrame) -> str | None:
    if failure := get_failed_years(response).first():
        return failure.error
    return "no response" if response.isEmpty() else None


def extract_ridership(
    run: Run, year: int, day: date | None = None, excuse_unused: bool = False
) -> DataFrame:
    """Land and clean the year's ridership, optionally filtering the extract to `day`."""

    def build() -> DataFrame:
        optional_cols = UNUSED_COLUMNS if excuse_unused else []
        landed = landing.read_landed_ridership(
            run.spark, land_ridership(run, year), optional_cols
        )
        return clean_ridership(filter_by_day(landed, day) if day else landed)

    return run.extract("ridership", build)


def extract_holidays(run: Run, year: int, date_column: str = "fecha") -> DataFrame:
    """Land and clean the year's holidays."""

    def build() -> DataFrame:
        landed = landing.read_landed_holidays(run.spark, land_holidays(run, year))
        return clean_holidays(landed, date_column)

    return run.extract("holidays", build)


def extract_gazetteer(run: Run) -> DataFrame:
    """Extract the distinct municipalities with their official names."""
    return run.extract("gazetteer", lambda: run.inputs.gazetteer().distinct())


def extract_capitals(run: Run) -> DataFrame:
    """Geocode the provincial capitals, logging and dropping those without coordinates."""

    def build() -> DataFrame:
        capitals = locate(run.inputs.table("capitals"), run.read("gazetteer"))
        run.incidents(
            "capitals_without_coordinates", capitals.filter(isnull("lat")).select(PLACE)
        )
        return capitals.filter(isnotnull("lat"))

    return run.extract("capitals", build)


def extract_places(run: Run, rule: NameRule = fold) -> DataFrame:
    """Extract each raw place with its row count and at most one point, to avoid join fan-out."""

    def build() -> DataFrame:
        return locate(
            count_by_place(run.read("ridership")), run.read("gazetteer"), rule
        )

    return run.extract("places", build)


def extract_places_with_fallback(run: Run, names: DataFrame | None) -> DataFrame:
    """Like `extract_places`, but use the capital's coordinates for the listed municipalities."""

    def build() -> DataFrame:
        places = count_by_place(run.read("ridership"))
        return locate_with_fallback(
            places, run.read("gazetteer"), run.read("capitals"), names
        )

    return run.extract("places", build)


def extract_all_centroids(run: Run, ridership: DataFrame) -> DataFrame:
    """Join raw places to all matching centroids, normalize their names and log unmatched places."""

    def build() -> DataFrame:
        places = materialize(distinct_raw_places(ridership))
        gazetteer = run.read("gazetteer")
        unmatched = find_unmatched_places(places, gazetteer.dropna(subset=PLACE))
        run.incidents("places_without_coordinates", unmatched)
        return normalize_places(geocode(places, gazetteer))

    return run.extract("places", build)


def fetch_weather(run: Run, places: DataFrame, period: Period) -> DataFrame:
    """Fetch and cache weather responses for `places`, logging each place whose request failed."""
    service = run.inputs.weather_service(run.landing("weather_answers"))
    responses = service.answer(period.requests(places))
    run.incidents("failed_weather_requests", get_failed_requests(places, responses))
    return responses


def weather_extract_name(period: Period) -> str:
    """Return the name of a period's weather extract, based on its end year."""
    return f"weather_{period.end.year}"


def extract_weather(
    run: Run, period: Period, once_per_date: bool = True, csv: bool = False
) -> DataFrame:
    """Extract daily weather for all geocoded places over `period`."""

    def build() -> DataFrame:
        places = run.read("places")
        return weather_at(places, fetch_weather(run, places, period), once_per_date)

    return run.extract(weather_extract_name(period), build, csv)


def extract_day_weather(run: Run, period: Period, csv: bool = False) -> DataFrame:
    """Extract weather for the first day of `period`, with one row per geocoded place."""

    def build() -> DataFrame:
        places = run.read("places")
        return weather_at(places, fetch_weather(run, places, period), first_only=True)

    return run.extract(f"weather_{period.start}", build, csv)


def publish_enriched(
    run: Run,
    weather_extract: str,
    rule: NameRule = as_written,
    place_counts: DataFrame | None = None,
) -> DataFrame:
    """Join the ridership, weather and holiday extracts and publish the result.

    Weather from `extract_weather` uses the ridership's place names, so it needs no normalization
    `rule`. Weather matches are counted during the write and added to the report.
    """
    metrics = Observation()
    weather = run.read(weather_extract)
    n_bytes = run.size(weather_extract)
    joined = attach_weather(
        run.read("ridership"), weather, rule, place_counts, n_bytes, coded=True
    )
    observed = joined.observe(metrics, count_if("has_weather").alias("matches")).drop(
        "has_weather"
    )
    holidays = broadcast_if_small(run.read("holidays"), run.size("holidays"))
    published = run.publish(attach_holidays(observed, holidays))
    run.note("weather_matches", metrics.get["matches"])
    return published


def report_join_places(run: Run, weather_extract: str) -> None:
    """Report ten places from each side of the weather join for a manual check of the join keys."""
    for side, extract in {
        "ridership_places": "places",
        "weather_places": weather_extract,
    }.items():
        run.note(
            side,
            [tuple(place) for place in get_first_places(run.read(extract)).collect()],
        )
