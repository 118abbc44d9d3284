"""Main batch jobs that enrich ridership with daily weather by place and a holiday flag."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from molinete.functions.text import register_sql_key, spanish_key
from molinete.operators.places import count_by_place
from molinete.operators.ridership import clean_ridership, empty_to_null
from molinete.plans import stages
from molinete.plans.inputs import NO_LIVE_SOURCES, Inputs, LiveSources
from molinete.plans.run import JobResult, Run, run_concurrently
from molinete.schemas import FALLBACK_NAMES, PUBLISHED_YEAR
from molinete.session import releasing_shuffles
from molinete.sources.weather_service import DEFAULT_TIME_ZONE, Period


def enrich_year(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    year: int,
    live: LiveSources = NO_LIVE_SOURCES,
    period: Period | None = None,
) -> JobResult:
    """Enrich a year of ridership and publish it under the run date.

    Lands and cleans the sources, geocodes the places, then fetches and joins the weather.
    `period` overrides only the date range and time zone of the weather.
    """
    period = period or Period.year(year)
    inputs = Inputs(spark, input_dir, live)
    run = Run(
        inputs, output_dir, "enrich_year", str(run_date), year=year, period=period
    )
    return _enrich(run, year, period, stages.extract_places)


def enrich_year_with_fallback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    year: int,
    names: Sequence[str] | None = None,
    live: LiveSources = NO_LIVE_SOURCES,
    period: Period | None = None,
) -> JobResult:
    """Run the yearly job, using the provincial capital's weather for municipalities in `names`.

    `names` defaults to the `fallback_names` table in the input directory.
    """
    period = period or Period.year(year)
    inputs = Inputs(spark, input_dir, live)
    settings = {"year": year, "period": period, "names": names}
    run = Run(
        inputs, output_dir, "enrich_year_with_fallback", str(run_date), **settings
    )
    if names is None:
        fallback_names = inputs.table("fallback_names")
    else:
        fallback_names = spark.createDataFrame(
            [(name,) for name in names], FALLBACK_NAMES
        )

    def extract_gazetteer_and_capitals(run: Run) -> None:
        stages.extract_gazetteer(run)
        stages.extract_capitals(run)

    extract_places = partial(stages.extract_places_with_fallback, names=fallback_names)
    return _enrich(run, year, period, extract_places, extract_gazetteer_and_capitals)


def enrich_date_range(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tag: str,
    start: date,
    end: date,
    tz: str = DEFAULT_TIME_ZONE,
    live: LiveSources = NO_LIVE_SOURCES,
    year: int = PUBLISHED_YEAR,
) -> JobResult:
    """Publish all ridership under `tag`, joining weather only from `start` to `end`.

    Ridership and holidays cover `year` regardless of the date range. Place names are matched with
    `spanish_key`, and unused source columns may be missing from the input.
    """
    period = Period(start, end, tz)
    inputs = Inputs(spark, input_dir, live)
    run = Run(inputs, output_dir, "enrich_date_range", tag, year=year, period=period)
    extract_places = partial(stages.extract_places, rule=spanish_key)
    return _enrich(run, year, period, extract_places, excuse_unused=True)


def enrich_from_stored_weather(
    spark: SparkSession, input_dir: str, output_dir: str, run_date: date, year: int
) -> JobResult:
    """Run only the final join against stored weather, normalizing place names with `sql_key`.

    The weather is not deduplicated, so duplicate (place, date) keys fan out the ridership rows.
    """
    inputs = Inputs(spark, input_dir)
    run = Run(inputs, output_dir, "enrich_ridership", str(run_date), year=year)

    def load_ridership() -> DataFrame:
        return empty_to_null(clean_ridership(inputs.published_ridership()))

    place_counts, *_ = run_concurrently(
        run,
        partial(
            Run.extract, name="places", build=lambda: count_by_place(load_ridership())
        ),
        partial(Run.extract, name="ridership", build=load_ridership, csv=True),
        partial(Run.extract, name="weather", build=inputs.stored_weather, csv=True),
        partial(
            Run.extract, name="holidays", build=lambda: inputs.holidays(year), csv=True
        ),
    )
    return run.finish(
        stages.publish_enriched(run, "weather", register_sql_key(spark), place_counts)
    )


def _enrich(
    run: Run,
    year: int,
    period: Period,
    extract_places: Callable[[Run], DataFrame],
    extract_gazetteer: Callable[[Run], object] = stages.extract_gazetteer,
    excuse_unused: bool = False,
) -> JobResult:
    weather_extract = stages.weather_extract_name(period)
    with releasing_shuffles(run.spark):
        run_concurrently(
            run,
            partial(stages.extract_ridership, year=year, excuse_unused=excuse_unused),
            partial(stages.extract_holidays, year=year),
            extract_gazetteer,
        )
        place_counts = extract_places(run)
        stages.extract_weather(run, period)
        published, _ = run_concurrently(
            run,
            partial(
                stages.publish_enriched,
                weather_extract=weather_extract,
                place_counts=place_counts,
            ),
            partial(stages.report_join_places, weather_extract=weather_extract),
        )
    return run.finish(published)
