"""Jobs that enrich ridership with a single day's weather."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from molinete.operators.enrichment import (
    attach_holidays_keeping_key,
    attach_weather_by_date,
    enrich_from_daily,
)
from molinete.operators.profile import summarize
from molinete.operators.ridership import clean_ridership
from molinete.operators.totals import daily_weather
from molinete.plans import stages
from molinete.plans.inputs import NO_LIVE_SOURCES, Inputs, LiveSources
from molinete.plans.run import JobResult, Run, run_concurrently
from molinete.schemas import MEASURES
from molinete.sources.weather_service import Period


def enrich_day_by_place(
    spark: SparkSession, input_dir: str, output_dir: str, day: date
) -> DataFrame:
    """Run the daily job: enrich one day's ridership with holidays and stored weather by place.

    Overwrites only the `day=<day>` partition of the Parquet output.
    """
    inputs = Inputs(spark, input_dir)
    enriched = enrich_from_daily(
        inputs.ridership(day),
        daily_weather(inputs.stored_weather(day)),
        inputs.holidays(day.year),
    )
    partition_dir = f"{output_dir}/day={day}"
    enriched.write.mode("overwrite").parquet(partition_dir)
    return spark.read.schema(enriched.schema).parquet(partition_dir)


def enrich_single_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    day: date,
    live: LiveSources = NO_LIVE_SOURCES,
) -> JobResult:
    """Join each of one day's ridership rows to every place's weather and report a summary."""
    inputs = Inputs(spark, input_dir, live)
    run = Run(inputs, output_dir, "enrich_single_day", str(run_date), day=day)
    run_concurrently(
        run,
        partial(stages.extract_ridership, year=day.year, day=day),
        partial(stages.extract_holidays, year=day.year, date_column="fecha_feriado"),
        stages.extract_gazetteer,
    )
    ridership = run.read("ridership")
    stages.extract_all_centroids(run, ridership)
    joined = attach_weather_by_date(
        ridership, stages.extract_day_weather(run, Period.day(day))
    )
    published = run.publish(attach_holidays_keeping_key(joined, run.read("holidays")))
    for name, value in summarize(published, MEASURES).items():
        run.note(name, value)
    return run.finish(published)


def enrich_first_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    year: int,
    live: LiveSources = NO_LIVE_SOURCES,
) -> JobResult:
    """Add holiday names to a year's ridership and join January 1 rows to every place's weather."""
    inputs = Inputs(spark, input_dir, live)
    run = Run(inputs, output_dir, "enrich_first_day", str(run_date), year=year)
    run_concurrently(
        run, partial(stages.extract_holidays, year=year), stages.extract_gazetteer
    )
    ridership = clean_ridership(inputs.published_ridership())
    stages.extract_all_centroids(run, ridership)
    weather = stages.extract_day_weather(run, Period.day(date(year, 1, 1)))
    holiday_names = run.read("holidays").select("fecha", "nombre")
    enriched = attach_weather_by_date(ridership, weather).join(
        holiday_names, "fecha", "left"
    )
    return run.finish(run.publish(enriched))
