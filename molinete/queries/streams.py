"""Streaming jobs that replay a stored table in micro-batches until all input is processed.

Rerunning a query with the same `output_dir` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from molinete.operators.lookups import get_official_places
from molinete.operators.totals import daily_weather
from molinete.plans.inputs import Inputs
from molinete.queries.defaults import YEAR
from molinete.sources.landing import land_deliveries, stream_deliveries
from molinete.sources.scratch import create_scratch_folder
from molinete.sources.tables import read_table
from molinete.streaming import ridership, weather
from molinete.streaming.replay import replay_table


def stream_enrich_ridership(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Enrich each incoming update message with weather and holidays, exactly once."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or create_scratch_folder(spark)
    updates = replay_table(spark, data_dir, "ridership_updates", output_dir)
    stored_weather = daily_weather(inputs.stored_weather())
    holidays = inputs.holidays(year)
    return ridership.enrich_messages(
        updates, stored_weather, holidays, output_dir
    ).catch_up()


def stream_daily_demand(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily totals by province, handling late and out-of-order rows."""
    output_dir = output_dir or create_scratch_folder(spark)
    raw = replay_table(spark, data_dir, "ridership_raw", output_dir)
    return ridership.aggregate_daily_demand(raw, output_dir).catch_up()


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest revision of each count, handling duplicate and out-of-order messages."""
    output_dir = output_dir or create_scratch_folder(spark)
    updates = replay_table(spark, data_dir, "ridership_updates", output_dir)
    return ridership.upsert_latest_revisions(updates, output_dir).catch_up()


def stream_ridership_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly totals by province from CSV files arriving in a landing directory."""
    output_dir = output_dir or create_scratch_folder(spark)
    landing_dir = f"{output_dir}/inbox"
    land_deliveries(read_table(spark, data_dir, "ridership_files"), landing_dir)
    return ridership.aggregate_deliveries(
        stream_deliveries(spark, landing_dir), output_dir
    ).catch_up()


def stream_geocode_new_places(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Geocode each place once, when it first appears in the ridership stream."""
    output_dir = output_dir or create_scratch_folder(spark)
    raw = replay_table(spark, data_dir, "ridership_raw", output_dir)
    gazetteer = Inputs(spark, data_dir).gazetteer()
    return ridership.geocode_new_places(raw, gazetteer, output_dir).catch_up()


def stream_weather_readings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming weather responses and upsert the latest reading per point and day."""
    output_dir = output_dir or create_scratch_folder(spark)
    responses = replay_table(spark, data_dir, "weather_responses", output_dir)
    return weather.upsert_latest_readings(responses, output_dir).catch_up()


def stream_request_failures(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate failed and throttled weather requests over sliding windows."""
    output_dir = output_dir or create_scratch_folder(spark)
    responses = replay_table(spark, data_dir, "weather_responses", output_dir)
    return weather.aggregate_request_failures(responses, output_dir).catch_up()


def stream_point_weather(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join incoming weather lookups to responses that are still fresh or arrive shortly after."""
    output_dir = output_dir or create_scratch_folder(spark)
    lookups = replay_table(spark, data_dir, "weather_lookups", output_dir)
    responses = replay_table(spark, data_dir, "weather_responses", output_dir)
    official_places = get_official_places(Inputs(spark, data_dir).gazetteer())
    return weather.join_lookups_to_responses(
        lookups, responses, official_places, output_dir
    ).catch_up()
