"""Upserts of ridership corrections and newly fetched weather into stored tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from molinete.operators import revisions
from molinete.operators.geocoding import get_normalized_centroids
from molinete.operators.totals import daily_weather
from molinete.operators.weather import weather_at, compute_weather_error_metrics
from molinete.plans.inputs import Inputs
from molinete.plans.maintenance import EnrichedTable, RidershipTable, WeatherTable
from molinete.queries.defaults import WHOLE_YEAR, YEAR
from molinete.sources.scratch import materialize, create_scratch_folder
from molinete.sources.weather_service import Period, RecordedWeatherService

MID_YEAR = datetime(YEAR, 7, 1, tzinfo=UTC)


def upsert_ridership(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and late-arriving counts into the ridership table and return it."""
    inputs = Inputs(spark, data_dir)
    table = RidershipTable(
        spark, f"{output_dir or create_scratch_folder(spark)}/revised_ridership"
    )
    table.create(inputs.table("ridership_raw"))
    table.merge(inputs.table("ridership_updates"))
    return table.read()


def refresh_enriched_days(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    cut: datetime = MID_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the enriched table in two batches: updates received before `cut`, then the rest."""
    inputs = Inputs(spark, data_dir)
    table = EnrichedTable(
        f"{output_dir or create_scratch_folder(spark)}/enriched",
        materialize(daily_weather(inputs.stored_weather())),
        inputs.holidays(year),
    )
    table.create(inputs.table("ridership_raw"))
    updates = inputs.table("ridership_updates")
    is_before_cutoff = col("received_at") < cut
    table.merge(updates.filter(is_before_cutoff))
    table.merge(updates.filter(~is_before_cutoff))
    return table.read()


def upsert_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = WHOLE_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert newly fetched readings into the provisional weather table and return it."""
    inputs = Inputs(spark, data_dir)
    table = WeatherTable(
        spark, f"{output_dir or create_scratch_folder(spark)}/daily_weather"
    )
    table.create(daily_weather(inputs.stored_weather()))
    table.merge(_load_fetched_weather(inputs, period))
    return table.read()


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how corrections and late counts change published totals, by province and month."""
    inputs = Inputs(spark, data_dir)
    updates = revisions.clean_updates(inputs.table("ridership_updates"))
    return revisions.revision_impact(inputs.ridership(), updates)


def settled_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ridership to one count per day, route and place.

    This avoids double-counting duplicate and provisional rows.
    """
    return revisions.deduplicate_counts(Inputs(spark, data_dir).table("ridership_raw"))


def provisional_weather_error(
    spark: SparkSession, data_dir: str, *, period: Period = WHOLE_YEAR
) -> DataFrame:
    """Compute error metrics for provisional versus fetched weather, by province and measure."""
    inputs = Inputs(spark, data_dir)
    return compute_weather_error_metrics(
        daily_weather(inputs.stored_weather()), _load_fetched_weather(inputs, period)
    )


def _load_fetched_weather(inputs: Inputs, period: Period) -> DataFrame:
    places = materialize(get_normalized_centroids(inputs.gazetteer()))
    responses = RecordedWeatherService(inputs.table("weather_responses")).answer(
        period.requests(places)
    )
    return weather_at(places, responses, once_per_date=True)
