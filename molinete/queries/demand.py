"""Demand reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from molinete.analytics import (
    calendar_effects,
    routes,
    sketches,
    trends,
    weather_effects,
)
from molinete.plans.inputs import Inputs
from molinete.queries.defaults import YEAR
from molinete.sources.scratch import create_scratch_folder


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand by province with its weekly mean, prior-week value and running total."""
    return trends.compute_daily_demand_trend(Inputs(spark, data_dir).ridership())


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and distinct routes by province, mode and month, with all subtotals."""
    return trends.compute_demand_rollup(Inputs(spark, data_dir).ridership())


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's monthly growth in mean daily demand and its rank in the province."""
    return trends.compute_monthly_growth(Inputs(spark, data_dir).ridership())


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each place's daily demand into trend, weekly seasonality and residual."""
    return trends.seasonal_decomposition(Inputs(spark, data_dir).ridership())


def top_routes(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the top `n` routes by ridership for each province and month."""
    return routes.top_routes(Inputs(spark, data_dir).ridership(), n)


def operator_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure operator market concentration for each place."""
    return routes.compute_operator_shares(Inputs(spark, data_dir).ridership())


def service_gaps(spark: SparkSession, data_dir: str, *, min_days: int = 3) -> DataFrame:
    """Find periods in which a route had zero trips or reported no data."""
    return routes.service_gaps(Inputs(spark, data_dir).ridership(), min_days)


def approx_heavy_operators(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find operators that account for at least `min_share` of all trips."""
    return routes.find_major_operators(Inputs(spark, data_dir).ridership(), min_share)


def approx_active_routes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate the active route count per province."""
    sketch_dir = f"{output_dir or create_scratch_folder(spark)}/route_sketches"
    sketch_df = sketches.build_route_sketches(Inputs(spark, data_dir).ridership())
    sketch_df.write.mode("overwrite").parquet(sketch_dir)
    return sketches.estimate_active_routes(
        spark.read.schema(sketch_df.schema).parquet(sketch_dir)
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily trips for each mode and month."""
    return sketches.estimate_trip_quantiles(Inputs(spark, data_dir).ridership())


def weekday_profile(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compute each place's day-of-week demand profile, excluding holidays."""
    inputs = Inputs(spark, data_dir)
    return calendar_effects.weekday_profile(inputs.ridership(), inputs.holidays(year))


def holiday_effect(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compare demand on each holiday with a baseline of similar days, by province."""
    inputs = Inputs(spark, data_dir)
    return calendar_effects.compute_holiday_effect(
        inputs.ridership(), inputs.holidays(year)
    )


def long_weekend_demand(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compare each place's demand on long weekends with regular weekends."""
    inputs = Inputs(spark, data_dir)
    return calendar_effects.long_weekend_demand(
        inputs.ridership(), inputs.holidays(year)
    )


def demand_by_weather_band(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Aggregate demand by province, holiday flag, temperature band and rain band."""
    return weather_effects.aggregate_demand_by_weather_band(
        *Inputs(spark, data_dir).in_context(year)
    )


def rain_effect(spark: SparkSession, data_dir: str, *, year: int = YEAR) -> DataFrame:
    """Measure the effect of rain on each place's working-day demand."""
    return weather_effects.compute_rain_effect(
        *Inputs(spark, data_dir).in_context(year)
    )


def weather_demand_correlation(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Correlate each place's working-day demand with each weather measure."""
    return weather_effects.compute_weather_demand_correlation(
        *Inputs(spark, data_dir).in_context(year)
    )


def peaks_and_drops(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Find each place's daily demand anomalies, with their weather and holiday flag."""
    return weather_effects.find_demand_anomalies(
        *Inputs(spark, data_dir).in_context(year)
    )


def heat_spell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's demand during heat waves with the same days a week earlier."""
    inputs = Inputs(spark, data_dir)
    return weather_effects.heat_spell_demand(
        inputs.ridership(), inputs.stored_weather()
    )
