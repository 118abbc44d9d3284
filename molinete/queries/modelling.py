"""Models that explain, predict and classify demand."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from molinete.models import clustering, demand_index, forecast, prediction, regression
from molinete.operators.totals import daily_weather
from molinete.plans.inputs import Inputs
from molinete.queries.defaults import YEAR
from molinete.sources.reports import write_report
from molinete.sources.scratch import (
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)

TRAIN_UNTIL = date(YEAR, 10, 31)
FORECAST_AFTER = date(YEAR, 12, 17)


def like_for_like_demand_index(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compute a daily demand index per province, controlling for route churn and reporting gaps."""
    return demand_index.compute_like_for_like_index(
        Inputs(spark, data_dir).ridership(), year
    )


def weather_demand_regression(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Estimate the effects of weather, weekends and holidays on each place's trips."""
    return regression.weather_demand_regression(
        *Inputs(spark, data_dir).in_context(year)
    )


def attribute_demand_changes(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Decompose each demand anomaly into holiday, seasonal, weather and residual components."""
    return regression.attribute_demand_changes(
        *Inputs(spark, data_dir).in_context(year)
    )


def predict_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: date = TRAIN_UNTIL,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model of daily trips per route, then score the rest of the year."""
    inputs = Inputs(spark, data_dir)
    model_dir = f"{output_dir or create_scratch_folder(spark)}/demand_model"
    weather = materialize(daily_weather(inputs.stored_weather()))

    def build_daily_series(date_filter: Column) -> DataFrame:
        return prediction.build_series_days(
            inputs.ridership().filter(date_filter), inputs.holidays()
        )

    is_training = col("fecha") <= train_until
    in_year = F.year("fecha") == train_until.year
    prediction.DemandModel.fit(build_daily_series(is_training), weather).save(model_dir)
    model = prediction.DemandModel.load(spark, model_dir)
    predictions = model.predict(build_daily_series(~is_training & in_year), weather)
    scored, errors = materialize_with_metric(
        predictions, prediction.sum_absolute_errors()
    )
    write_report(
        spark, f"{model_dir}/evaluation.json", summed_absolute_error=errors.asDict()
    )
    return scored.select(*prediction.SERIES_KEYS, "fecha", "trips", "predicted")


def forecast_route_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: date = FORECAST_AFTER,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily demand for each active route, with an 80% prediction interval."""
    inputs = Inputs(spark, data_dir)
    return forecast.forecast_route_demand(
        inputs.ridership(), inputs.holidays(), last_day, horizon_days
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly errors of two simple weekly forecasts as a baseline for demand models."""
    return forecast.backtest_forecasts(Inputs(spark, data_dir).ridership())


def cluster_route_profiles(
    spark: SparkSession, data_dir: str, *, k: int = 4, output_dir: str | None = None
) -> DataFrame:
    """Cluster routes by weekly demand profile and report each cluster's size and profile."""
    profiles = clustering.compute_weekly_profiles(Inputs(spark, data_dir).ridership())
    clustered = clustering.cluster_profiles(profiles, k)
    clusters = [
        row.asDict()
        for row in sorted(clustering.summarize_clusters(clustered).collect())
    ]
    write_report(
        spark,
        f"{output_dir or create_scratch_folder(spark)}/clusters.json",
        clusters=clusters,
    )
    return clustered.drop("profile")
