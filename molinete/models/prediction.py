"""Daily trip predictions per route and place from calendar, weather and holiday features.

Each series has its own profile. A single regression across all series then learns the
multiplicative effect of weather and holidays on the profile's expected trips.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
    zeroifnull,
)

from molinete.analytics.weather_effects import HEAVY_RAIN_MM, WET_DAY_MM
from molinete.functions.dates import SUNDAY, iso_weekday
from molinete.functions.numbers import clamp, safe_ratio
from molinete.functions.text import as_written
from molinete.models.profiles import expected_trips, fit_profiles
from molinete.operators.enrichment import attach_weather
from molinete.operators.holidays import flag_holidays
from molinete.operators.totals import (
    explode_weeks,
    pack_by_week,
    materialize_daily_trips,
)
from molinete.schemas import PLACE, ROUTE
from molinete.sources.scratch import materialize

SERIES_KEYS = [*ROUTE, *PLACE]
MIN_TRAINING_DAYS = 28

# Clips the actual-to-expected ratio to limit the influence of miscounts (doubled, tenfold or zero).
_MAX_FACTOR = 1.5
_HOT_C = 30
_COLD_C = 5
_WINDY_KMH = 30
_RIDGE_PENALTY = 1e-4


def build_series_days(ridership: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build the input for training or scoring: `trips` and `is_feriado` per series and date."""
    return flag_holidays(materialize_daily_trips(ridership, SERIES_KEYS), holidays)


@dataclass(frozen=True)
class DemandModel:
    """Per-series demand profiles and a regression shared by all series."""

    profiles: DataFrame
    regression: LinearRegressionModel

    @classmethod
    def fit(
        cls,
        daily_df: DataFrame,
        daily_weather: DataFrame,
        min_days: int = MIN_TRAINING_DAYS,
    ) -> Self:
        """Fit on the output of `build_series_days`, excluding series with fewer than `min_days`."""
        profiles = materialize(
            fit_profiles(daily_df, SERIES_KEYS).filter(col("n_days") >= min_days)
        )
        examples = _with_weather(
            _build_training_examples(_with_profiles(daily_df, profiles)),
            daily_weather,
            profiles,
        )
        # One neutral example keeps the fit well defined even if no series qualifies.
        neutral_example = daily_df.sparkSession.sql("SELECT 1L AS weight, 0D AS label")
        training_df = materialize(
            examples.unionByName(neutral_example, allowMissingColumns=True)
        )
        estimator = LinearRegression(
            weightCol="weight", solver="normal", regParam=_RIDGE_PENALTY
        )
        return cls(
            profiles,
            estimator.fit(training_df.withColumn("features", _build_features())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        regression = LinearRegressionModel.load(f"{path}/regression")
        return cls(spark.read.parquet(f"{path}/profiles"), regression)

    def save(self, path: str) -> None:
        """Save the model to `path`, overwriting any existing model."""
        self.profiles.write.mode("overwrite").parquet(f"{path}/profiles")
        self.regression.write().overwrite().save(f"{path}/regression")

    def predict(self, daily_df: DataFrame, daily_weather: DataFrame) -> DataFrame:
        """Return the rows of known series with `predicted` trips and the weekday-mean `baseline`.

        Only each row's series keys, date and holiday flag are used, never its actual trips.
        """
        # A profile is much larger than a daily row, so project only the values needed downstream.
        expected_df = _with_profiles(daily_df, self.profiles).select(
            *daily_df.columns,
            "above_sunday",
            expected_trips().alias("expected"),
            element_at("weekday_means", iso_weekday("fecha")).alias("baseline"),
        )
        enriched = _with_weather(expected_df, daily_weather, self.profiles)
        return self.regression.transform(
            enriched.withColumn("features", _build_features())
        ).select(
            *daily_df.columns,
            (col("expected") * exp("prediction")).alias("predicted"),
            "baseline",
        )


def sum_absolute_errors() -> Column:
    """Return an aggregate expression summing the absolute errors of `predicted` and `baseline`."""
    columns = ["predicted", "baseline"]
    return struct(
        *(F.sum(F.abs(col(name) - col("trips"))).alias(name) for name in columns)
    )


def _with_profiles(daily_df: DataFrame, profiles: DataFrame) -> DataFrame:
    log_weekday, log_sunday = (
        log1p(element_at("usual", day)) for day in (iso_weekday("fecha"), SUNDAY)
    )
    # Each series has one profile and hundreds of daily rows; a hash join avoids sorting those rows.
    return daily_df.join(profiles.hint("shuffle_hash"), SERIES_KEYS).withColumn(
        "above_sunday", log_weekday - log_sunday
    )


def _with_weather(
    daily_df: DataFrame, daily_weather: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join weather measures, finding hot keys from `profiles` to avoid recomputing `daily_df`."""
    place_counts = profiles.select(*PLACE, col("n_days").alias("n_rows"))
    return attach_weather(daily_df, daily_weather, as_written, place_counts).drop(
        "has_weather"
    )


def _build_training_examples(daily_df: DataFrame) -> DataFrame:
    """Build one weighted example per place and day, since a place's series share its weather."""
    ratio = clamp(
        safe_ratio(col("trips"), expected_trips()), 1 / _MAX_FACTOR, _MAX_FACTOR
    )
    counts = {"weight": isnotnull("label").cast("int"), "n_series": lit(1)}
    labelled = daily_df.withColumn("label", log(ratio)).withColumns(counts)
    sum_cols = ["label", "above_sunday", *counts]
    weekly_df = pack_by_week(
        [labelled],
        PLACE,
        sum_cols,
        ["is_feriado"],
        rekey=lambda normalized_df: normalized_df,
    )
    means = {
        "label": col("label") / col("weight"),
        "above_sunday": col("above_sunday") / col("n_series"),
    }
    return (
        explode_weeks(weekly_df)
        .filter(col("weight") > 0)
        .withColumns(means)
        .drop("n_series")
    )


def _build_features() -> Column:
    """Build the feature vector: all zeros on a non-holiday with dry, mild or missing weather."""
    holiday = col("is_feriado")
    precip = col("precip")
    terms = [
        holiday,
        holiday * col("above_sunday"),
        precip >= WET_DAY_MM,
        precip >= HEAVY_RAIN_MM,
        log1p(clamp(precip, 0, 500)),
        clamp(col("tmax") - _HOT_C, 0, 30),
        clamp(_COLD_C - col("tmin"), 0, 30),
        clamp(col("viento") - _WINDY_KMH, 0, 100),
    ]
    return array_to_vector(array(*(zeroifnull(term.cast("double")) for term in terms)))
