"""Estimated effects of weather, weekends, holidays and seasonality on each place's demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, zeroifnull

from molinete.analytics.weather_effects import WET_DAY_MM, flag_anomalous_days
from molinete.functions.dates import is_weekend
from molinete.functions.numbers import clamp
from molinete.models.least_squares import fit_least_squares
from molinete.models.profiles import season_terms
from molinete.operators.holidays import flag_holidays
from molinete.operators.totals import daily_trips_with_weather
from molinete.schemas import PLACE, PLACE_DAY
from molinete.sources.scratch import materialize

TERMS = ["tmax", "precip", "viento", "weekend", "feriado"]

# Maps each cause of a demand change to its regression terms. Season is listed before weather so
# that the weather terms are the ones dropped if the two are collinear.
CAUSES = {
    "holiday": ["weekday_holiday", "weekend_holiday"],
    "season": ["sine", "cosine"],
    "weather": ["tmax", "wet", "precip"],
}


def weather_demand_regression(
    ridership: DataFrame, weather: DataFrame, holidays: DataFrame, min_days: int = 60
) -> DataFrame:
    """Regress daily trips on `TERMS` for each place with enough days and no collinear terms."""
    daily_df = daily_trips_with_weather(
        ridership, weather, ["tmax", "precip", "viento"]
    )
    daily_df = flag_holidays(daily_df, holidays).withColumns(
        {"weekend": is_weekend("fecha").cast("int"), "feriado": col("is_feriado")}
    )
    fits = fit_least_squares(daily_df.dropna(subset=TERMS), PLACE, "trips", TERMS)
    return fits.filter((col("n") >= min_days) & col("independent")).select(
        *PLACE,
        col("n").cast("int").alias("n_days"),
        "intercept",
        *(f"b_{term}" for term in TERMS),
    )


def attribute_demand_changes(
    ridership: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Decompose each peak or drop's `change` from usual trips into shares that sum to one.

    Each place's relative deviations from its usual trips are regressed on the terms of `CAUSES`.
    A cause's share is its terms' contribution that day, and `unknown_share` is the residual. A
    share is negative if the cause's effect opposed the change. Missing weather contributes 0.
    """
    features_df = materialize(_build_attribution_features(ridership, weather, holidays))
    terms = [term for cause_terms in CAUSES.values() for term in cause_terms]
    fits = fit_least_squares(features_df, PLACE, "departure", terms)

    change = col("trips") - col("usual")
    shares = {
        f"{cause}_share": sum(col(f"b_{term}") * col(term) for term in cause_terms)
        * col("usual")
        / change
        for cause, cause_terms in CAUSES.items()
    }
    attributed = features_df.dropna(subset="kind").join(fits, PLACE).withColumns(shares)
    return attributed.select(
        *PLACE_DAY,
        "kind",
        "trips",
        "usual",
        change.alias("change"),
        *shares,
        (1 - sum(map(col, shares))).alias("unknown_share"),
    )


def _build_attribution_features(
    ridership: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Build `departure` and the `CAUSES` terms per place and day, centering season and weather."""
    daily_df = daily_trips_with_weather(ridership, weather, ["tmax", "precip"])
    daily_df = flag_anomalous_days(daily_df).filter(col("usual") > 0)
    holiday = col("is_feriado")
    weekend = is_weekend("fecha").cast("int")
    features_df = flag_holidays(daily_df, holidays).withColumns(
        {
            # Clip outliers: a miscount may be ten times the usual and must not dominate the fit.
            "departure": clamp(col("trips") / col("usual") - 1, -1.0, 1.0),
            "weekday_holiday": holiday * (1 - weekend),
            "weekend_holiday": holiday * weekend,
            "wet": (col("precip") >= WET_DAY_MM).cast("int"),
            **season_terms(),
        }
    )
    place_window = Window.partitionBy(*PLACE)
    return features_df.withColumns(
        {
            term: zeroifnull(col(term) - avg(term).over(place_window))
            for term in CAUSES["season"] + CAUSES["weather"]
        }
    )
