"""Per-series demand profiles: day-of-week levels and annual seasonality."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    element_at,
    exp,
    greatest,
    lit,
    log,
    map_from_entries,
    sin,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from molinete.functions.dates import SUNDAY, WEEKDAYS, iso_weekday

_DAYS_PER_YEAR = 365.25
# Ridge penalty that shrinks seasonality for series covering too little of the year to estimate it.
_SEASON_PENALTY = 3.0


def season_terms() -> dict[str, Column]:
    """Return the annual Fourier terms, `sine` and `cosine`, for `fecha`."""
    angle = unix_date("fecha") * (2 * math.pi / _DAYS_PER_YEAR)
    return {"sine": sin(angle), "cosine": cos(angle)}


def fit_profiles(daily_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Fit one profile per series from one row of `fecha`, `trips` and `is_feriado` per day.

    Log trips on non-holidays with positive ridership are fitted with one level per weekday and an
    annual sinusoid; the log scale limits the influence of doubled or tenfold counts. A profile has
    `n_days`, the `sine` and `cosine` coefficients, and per weekday the fitted `usual` trips and the
    unadjusted `weekday_means`. `usual` is 0 for a weekday that has no trips on most non-holidays.
    """
    is_non_holiday = col("is_feriado") == 0
    sine, cosine = season_terms().values()
    # The sine s, cosine c and target y, and the cross products needed for the fit.
    terms = {"s": sine, "c": cosine, "y": log("trips")}
    products = ["ss", "sc", "cc", "sy", "cy"]
    is_training_day = is_non_holiday & (col("trips") > 0)

    def sum_centered_products(left: str, right: str) -> Column:
        return zeroifnull(F.sum(col(left) * col(right)) - F.sum(left) * avg(right))

    weekday_stats = (
        daily_df.withColumns(
            {name: when(is_training_day, term) for name, term in terms.items()}
        )
        .groupBy(*series_keys, iso_weekday("fecha").alias("weekday"))
        .agg(
            count("*").alias("n_days"),
            avg("trips").alias("mean"),
            (2 * count("y") < count_if(is_non_holiday)).alias("idle"),
            *(avg(name).alias(name) for name in terms),
            *(sum_centered_products(*pair).alias(pair) for pair in products),
        )
    )

    # Summed over weekdays, the centered products give the normal equations for seasonality alone.
    ss, sc, cc, sy, cy = map(F.sum, products)
    ss = ss + _SEASON_PENALTY
    cc = cc + _SEASON_PENALTY
    entry = struct("weekday", struct("mean", "idle", *terms))
    seasonal_fits = weekday_stats.groupBy(*series_keys).agg(
        F.sum("n_days").alias("n_days"),
        ((sy * cc - cy * sc) / (ss * cc - sc * sc)).alias("sine"),
        ((cy * ss - sy * sc) / (ss * cc - sc * sc)).alias("cosine"),
        (F.sum(col("mean") * col("n_days")) / F.sum("n_days")).alias("mean"),
        map_from_entries(collect_list(entry)).alias("week"),
    )

    def estimate_level(stats: Column) -> Column:
        level = exp(stats["y"] - col("sine") * stats["s"] - col("cosine") * stats["c"])
        return when(stats["idle"], 0.0).otherwise(
            coalesce(level, greatest("mean", lit(0.0)))
        )

    ordered_stats = transform(
        lit(list(WEEKDAYS)), lambda weekday: try_element_at("week", weekday)
    )
    weekday_arrays = {
        "usual": transform(ordered_stats, estimate_level),
        "weekday_means": transform(
            ordered_stats, lambda stats: coalesce(stats["mean"], "mean")
        ),
    }
    return seasonal_fits.withColumns(weekday_arrays).drop("mean", "week")


def expected_trips() -> Column:
    """Return the profile's expected trips on `fecha`, treating `is_feriado` days as Sundays."""
    effective_weekday = when(col("is_feriado") == 1, SUNDAY).otherwise(
        iso_weekday("fecha")
    )
    seasonality = sum(col(name) * term for name, term in season_terms().items())
    return element_at("usual", effective_weekday) * exp(seasonality)
