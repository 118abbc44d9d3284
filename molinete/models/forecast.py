"""Short-term forecasts of each route's daily trips, and baselines to evaluate them against."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    first,
    greatest,
    inline,
    lag,
    lit,
    percentile,
    sqrt,
)

from molinete.functions.dates import truncate_to_month
from molinete.functions.numbers import safe_ratio
from molinete.models.profiles import expected_trips, fit_profiles
from molinete.operators.holidays import flag_holidays
from molinete.operators.totals import daily_trips_by_route, weekly_trips
from molinete.schemas import ROUTE

RECENT_DAYS = 28

_BACKTEST_WEEKS = 4


def forecast_route_demand(
    ridership: DataFrame,
    holidays: DataFrame,
    cutoff_date: date,
    horizon_days: int = 14,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast the days after `cutoff_date` for routes that reported in the preceding four weeks.

    Each route's profile is scaled by the median ratio of actual to expected trips in those weeks.
    `low` and `high` use the ratio's quantiles instead, giving a prediction interval that contains
    about `coverage` of the actual values.
    """
    history = flag_holidays(
        daily_trips_by_route(ridership.filter(col("fecha") <= cutoff_date)), holidays
    )
    recent = history.filter(col("fecha") > cutoff_date - timedelta(RECENT_DAYS))
    profiles = fit_profiles(history, ROUTE)

    # A new observation falls below the r-th smallest of n prior ones with probability r / (n + 1).
    rank = (1 - coverage) / 2 * (RECENT_DAYS + 1)
    lower_quantile = max(rank - 1, 0.0) / (RECENT_DAYS - 1)
    ratio = safe_ratio(greatest("trips", lit(0)), expected_trips())
    factors = coalesce(
        percentile(ratio, [lower_quantile, 0.5, 1 - lower_quantile]),
        lit([1.0, 1.0, 1.0]),
    )
    profile_aggs = [first(name).alias(name) for name in ("usual", "sine", "cosine")]
    # Both sides are already partitioned by route, so neither the join nor the aggregation shuffles.
    active_routes = (
        recent.join(profiles.hint("merge"), ROUTE)
        .groupBy(*ROUTE)
        .agg(*profile_aggs, factors.alias("factors"))
    )
    forecast_dates = [
        cutoff_date + timedelta(days) for days in range(1, horizon_days + 1)
    ]
    future = flag_holidays(
        active_routes.withColumn("fecha", explode(lit(forecast_dates))), holidays
    )
    low, median, high = (expected_trips() * col("factors")[index] for index in range(3))
    return future.select(
        *ROUTE, "fecha", median.alias("forecast"), low.alias("low"), high.alias("high")
    )


def backtest_forecasts(ridership: DataFrame) -> DataFrame:
    """Compute monthly error metrics for two baseline forecasts of each route's daily trips.

    'last_week' uses the same weekday a week earlier, and 'four_weeks' its four-week mean. Only
    days with a count on the same weekday in each of the previous four weeks are scored.
    """
    route_window = Window.partitionBy(*ROUTE).orderBy("monday")
    lags = {
        f"back_{n}": lag("trips", n).over(route_window)
        for n in range(1, _BACKTEST_WEEKS + 1)
    }
    span_days = datediff("monday", lag("monday", _BACKTEST_WEEKS).over(route_window))
    baselines = {
        "last_week": col("back_1").cast("double"),
        "four_weeks": sum(map(col, lags)) / _BACKTEST_WEEKS,
    }
    abs_error = F.abs(col("predicted") - col("trips"))
    return (
        weekly_trips(ridership, ROUTE)
        .select(*ROUTE, "monday", "days.fecha", "days.trips")
        .withColumns({"span": span_days, **lags})
        .filter(col("span") == 7 * _BACKTEST_WEEKS)
        .select(inline(arrays_zip("fecha", "trips", *lags)))
        .dropna()
        .withColumns({"month": truncate_to_month("fecha"), **baselines})
        .unpivot(["month", "trips"], list(baselines), "method", "predicted")
        .groupBy("method", "month")
        .agg(
            count("*").alias("n"),
            avg(abs_error).alias("mae"),
            sqrt(avg(abs_error * abs_error)).alias("rmse"),
            safe_ratio(F.sum(abs_error), F.sum(F.abs("trips"))).alias("wape"),
        )
    )
