"""Demand on weekdays, holidays and long weekends, from cleaned ridership and holidays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    avg,
    col,
    collect_set,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    sequence,
    sort_array,
    transform,
    unix_date,
    when,
)

from molinete.functions.dates import is_weekend, iso_weekday
from molinete.functions.numbers import safe_ratio
from molinete.operators.holidays import build_holiday_calendar
from molinete.operators.totals import daily_trips_by_place, daily_trips_by_province
from molinete.schemas import PLACE

MIN_LONG_WEEKEND_DAYS = 3


def weekday_profile(ridership: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute mean non-holiday trips per place and weekday, and the ratio to the place's mean."""
    place_window = Window.partitionBy(*PLACE)
    weekday_mean = col("trips") / col("n_days")
    overall_mean = F.sum("trips").over(place_window) / F.sum("n_days").over(
        place_window
    )
    return (
        daily_trips_by_place(ridership)
        .join(holidays, "fecha", "left_anti")
        .groupBy(*PLACE, iso_weekday("fecha").alias("weekday"))
        .agg(count("*").cast("int").alias("n_days"), F.sum("trips").alias("trips"))
        .withColumns(
            {
                "mean_trips": weekday_mean,
                "weekday_index": safe_ratio(weekday_mean, overall_mean),
            }
        )
        .drop("trips")
    )


def compute_holiday_effect(
    ridership: DataFrame, holidays: DataFrame, radius_days: int = 28
) -> DataFrame:
    """Compare each province's holiday trips with nearby non-holidays on the same weekday."""
    baseline_window = (
        Window.partitionBy("provincia", iso_weekday("fecha"))
        .orderBy(unix_date("fecha"))
        .rangeBetween(-radius_days, radius_days)
    )
    non_holiday_trips = when(isnull("tipos"), col("trips"))
    return (
        daily_trips_by_province(ridership)
        .join(build_holiday_calendar(holidays), "fecha", "left")
        .select(
            "provincia",
            "fecha",
            "tipos",
            "trips",
            count(non_holiday_trips)
            .over(baseline_window)
            .cast("int")
            .alias("baseline_days"),
            avg(non_holiday_trips).over(baseline_window).alias("baseline"),
        )
        .filter(isnotnull("tipos"))
        .withColumn("ratio", safe_ratio(col("trips"), col("baseline")))
    )


def find_long_weekends(holidays: DataFrame) -> DataFrame:
    """Return the date ranges of three or more consecutive weekend days and holidays."""
    # Every long weekend includes a holiday, and its weekend days are within two days of one.
    nearby_epoch_days = sequence(unix_date("fecha") - 2, unix_date("fecha") + 2)
    days_off = (
        holidays.select(
            "fecha",
            explode(transform(nearby_epoch_days, date_from_unix_date)).alias("day"),
        )
        .filter((col("day") == col("fecha")) | is_weekend("day"))
        .agg(sort_array(collect_set("day")).alias("days"))
    )

    def find_boundaries(offset: int) -> Column:
        return F.filter(
            "days", lambda day: ~array_contains("days", date_add(day, offset))
        )

    date_ranges = days_off.select(
        inline(arrays_zip(find_boundaries(-1), find_boundaries(1)))
    )
    date_ranges = date_ranges.toDF("start_date", "end_date")
    return date_ranges.filter(
        datediff("end_date", "start_date") + 1 >= MIN_LONG_WEEKEND_DAYS
    )


def long_weekend_demand(ridership: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each place's mean daily trips per long weekend with its regular weekend mean."""
    epoch_days = sequence(unix_date("start_date"), unix_date("end_date"))
    long_weekend_days = find_long_weekends(holidays).withColumn(
        "fecha", explode(transform(epoch_days, date_from_unix_date))
    )
    # A place's regular weekend days form an extra group with a null start_date.
    regular_weekend_mean = F.max(when(isnull("start_date"), col("mean_trips")))
    return (
        daily_trips_by_place(ridership)
        .join(long_weekend_days, "fecha", "left")
        .filter(isnotnull("start_date") | is_weekend("fecha"))
        .groupBy(*PLACE, "start_date", "end_date")
        .agg(count("*").cast("int").alias("n_days"), avg("trips").alias("mean_trips"))
        .withColumn(
            "weekend_mean", regular_weekend_mean.over(Window.partitionBy(*PLACE))
        )
        .filter(isnotnull("start_date"))
        .withColumn("ratio", safe_ratio(col("mean_trips"), col("weekend_mean")))
    )
