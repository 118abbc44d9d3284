"""Demand trends over time. All functions take cleaned ridership."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping_id,
    month,
    unix_date,
    when,
    year,
)

from molinete.functions.dates import iso_weekday, truncate_to_month
from molinete.functions.numbers import safe_ratio
from molinete.operators.places import normalize_places
from molinete.operators.ranking import rank_values
from molinete.operators.totals import daily_trips_by_place, daily_trips_by_province
from molinete.schemas import PLACE, ROUTE
from molinete.sources.scratch import materialize

DAYS_PER_WEEK = 7


def compute_daily_demand_trend(ridership: DataFrame) -> DataFrame:
    """Return daily trips per province with a 7-day moving average, 7-day lag and running total."""
    date_window = Window.partitionBy("provincia").orderBy(unix_date("fecha"))
    return daily_trips_by_province(ridership).withColumns(
        {
            "avg_7d": avg("trips").over(date_window.rangeBetween(1 - DAYS_PER_WEEK, 0)),
            "trips_week_before": F.max("trips").over(
                date_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
            ),
            "running_trips": F.sum("trips").over(date_window),
        }
    )


def compute_demand_rollup(ridership: DataFrame) -> DataFrame:
    """Aggregate rows, trips and distinct routes over a cube of province, mode and month.

    `level` is the grouping ID, a bitmask of rolled-up dimensions: province 4, mode 2, month 1.
    """
    dimensions = ["provincia", "tipo_transporte", "month"]
    # Pre-aggregate by route and month so the cube does not copy every input row eight times.
    route_months = (
        ridership.withColumn("month", truncate_to_month("fecha"))
        .groupBy(*dimensions, *ROUTE)
        .agg(count("*").alias("n_rows"), F.sum("cantidad").alias("trips"))
    )
    return (
        normalize_places(route_months)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("trips").alias("trips"),
            count_distinct(*ROUTE).alias("routes"),
        )
        .select("level", *dimensions, "n_rows", "trips", "routes")
    )


def compute_monthly_growth(ridership: DataFrame) -> DataFrame:
    """Compute mean daily trips, month-over-month growth and provincial rank per place and month."""
    month_index = year("month") * 12 + month("month")
    previous_month_window = (
        Window.partitionBy(*PLACE).orderBy(month_index).rangeBetween(-1, -1)
    )
    monthly_trips = materialize(
        daily_trips_by_place(ridership)
        .groupBy(*PLACE, truncate_to_month("fecha").alias("month"))
        .agg(count("*").cast("int").alias("n_days"), F.sum("trips").alias("trips"))
        .withColumn("daily_mean", col("trips") / col("n_days"))
        .withColumn(
            "growth_ratio",
            safe_ratio(
                col("daily_mean"), F.max("daily_mean").over(previous_month_window)
            ),
        )
    )
    group_keys = ["provincia", "month"]
    rank_input = monthly_trips.withColumn("value", -col("trips"))
    value_counts = rank_input.groupBy(*group_keys, "value").agg(
        count("*").alias("weight")
    )
    return rank_input.join(
        rank_values(value_counts, group_keys), [*group_keys, "value"]
    ).select(
        *monthly_trips.columns, (col("below") + 1).cast("int").alias("province_rank")
    )


def seasonal_decomposition(ridership: DataFrame) -> DataFrame:
    """Factor daily trips per place into a centred 7-day trend, weekday effect and remainder."""
    centred_window = (
        Window.partitionBy(*PLACE).orderBy(unix_date("fecha")).rangeBetween(-3, 3)
    )
    weekday_window = Window.partitionBy(*PLACE, iso_weekday("fecha"))
    weekly_total = F.sum("trips").over(centred_window)
    has_trend = (count("*").over(centred_window) == DAYS_PER_WEEK) & (weekly_total > 0)
    detrended = col("trips") / col("trend")
    return (
        daily_trips_by_place(ridership)
        .withColumn("trend", when(has_trend, weekly_total / DAYS_PER_WEEK))
        .withColumn("seasonal", avg(detrended).over(weekday_window))
        .withColumn("remainder", safe_ratio(detrended, col("seasonal")))
    )
