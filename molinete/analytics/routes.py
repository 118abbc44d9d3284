"""Demand by route and operator. All functions take cleaned ridership."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    get,
    inline,
    min_by,
    row_number,
    struct,
    transform,
)

from molinete.functions.dates import truncate_to_month
from molinete.functions.numbers import safe_ratio
from molinete.operators.day_sets import collect_distinct_days
from molinete.operators.totals import sum_trips_by
from molinete.schemas import PLACE, ROUTE


def top_routes(ridership: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` busiest routes per province and month, with their share of total trips."""
    group_keys = ["provincia", "month"]
    route_trips = sum_trips_by(
        ridership.withColumn("month", truncate_to_month("fecha")), [*group_keys, *ROUTE]
    )
    totals = route_trips.groupBy(*group_keys).agg(F.sum("trips").alias("total"))
    # Filtering on the rank alone lets each task emit only its top n routes per group.
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("trips"), *ROUTE)
    )
    top_routes = route_trips.withColumn("position", rank).filter(col("position") <= n)
    return top_routes.join(totals, group_keys).select(
        *group_keys,
        "position",
        *ROUTE,
        "trips",
        safe_ratio(col("trips"), col("total")).alias("share")
    )


def compute_operator_shares(ridership: DataFrame) -> DataFrame:
    """Count operators with positive trips per place, with the top one and the Herfindahl index."""
    operator_trips = sum_trips_by(ridership, [*PLACE, "empresa"]).filter(
        col("trips") > 0
    )
    total = F.sum("trips")
    return operator_trips.groupBy(*PLACE).agg(
        count("*").alias("operators"),
        total.alias("trips"),
        min_by("empresa", struct(-col("trips"), "empresa")).alias("top_empresa"),
        (F.max("trips") / total).alias("top_share"),
        (F.sum(F.pow("trips", 2)) / F.pow(total, 2)).alias("concentration"),
    )


def find_major_operators(ridership: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return operators with at least `min_share` of `total_trips`, the sum of positive counts.

    Partial aggregates per operator are already small, so the results are exact and need no sketch.
    """
    operator_trips = sum_trips_by(ridership.filter(col("cantidad") > 0), ["empresa"])
    with_total = operator_trips.withColumn(
        "total_trips", operator_trips.agg(F.sum("trips")).scalar()
    )
    return with_total.filter(col("trips") / col("total_trips") >= min_share)


def service_gaps(ridership: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` without passengers between a route's active days."""
    active_days = collect_distinct_days(
        ridership.filter(col("cantidad") > 0).dropna(subset=ROUTE), ROUTE
    )
    gaps = transform(
        "days",
        lambda day, index: struct(
            date_add(day, 1).alias("gap_start"),
            date_sub(get("days", index + 1), 1).alias("gap_end"),
        ),
    )
    return (
        active_days.select(*ROUTE, inline(gaps))
        .withColumn("n_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("n_days") >= min_days)
    )
