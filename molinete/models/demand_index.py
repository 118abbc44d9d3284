"""A daily demand index that is robust to routes starting, stopping or failing to report.

A route's daily trips are modelled as the route's level times the day's index. Levels and indexes
are alternately rescaled to match the observed totals (iterative proportional fitting).

The fit needs only each route's total and active days, and each day's total, so the ridership is
aggregated once up front. Each iteration then works on one row per route and one per province,
with arrays holding one element per day of the year.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    avg,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    date_add,
    datediff,
    first,
    getbit,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from molinete.operators.joins import broadcast_limit, salted_join
from molinete.operators.places import normalize_places
from molinete.operators.totals import daily_trips_by_province
from molinete.partitioning import repartition_for_parallelism
from molinete.schemas import ROUTE
from molinete.sources.scratch import materialize, materialize_with_metric

_WORD_BITS = 64
# Each province row stores a total and an index per day.
_BYTES_PER_DAY = 16


def compute_like_for_like_index(
    ridership: DataFrame, year: int, n_iterations: int = 10
) -> DataFrame:
    """Return the reporting `routes` and `demand_index` (mean 1) by normalized province and date."""
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    n_days = (end_date - start_date).days + 1
    valid_df = ridership.filter(
        col("fecha").between(start_date, end_date) & (col("cantidad") > 0)
    )
    valid_df = valid_df.dropna(subset=["provincia", *ROUTE])
    routes = materialize(_aggregate_route_activity(valid_df, start_date, n_days))
    row_bytes = octet_length("provincia") + _BYTES_PER_DAY * n_days
    provinces, size_bytes = materialize_with_metric(
        _aggregate_daily_totals(valid_df, start_date, n_days), F.sum(row_bytes)
    )

    provinces = provinces.withColumn("indexes", array_repeat(lit(1.0), n_days))
    for _ in range(n_iterations):
        current = provinces.select("provincia", "totals", "indexes")
        if (size_bytes or 0) <= broadcast_limit(ridership.sparkSession):
            joined = routes.join(broadcast(current), "provincia")
        else:
            joined = salted_join(routes, current, ["provincia"])
        provinces = materialize(_update_demand_indexes(joined))

    days = arrays_zip("routes", "indexes")
    index = col("day.indexes")
    return (
        provinces.select("provincia", posexplode(days).alias("offset", "day"))
        .filter(col("day.routes") > 0)
        .select(
            "provincia",
            date_add(lit(start_date), "offset").alias("fecha"),
            col("day.routes").cast("bigint").alias("routes"),
            (index / avg(index).over(Window.partitionBy("provincia"))).alias(
                "demand_index"
            ),
        )
    )


def _aggregate_route_activity(
    ridership: DataFrame, start_date: date, n_days: int
) -> DataFrame:
    """Return the total `cantidad` and daily 0/1 activity flags (`ran`) per route and province."""
    keys = ["provincia", *ROUTE]
    offset = col("offset")
    # Pack the active days into a bitmap of a few words, so each route is shuffled as one row.
    word_cols = [f"word_{i}" for i in range(math.ceil(n_days / _WORD_BITS))]
    day_mask = call_function("shiftleft", lit(1).cast("bigint"), offset % _WORD_BITS)
    word_masks = {
        word: when(_bitmap_word_index(offset) == i, day_mask).otherwise(0)
        for i, word in enumerate(word_cols)
    }
    agg_exprs = [
        F.sum("cantidad").alias("cantidad"),
        *(bit_or(w).alias(w) for w in word_cols),
    ]

    def activity_flag(day: Column) -> Column:
        return getbit(col("words")[_bitmap_word_index(day)], day % _WORD_BITS).cast(
            "double"
        )

    with_masks = ridership.withColumn(
        "offset", datediff("fecha", lit(start_date))
    ).withColumns(word_masks)
    preaggregated = with_masks.groupBy(*keys).agg(*agg_exprs)
    return (
        repartition_for_parallelism(normalize_places(preaggregated), *keys)
        .groupBy(*keys)
        .agg(*agg_exprs)
        .withColumn("words", array(*word_cols))
        .select(
            "provincia",
            "cantidad",
            transform(_day_offsets(n_days), activity_flag).alias("ran"),
        )
    )


def _bitmap_word_index(offset: Column) -> Column:
    return (offset / _WORD_BITS).cast("int")


def _aggregate_daily_totals(
    ridership: DataFrame, start_date: date, n_days: int
) -> DataFrame:
    """Return an array of daily `totals` per province, with null for days without trips."""
    entry = struct(datediff("fecha", lit(start_date)), "trips")
    totals = transform(
        _day_offsets(n_days), lambda offset: try_element_at("by_offset", offset)
    )
    return (
        daily_trips_by_province(ridership)
        .groupBy("provincia")
        .agg(map_from_entries(collect_list(entry)).alias("by_offset"))
        .select("provincia", totals.alias("totals"))
    )


def _day_offsets(n_days: int) -> Column:
    return sequence(lit(0), lit(n_days - 1))


def _update_demand_indexes(routes: DataFrame) -> DataFrame:
    """Run one iteration: estimate route levels from province indexes, then update the indexes."""
    active_indexes = zip_with("ran", "indexes", lambda active, index: active * index)
    level = col("cantidad") / aggregate(
        active_indexes, lit(0.0), lambda acc, x: acc + x
    )
    daily_summary = Summarizer.metrics("sum", "numNonZeros").summary(
        col("vector"), col("level")
    )
    indexes = zip_with(
        "totals",
        vector_to_array(col("per_day.sum")),
        lambda total, level_sum: zeroifnull(try_divide(total, level_sum)),
    )
    return (
        routes.withColumns({"vector": array_to_vector(col("ran")), "level": level})
        .groupBy("provincia")
        .agg(first("totals").alias("totals"), daily_summary.alias("per_day"))
        .withColumns(
            {"indexes": indexes, "routes": vector_to_array(col("per_day.numNonZeros"))}
        )
        .drop("per_day")
    )
