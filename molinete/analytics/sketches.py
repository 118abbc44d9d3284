"""Approximate aggregations of cleaned ridership using mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from molinete.functions.dates import truncate_to_month
from molinete.operators.places import normalize_places
from molinete.schemas import ROUTE

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_route_sketches(ridership: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the routes with passengers, per province and month."""
    active_rows = ridership.filter(col("cantidad") > 0).dropna(
        subset=["fecha", "provincia", *ROUTE]
    )
    raw_sketches = active_rows.groupBy(
        "provincia", truncate_to_month("fecha").alias("month")
    ).agg(hll_sketch_agg(xxhash64(*ROUTE), HLL_PRECISION_BITS).alias("sketch"))
    normalized_groups = normalize_places(raw_sketches).groupBy("provincia", "month")
    return normalized_groups.agg(hll_union_agg("sketch").alias("sketch"))


def estimate_active_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `routes` per province and month. A null `month` covers all months."""
    grouped = sketches.groupingSets(
        [["provincia", "month"], ["provincia"]], "provincia", "month"
    )
    return grouped.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"))


def estimate_trip_quantiles(ridership: DataFrame) -> DataFrame:
    """Return the row count and approximate `QUANTILES` of trip counts, per mode and month."""
    estimates = percentile_approx(
        "cantidad", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        ridership.dropna(subset=["fecha", "cantidad"])
        .groupBy("tipo_transporte", truncate_to_month("fecha").alias("month"))
        .agg(
            count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
