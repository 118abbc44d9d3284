"""Diagnose which places have ridership without weather, why, and whether a fallback would help."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from molinete.functions.numbers import sum_or_zero
from molinete.operators.joins import join_summary
from molinete.operators.places import distinct_normalized_places, normalize_places
from molinete.operators.totals import sum_by_normalized_keys
from molinete.operators.weather import parse_readings
from molinete.schemas import MEASURES, PLACE, PLACE_DAY, POINT


def days_by_place(ridership: DataFrame) -> DataFrame:
    """Collect daily `n_rows` and `trips` into a `days` array per normalized place, including nulls."""
    daily = sum_by_normalized_keys(
        ridership, PLACE_DAY, n_rows=count("*"), trips=sum_or_zero("cantidad")
    )
    days = collect_list(struct("fecha", "n_rows", "trips"))
    return daily.groupBy(*PLACE).agg(days.alias("days"))


def explain_missing_weather(
    places: DataFrame,
    capitals: DataFrame,
    responses: DataFrame,
    gazetteer: DataFrame,
    fallback_names: DataFrame,
) -> DataFrame:
    """Return places with missing weather days, with the `reason` and affected row and trip counts.

    `places` is `days_by_place` output with coordinates, `capitals` has coordinates per normalized
    `provincia`, and `responses` has the service's responses for all these points. `rescued_rows`
    counts rows the capital's weather would cover, and `listed` flags names already using it.
    """
    readings = parse_readings(responses, once_per_date=True).dropna(
        how="all", subset=MEASURES
    )
    dates_by_point = readings.groupBy(*POINT).agg(collect_list("fecha").alias("dates"))
    coverage = (
        responses.filter(isnull("error"))
        .select(*POINT)
        .join(dates_by_point, POINT, "left")
    )
    coverage = coverage.withColumn("dates", coalesce("dates", array()))
    capital_coverage = capitals.join(coverage, POINT).select(
        "provincia", col("dates").alias("spare")
    )
    known_places = distinct_normalized_places(gazetteer).withColumn("known", lit(True))
    fallback_flags = (
        normalize_places(fallback_names).distinct().withColumn("listed", lit(True))
    )

    place_coverage = join_summary(
        places.join(known_places, PLACE, "left"), coverage, POINT
    )
    joined = join_summary(place_coverage, capital_coverage, ["provincia"]).join(
        fallback_flags, "municipio", "left"
    )
    missing_days = F.filter("days", lambda day: ~_contains_date("dates", day))
    recoverable_days = F.filter("missing", lambda day: _contains_date("spare", day))
    reason = (
        when(isnull("provincia") | isnull("municipio"), "no_name")
        .when(isnull("known"), "not_found")
        .when(isnull("lat"), "no_centroid")
        .when(isnull("dates"), "no_response")
        .otherwise("no_data")
    )
    return (
        joined.withColumn("missing", missing_days)
        .filter(size("missing") > 0)
        .select(
            *PLACE,
            reason.alias("reason"),
            _array_sum(col("missing.n_rows")).alias("missing_rows"),
            _array_sum(col("missing.trips")).alias("missing_trips"),
            _array_sum(recoverable_days["n_rows"]).alias("rescued_rows"),
            isnotnull("listed").alias("listed"),
        )
    )


def _contains_date(dates_col: str, day: Column) -> Column:
    return array_contains(dates_col, day["fecha"]).eqNullSafe(True)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
