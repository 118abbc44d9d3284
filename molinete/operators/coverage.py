"""Weather join diagnostics: match counts, join fan-out and ranges to backfill.

Both sides are pre-aggregated by place and day, so the row-level join is never computed.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    datediff,
    exists,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from molinete.functions.dates import truncate_to_month
from molinete.functions.numbers import sum_or_zero
from molinete.functions.responses import is_valid_response
from molinete.functions.text import NameRule
from molinete.operators.runs import find_consecutive_day_ranges
from molinete.operators.totals import explode_weeks, pack_by_week
from molinete.operators.weather import array_length, parse_daily_arrays
from molinete.schemas import MEASURES, METRICS, PLACE, PLACE_DAY, REQUEST


def _prepare_join_sides(ridership: DataFrame, weather: DataFrame) -> list[DataFrame]:
    """Prepare both sides for `pack_by_week`, dropping null-key weather rows, which never match."""
    return [
        ridership.withColumns({"n_rows": lit(1), "trips": zeroifnull("cantidad")}),
        weather.dropna(subset=PLACE_DAY).withColumn("weather_rows", lit(1)),
    ]


def aggregate_by_place_day(
    ridership: DataFrame,
    weather: DataFrame,
    count_cols: Sequence[str] = (),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Count ridership rows (`n_rows`) per normalized place and date, including null keys.

    `count_cols` may add `trips` and `weather_rows`; `measures` adds the maximum of each measure.
    """
    daily_df = explode_weeks(
        pack_by_week(
            _prepare_join_sides(ridership, weather),
            PLACE,
            ["n_rows", *count_cols],
            measures,
        )
    )
    return daily_df.dropna(subset="n_rows").fillna(0, list(count_cols))


def count_matches_by_rule(
    ridership: DataFrame, weather: DataFrame, rules: Mapping[str, NameRule]
) -> DataFrame:
    """Count inner-join `matches` and ridership `rows_matched` for each name normalization rule."""

    def build_join_keys(label: str, rule: NameRule) -> Column:
        normalized_cols = (rule(col(name)).alias(name) for name in PLACE)
        return struct(lit(label).alias("normalizer"), *normalized_cols)

    def explode_by_rule(df: DataFrame) -> DataFrame:
        keyed = df.withColumn(
            "keys", array(*(build_join_keys(*rule) for rule in rules.items()))
        )
        return keyed.drop(*PLACE).select(inline("keys"), "*").drop("keys")

    def sum_matches(label: str) -> Column:
        row_count = when(col("normalizer") == label, col("n_rows"))
        return struct(
            lit(label).alias("normalizer"),
            sum_or_zero(row_count * col("weather_rows")).alias("matches"),
            sum_or_zero(row_count).alias("rows_matched"),
        )

    count_cols = ["n_rows", "weather_rows"]
    return (
        explode_weeks(
            pack_by_week(
                _prepare_join_sides(ridership, weather),
                PLACE,
                count_cols,
                rekey=explode_by_rule,
            )
        )
        .dropna(subset=count_cols)
        .agg(array(*map(sum_matches, rules)).alias("totals"))
        .select(inline("totals"))
    )


def find_join_fanout(
    ridership: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Find the places and dates where enrichment would fan out, with the extra rows and trips."""
    holiday_counts = holidays.groupBy("fecha").agg(count("*").alias("holiday_rows"))
    daily_df = aggregate_by_place_day(
        ridership, weather, ["trips", "weather_rows"]
    ).dropna(subset=PLACE_DAY)
    extra_copies = (
        greatest("weather_rows", lit(1)) * greatest("holiday_rows", lit(1)) - 1
    )
    fanout_df = daily_df.join(holiday_counts, "fecha", "left").filter(extra_copies > 0)
    return fanout_df.select(
        *PLACE_DAY,
        col("n_rows").alias("ridership_rows"),
        "weather_rows",
        zeroifnull("holiday_rows").alias("holiday_rows"),
        (col("n_rows") * extra_copies).alias("extra_rows"),
        (col("trips") * extra_copies).alias("extra_trips"),
    )


def weather_coverage(ridership: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarize weather coverage of ridership rows and trips per normalized province and month."""
    has_match = col("weather_rows") > 0
    has_measure = coalesce(*MEASURES).isNotNull()
    return (
        aggregate_by_place_day(ridership, weather, ["trips", "weather_rows"], MEASURES)
        .groupBy("provincia", truncate_to_month("fecha").alias("month"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_or_zero(when(has_match, col("n_rows"))).alias("rows_matched"),
            sum_or_zero(when(has_measure, col("n_rows"))).alias("rows_measured"),
            F.sum("trips").alias("trips"),
            sum_or_zero(when(has_measure, col("trips"))).alias("trips_measured"),
        )
    )


def find_backfill_ranges(ridership: DataFrame, weather: DataFrame) -> DataFrame:
    """Find the date ranges where a normalized place has ridership but lacks a weather measure."""
    daily_df = aggregate_by_place_day(ridership, weather, measures=MEASURES).dropna(
        subset=PLACE_DAY
    )
    return find_consecutive_day_ranges(
        daily_df.filter(reduce(or_, map(isnull, MEASURES))), PLACE
    )


def classify_request_outcomes(responses: DataFrame) -> DataFrame:
    """Count the attempts for each distinct weather request and classify its latest valid response.

    `outcome` is the first match among failed, no_data, missing_metric, short, gaps and
    complete. Only `time` and the arrays named in the response's `metrics` are checked.
    """
    daily = col("daily")
    requested = {"time": lit(True)} | {
        name: coalesce(array_contains("metrics", name), lit(False))
        for name in METRICS.values()
    }
    n_days = least(
        *(
            when(is_requested, array_length(daily[name]))
            for name, is_requested in requested.items()
        )
    )
    has_gaps = reduce(
        or_,
        (
            is_requested & exists(daily[name], isnull)
            for name, is_requested in requested.items()
        ),
    )
    outcome = (
        when(array_length(daily["time"]) == 0, "no_data")
        .when(n_days == 0, "missing_metric")
        .when(n_days <= datediff("end_date", "start_date"), "short")
        .when(has_gaps, "gaps")
        .otherwise("complete")
    )
    summary = struct("response_id", n_days.alias("n_days"), outcome.alias("outcome"))
    # Classify response bodies map-side, so only the summaries are shuffled.
    return (
        responses.withColumn("good", is_valid_response())
        .withColumn("daily", when(col("good"), parse_daily_arrays(col("body"))))
        .select(*REQUEST, when(col("good"), summary).alias("verdict"))
        .groupBy(*REQUEST)
        .agg(count("*").alias("attempts"), F.max("verdict").alias("last"))
        .select(*REQUEST, "attempts", "last.*")
        .fillna({"n_days": 0, "outcome": "failed"})
    )
