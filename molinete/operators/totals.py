"""Ridership and weather aggregated to the grains used by reports and models.

After aggregation, each place or route has at most one row per calendar day, regardless of input
size. This makes it safe to partition a window by place or route.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    collect_list,
    date_sub,
    inline_outer,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from molinete.operators.codebook import CODE, Codebook
from molinete.operators.grouping import group_encoded
from molinete.operators.places import normalize_places
from molinete.partitioning import estimate_num_partitions
from molinete.schemas import MEASURES, PLACE, PLACE_DAY, ROUTE
from molinete.sources.scratch import materialize

_WEEKDAY_OFFSETS = range(7)
# Size of one daily row in a hash table, including its series keys.
_DAILY_ROW_BYTES = 192


def sum_by_normalized_keys(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute additive `aggregates` by `keys`, normalizing place names and keeping null keys.

    Rows are pre-aggregated by their raw keys to reduce the number of names to normalize.
    """
    preaggregated_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    sums = [F.sum(name).alias(name) for name in aggregates]
    return normalize_places(preaggregated_df).groupBy(*keys).agg(*sums)


def sum_trips_by(ridership: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `trips` by `keys`, normalizing place names and skipping rows with a null key or count."""
    return sum_by_normalized_keys(
        _select_valid_trips(ridership, keys), keys, trips=F.sum("trips")
    )


def pack_by_week(
    tables: Sequence[DataFrame],
    series_keys: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    rekey: Callable[[DataFrame], DataFrame] = normalize_places,
) -> DataFrame:
    """Return one row per series and `monday`, with seven `days` of `fecha`, `sums` and `maxima`.

    Keys are much larger than values, and one row per week leaves a seventh as many keys to shuffle
    and normalize. The result is partitioned by series, ready for per-series windows and aggregates.

    Each table contributes the value columns it has, so multiple tables combine as in a null-safe
    full outer join. `rekey` normalizes the series keys and may add key columns.
    """
    agg_functions = dict.fromkeys(sums, "sum") | dict.fromkeys(maxima, "max")
    pivot_columns = {
        f"{name}_{weekday}": (name, weekday)
        for name in agg_functions
        for weekday in _WEEKDAY_OFFSETS
    }

    def pivot_by_weekday(rows: DataFrame) -> DataFrame:
        pivot_exprs = [
            F.expr(
                f"{agg_functions[name]}(if(slot = {weekday}, {name}, NULL)) AS {pivot_column}"
            )
            for pivot_column, (name, weekday) in pivot_columns.items()
            if name in rows.columns
        ]
        weekday_df = rows.withColumn("slot", zeroifnull(F.weekday("fecha")))
        return weekday_df.groupBy(
            *series_keys, date_sub("fecha", "slot").alias("monday")
        ).agg(*pivot_exprs)

    def build_day_struct(weekday: int) -> Column:
        value_exprs = ", ".join(
            f"{agg_functions[name]}({name}_{weekday}) AS {name}"
            for name in agg_functions
        )
        return F.expr(f"struct(date_add(monday, {weekday}) AS fecha, {value_exprs})")

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    rekeyed_df = rekey(reduce(union_by_name, map(pivot_by_weekday, tables)))
    keys = [
        name
        for name in rekeyed_df.columns
        if name != "monday" and name not in pivot_columns
    ]
    grouped_by_week = rekeyed_df.repartition(*keys).groupBy(*keys, "monday")
    return grouped_by_week.agg(
        array(*map(build_day_struct, _WEEKDAY_OFFSETS)).alias("days")
    )


def explode_weeks(weekly_df: DataFrame) -> DataFrame:
    """Explode `pack_by_week` output into one row per day with at least one non-null value."""
    keys = [name for name in weekly_df.columns if name not in ("monday", "days")]
    daily_df = weekly_df.select(*keys, inline_outer("days"))
    return daily_df.dropna("all", subset=daily_df.drop(*keys, "fecha").columns)


def weekly_trips(ridership: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Aggregate `trips` with `pack_by_week`, skipping rows with a null key, date or count."""
    return pack_by_week(
        [_select_valid_trips(ridership, series_keys)], series_keys, ["trips"]
    ).dropna(subset="monday")


def daily_trips(ridership: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Sum `trips` by series and date, normalizing places and skipping null keys, dates or counts."""
    return explode_weeks(weekly_trips(ridership, series_keys))


def materialize_daily_trips(
    ridership: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Compute `daily_trips` for high-cardinality series, where tasks rarely see many days of one.

    Rows are dictionary-encoded, shuffled once and materialized as one row of daily values per raw
    series. The result is partitioned by series, and each use of it reads the materialized data.
    """
    valid_df = _select_valid_trips(ridership, [*series_keys, "fecha"]).select(
        *series_keys, "fecha", "trips"
    )
    codebook = Codebook.of(valid_df, series_keys)
    total_trips = F.sum("trips").alias("trips")
    days = sort_array(collect_list(struct("fecha", "trips"))).alias("days")
    regular_keys_df, hot_keys_df = (
        codebook.decode(
            encoded_df.groupBy(CODE).agg(days).select(CODE, "days.fecha", "days.trips")
        )
        for encoded_df in group_encoded(valid_df, codebook, ["fecha"], total_trips)
    )
    n_partitions = estimate_num_partitions(
        valid_df.sparkSession, codebook.n_rows * _DAILY_ROW_BYTES
    )
    packed_df = materialize(
        normalize_places(regular_keys_df.union(hot_keys_df))
    ).repartition(n_partitions, *series_keys)
    exploded_df = packed_df.select(
        *series_keys, inline_outer(arrays_zip("fecha", "trips"))
    )
    return exploded_df.groupBy(*series_keys, "fecha").agg(total_trips)


def daily_trips_by_province(ridership: DataFrame) -> DataFrame:
    """Sum `trips` by normalized province and date."""
    return daily_trips(ridership, ["provincia"])


def daily_trips_by_place(ridership: DataFrame) -> DataFrame:
    """Sum `trips` by normalized place and date."""
    return daily_trips(ridership, PLACE)


def daily_trips_by_route(ridership: DataFrame) -> DataFrame:
    """Sum `trips` by route and date, without normalizing route names."""
    return daily_trips(ridership, ROUTE)


def daily_weather(weather: DataFrame) -> DataFrame:
    """Return the maximum of each measure per normalized place and date, skipping null keys."""
    valid_df = weather.dropna(subset=PLACE).withColumn("listed", lit(True))
    daily_df = explode_weeks(
        pack_by_week([valid_df], PLACE, maxima=[*MEASURES, "listed"])
    )
    return daily_df.dropna(subset="fecha").select(*PLACE_DAY, *MEASURES)


def combine_daily_trips_and_weather(
    ridership: DataFrame, weather: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return total `trips` and maximum `measures` per normalized place and date that has either."""
    input_dfs = [_select_valid_trips(ridership, PLACE), weather.dropna(subset=PLACE)]
    return explode_weeks(pack_by_week(input_dfs, PLACE, ["trips"], measures)).dropna(
        subset="fecha"
    )


def daily_trips_with_weather(
    ridership: DataFrame, weather: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return `daily_trips_by_place` with the maximum `measures`, null where weather is missing."""
    return combine_daily_trips_and_weather(ridership, weather, measures).dropna(
        subset="trips"
    )


def _select_valid_trips(ridership: DataFrame, keys: Sequence[str]) -> DataFrame:
    return ridership.dropna(subset=[*keys, "cantidad"]).withColumnRenamed(
        "cantidad", "trips"
    )
