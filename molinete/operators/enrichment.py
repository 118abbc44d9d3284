"""Join cleaned ridership with weather and holidays.

All joins keep every ridership row and follow SQL semantics: null keys never match, and duplicate
keys on the right side multiply rows. Missing weather is null, never zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from molinete.functions.text import NameRule, as_written, fold
from molinete.operators.codebook import HOT_KEY_THRESHOLD, Codebook
from molinete.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    salted_join,
    salted_hash_join,
    measure_bytes,
    suffix_collisions,
)
from molinete.operators.places import count_by_place, with_place_keys
from molinete.partitioning import repartition_for_parallelism
from molinete.schemas import MEASURES, PLACE, PLACE_DAY, PLACE_KEY


def attach_weather(
    ridership: DataFrame,
    weather: DataFrame,
    rule: NameRule = fold,
    place_counts: DataFrame | None = None,
    weather_bytes: int | None = None,
    coded: bool = False,
) -> DataFrame:
    """Left-join weather measures on date and place, and add a `has_weather` flag.

    Weather is broadcast if it is small enough. Otherwise both sides are shuffled and hot places are
    salted. Passing the ridership's `count_by_place` as `place_counts` avoids a scan to find them
    and lets the rule be applied once per spelling. `weather_bytes` avoids measuring the weather.
    With `coded`, ridership strings are dictionary-encoded for the shuffle. This costs a scan and a
    materialized `Codebook`, and is worthwhile for tables that span many days.
    """
    place_cols = PLACE if rule is as_written else PLACE_KEY
    join_keys = ["fecha", *place_cols]
    left = _attach_place_keys(ridership, rule, place_counts)
    right = with_place_keys(weather, rule).select(
        *join_keys, *MEASURES, lit(True).alias("found")
    )
    if weather_bytes is None:
        weather_bytes = measure_bytes(weather.select(*PLACE_DAY, *MEASURES))
    if is_broadcastable(weather, weather_bytes):
        joined = left.join(broadcast(right), join_keys, "left")
    else:
        counts = count_by_place(ridership) if place_counts is None else place_counts
        is_hot = F.hash(*place_cols).isin(_hot_place_hashes(counts, rule))
        string_cols = [
            name
            for name, dtype in ridership.dtypes
            if dtype == "string" and name not in place_cols
        ]
        codebook = Codebook.of(left, [*place_cols, *string_cols]) if coded else None
        joined = salted_hash_join(
            left, right, join_keys, is_hot, place_cols, weather_bytes, codebook
        )
    return joined.select(
        *ridership.columns, *MEASURES, isnotnull("found").alias("has_weather")
    )


def _attach_place_keys(
    ridership: DataFrame, rule: NameRule, places: DataFrame | None
) -> DataFrame:
    """Add place keys, using a broadcast lookup on the distinct `places` if it is small enough."""
    if rule is as_written or places is None or not is_broadcastable(places):
        return with_place_keys(ridership, rule)
    return ridership.join(
        broadcast(with_place_keys(places.select(*PLACE), rule)), PLACE, "left"
    )


def _hot_place_hashes(place_counts: DataFrame, rule: NameRule) -> list[int]:
    hashed = with_place_keys(place_counts, rule).withColumn("hash", F.hash(*PLACE_KEY))
    counts = hashed.groupBy("hash").agg(F.sum("n_rows").alias("n_rows"))
    total_rows = place_counts.agg(F.sum("n_rows")).scalar()
    return [
        row.hash
        for row in counts.filter(
            col("n_rows") >= HOT_KEY_THRESHOLD * total_rows
        ).collect()
    ]


def attach_daily_weather(ridership: DataFrame, daily: DataFrame) -> DataFrame:
    """Add measures from `daily_weather` output, whose place names are already normalized."""
    joined = with_place_keys(ridership).join(
        _rename_to_join_keys(daily), ["fecha", *PLACE_KEY], "left"
    )
    return joined.select(*ridership.columns, *MEASURES)


def expand_weather_to_spellings(daily: DataFrame, places: DataFrame) -> DataFrame:
    """Replicate normalized daily weather for each raw spelling in the distinct `places`.

    Joining the result with the `as_written` rule avoids normalizing every row of a large table.
    """
    return (
        _rename_to_join_keys(daily)
        .join(with_place_keys(places), PLACE_KEY)
        .select(*PLACE_DAY, *MEASURES)
    )


def _rename_to_join_keys(daily: DataFrame) -> DataFrame:
    return daily.select(*PLACE_DAY, *MEASURES).withColumnsRenamed(
        dict(zip(PLACE, PLACE_KEY))
    )


def attach_weather_by_date(ridership: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join weather on date only, suffixing the place columns with `_x` and `_y`.

    This multiplies rows by the number of places, so it is only suitable for a single day. That
    day's rows are usually colocated, so they are repartitioned first; other rows are not shuffled.
    """
    left, right = suffix_collisions(
        ridership, weather.select(*PLACE_DAY, *MEASURES), ["fecha"]
    )
    # Safe to broadcast: the number of distinct dates is bounded by the calendar.
    dates = broadcast(right.select("fecha").distinct())
    with_weather = left.join(dates, "fecha", "left_semi")
    if is_broadcastable(right):
        joined = repartition_for_parallelism(with_weather).join(
            broadcast(right), "fecha"
        )
    else:
        joined = salted_join(with_weather, right, ["fecha"])
    return joined.unionByName(
        left.join(dates, "fecha", "left_anti"), allowMissingColumns=True
    )


def attach_holidays_keeping_key(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add fecha_feriado, tipo, nombre and `is_feriado` from holidays keyed by `fecha_feriado`."""
    joined = df.join(holidays, col("fecha") == col("fecha_feriado"), "left")
    return joined.withColumn("is_feriado", isnotnull("fecha_feriado").cast("int"))


def attach_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a 0/1 `is_feriado` flag and the holiday's `tipo_feriado` and `nombre_feriado`."""
    joined = attach_holidays_keeping_key(
        df, holidays.withColumnRenamed("fecha", "fecha_feriado")
    )
    return joined.select(
        *df.columns,
        "is_feriado",
        col("tipo").alias("tipo_feriado"),
        col("nombre").alias("nombre_feriado"),
    )


def enrich(
    ridership: DataFrame, weather: DataFrame, holidays: DataFrame, rule: NameRule = fold
) -> DataFrame:
    """Join ridership with weather and holidays to produce the fourteen output columns."""
    joined = attach_weather(ridership, weather, rule, coded=True)
    return attach_holidays(joined.drop("has_weather"), broadcast_if_small(holidays))


def enrich_from_daily(
    ridership: DataFrame, daily: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Like `enrich`, but takes `daily_weather` output, whose unique keys never multiply rows."""
    return attach_holidays(attach_daily_weather(ridership, daily), holidays)
