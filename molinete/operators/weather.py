"""Daily weather: parse readings from API responses and maintain the stored readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    datediff,
    explode,
    from_json,
    get,
    isnotnull,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from molinete.functions.dates import parse_date
from molinete.functions.numbers import nan_to_null
from molinete.partitioning import repartition_for_parallelism
from molinete.schemas import MEASURES, METRICS, PLACE, PLACE_DAY, POINT, WEATHER_BODY

PLACES_PER_SALT_BUCKET = 16


def parse_daily_arrays(body: Column) -> Column:
    """Parse a JSON response body into a struct of parallel daily arrays."""
    return from_json(body, WEATHER_BODY)["daily"]


def array_length(values: Column) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return zeroifnull(array_size(values))


def parse_readings(
    responses: DataFrame,
    keep_cols: Sequence[str] = POINT,
    measures: Sequence[str] = MEASURES,
    once_per_date: bool = False,
) -> DataFrame:
    """Explode each response's daily arrays into rows of `keep_cols`, position, fecha and `measures`.

    Arrays are truncated to the shortest, so a missing array yields no rows. Null elements are kept.
    `once_per_date` keeps only the first occurrence of each valid date, without a shuffle.
    """
    return _explode_series(
        _parse_series(responses, keep_cols, measures),
        keep_cols,
        measures,
        once_per_date,
    )


def _parse_series(
    responses: DataFrame, keep_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return `keep_cols`, the parsed `daily` arrays and `dates` truncated to the shortest array."""
    daily = col("daily")
    arrays = [daily["time"], *(daily[METRICS[measure]] for measure in measures)]
    min_length = least(*map(array_length, arrays))
    parsed = responses.select(
        *keep_cols, parse_daily_arrays(col("body")).alias("daily")
    )
    return parsed.withColumn(
        "dates", transform(F.slice(daily["time"], 1, min_length), parse_date)
    )


def _explode_series(
    series: DataFrame,
    keep_cols: Sequence[str],
    measures: Sequence[str],
    once_per_date: bool,
) -> DataFrame:
    position = col("position")
    # A plain posexplode makes Spark add a size filter that parses every body several times.
    exploded = series.select("*", posexplode_outer("dates").alias("position", "fecha"))
    exploded = exploded.filter(position.isNotNull())
    if once_per_date:
        exploded = exploded.filter(
            array_position("dates", col("fecha")) == position + 1
        )
    values = [
        get(col("daily")[METRICS[name]], position).alias(name) for name in measures
    ]
    return exploded.select(*keep_cols, "position", "fecha", *values)


def parse_first_readings(
    responses: DataFrame,
    keep_cols: Sequence[str] = POINT,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return each response's first reading, skipping responses with a missing or empty array."""
    return parse_readings(responses, keep_cols, measures).filter(col("position") == 0)


def weather_at(
    places: DataFrame,
    responses: DataFrame,
    once_per_date: bool = False,
    first_only: bool = False,
) -> DataFrame:
    """Inner join geocoded places to the readings for their coordinates, or to only the first.

    The daily arrays are exploded after the join. Many places can share their capital's coordinates,
    so skewed join keys are salted with one bucket per `PLACES_PER_SALT_BUCKET` places.
    """
    geocoded = places.dropna(subset=POINT)
    bucket_count = ceil(count("*") / PLACES_PER_SALT_BUCKET).cast("int").alias("lanes")
    skewed_points = geocoded.groupBy(*POINT).agg(bucket_count).filter(col("lanes") > 1)
    n_buckets = coalesce("lanes", lit(1))
    # Use a string key: with doubles, Spark would shuffle again and coalesce the small partitions.
    salted_key = concat_ws(" ", *(col(axis) + 0.0 for axis in POINT), "lane")

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(skewed_points, POINT, "left").withColumn("lane", salt)
        return repartition_for_parallelism(
            salted.select(*df.columns, salted_key.alias("lane")), "lane"
        )

    place_salt = pmod(F.hash(*places.columns), n_buckets)
    all_salts = explode(sequence(lit(0), n_buckets - 1))
    series = _parse_series(
        salt_and_repartition(responses, all_salts), ["lane"], MEASURES
    )
    joined = salt_and_repartition(geocoded, place_salt).join(
        series.hint("merge"), "lane"
    )
    readings = _explode_series(joined, places.columns, MEASURES, once_per_date)
    return (readings.filter(col("position") == 0) if first_only else readings).drop(
        "position"
    )


def get_failed_requests(places: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the geocoded places whose weather request failed, with the `error`."""
    failures = responses.filter(isnotnull("error")).select(*POINT, "error")
    return places.join(failures, POINT).select(*PLACE, *POINT, "error")


def clean_weather(stored: DataFrame) -> DataFrame:
    """Parse `fecha` as a date and replace NaN with null, without dropping any rows."""
    numeric_cols = {name: nan_to_null(col(name)) for name in [*POINT, *MEASURES]}
    return stored.withColumns({"fecha": parse_date(col("fecha")), **numeric_cols})


def overlay_weather(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert fetched weather into stored weather. Nulls never overwrite stored values.

    Both inputs must have one row per place and date. The `origin` column of `stored` changes from
    'old' to 'both' on matched rows and is set to 'new' on inserted rows.
    """
    incoming = fetched.select(*PLACE_DAY, struct(*MEASURES).alias("new"))
    merged_cols = {measure: coalesce(f"new.{measure}", measure) for measure in MEASURES}
    is_refetched = (col("origin") == "old") & isnotnull("new")
    origin = when(is_refetched, "both").otherwise(coalesce("origin", lit("new")))
    joined = stored.join(incoming, PLACE_DAY, "full")
    return joined.withColumns({**merged_cols, "origin": origin}).drop("new")


def compute_weather_error_metrics(
    provisional: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Compute bias, MAE and max absolute error of provisional values per province and measure."""
    incoming = fetched.select(*PLACE_DAY, struct(*MEASURES).alias("new"))
    errors = {measure: col(measure) - col(f"new.{measure}") for measure in MEASURES}
    return (
        provisional.hint("merge")
        .join(incoming, PLACE_DAY)
        .withColumns(errors)
        .unpivot("provincia", MEASURES, "measure", "error")
        .dropna(subset="error")
        .groupBy("provincia", "measure")
        .agg(
            count("*").alias("n"),
            avg("error").alias("bias"),
            avg(F.abs("error")).alias("mae"),
            F.max(F.abs("error")).alias("worst"),
        )
    )


def interpolate_gaps(
    daily: DataFrame, measures: Sequence[str], max_days: int = 3
) -> DataFrame:
    """Return estimates for each place's missing daily values, as rows of `measure` and `value`.

    Gaps of up to `max_days` between two readings are linearly interpolated, whether they are
    missing rows or null values. Longer gaps are skipped and need to be refetched.
    """
    window = Window.partitionBy(*PLACE, "index").orderBy("fecha")
    value = col("value")
    span = col("span")
    step = col("step")
    deltas_to_next = {
        "span": datediff(lead("fecha").over(window), "fecha"),
        "rise": lead(value).over(window) - value,
    }
    return (
        daily.select(*PLACE_DAY, posexplode(array(*measures)).alias("index", "value"))
        .dropna(subset="value")
        .withColumns(deltas_to_next)
        .filter(span.between(2, max_days + 1))
        .withColumn("step", explode(sequence(lit(1), span - 1)))
        .select(
            *PLACE,
            date_add("fecha", step).alias("fecha"),
            get(lit(list(measures)), col("index")).alias("measure"),
            (value + col("rise") * step / span).alias("value"),
        )
    )
