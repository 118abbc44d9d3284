"""Weather effects on demand, from cleaned ridership, cleaned stored weather and holidays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    get,
    isnotnull,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    try_multiply,
    unix_date,
    when,
)

from molinete.functions.dates import is_weekend, iso_weekday, truncate_to_month
from molinete.functions.numbers import safe_ratio, sum_or_zero
from molinete.operators.holidays import flag_holidays
from molinete.operators.runs import find_consecutive_day_ranges
from molinete.operators.totals import (
    combine_daily_trips_and_weather,
    daily_trips_with_weather,
)
from molinete.schemas import MEASURES, PLACE, PLACE_DAY

WET_DAY_MM = 1
HEAVY_RAIN_MM = 10
TEMPERATURE_BAND_WIDTH = 5
PEAK_RATIO = 1.5
DROP_RATIO = 0.5

_MIN_CORRELATION_DAYS = 3


def _filter_working_days(daily_trips: DataFrame, holidays: DataFrame) -> DataFrame:
    return daily_trips.filter(~is_weekend("fecha")).join(holidays, "fecha", "left_anti")


def aggregate_demand_by_weather_band(
    ridership: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Aggregate place-days and trips by province, holiday flag, temperature band and rain band."""
    precip = col("precip")
    temp_band = try_multiply(
        floor(col("tmax") / TEMPERATURE_BAND_WIDTH), lit(TEMPERATURE_BAND_WIDTH)
    )
    rain_band = (
        when(precip < WET_DAY_MM, "dry")
        .when(precip < HEAVY_RAIN_MM, "light")
        .when(precip.isNotNull(), "heavy")
    )
    return (
        flag_holidays(
            daily_trips_with_weather(ridership, weather, ["tmax", "precip"]), holidays
        )
        .withColumns({"temp_band": temp_band.try_cast("int"), "rain_band": rain_band})
        .groupBy("provincia", "is_feriado", "temp_band", "rain_band")
        .agg(count("*").alias("place_days"), F.sum("trips").alias("trips"))
        .withColumn("mean_trips", col("trips") / col("place_days"))
    )


def compute_rain_effect(
    ridership: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compare each place's trips on wet working days with a same-month dry-day baseline."""
    is_wet = col("precip") >= WET_DAY_MM
    return (
        _filter_working_days(
            daily_trips_with_weather(ridership, weather, ["precip"]), holidays
        )
        .groupBy(*PLACE, truncate_to_month("fecha"))
        .agg(
            count_if(is_wet).alias("wet_days"),
            F.sum(when(is_wet, col("trips"))).alias("wet_trips"),
            avg(when(~is_wet, col("trips"))).alias("dry_mean"),
        )
        .filter((col("wet_days") > 0) & isnotnull("dry_mean"))
        .groupBy(*PLACE)
        .agg(
            F.sum("wet_days").cast("int").alias("wet_days"),
            F.sum("wet_trips").alias("wet_trips"),
            F.sum(col("wet_days") * col("dry_mean")).alias("expected_trips"),
        )
        .withColumn("ratio", safe_ratio(col("wet_trips"), col("expected_trips")))
    )


def compute_weather_demand_correlation(
    ridership: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of each weather measure with working-day trips, per place."""

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    is_defined = (
        (count("*") >= _MIN_CORRELATION_DAYS)
        & has_variance("trips")
        & has_variance("value")
    )
    # Spark's built-in corr raises on a constant column, even in a branch that is not taken.
    stddev_product = stddev_pop("trips") * stddev_pop("value")
    pearson = try_divide(covar_pop("trips", "value"), stddev_product)
    return (
        _filter_working_days(daily_trips_with_weather(ridership, weather), holidays)
        .select(*PLACE, "trips", posexplode(array(*MEASURES)).alias("index", "value"))
        .dropna(subset="value")
        .groupBy(*PLACE, get(lit(MEASURES), col("index")).alias("measure"))
        .agg(
            count("*").cast("int").alias("n_days"),
            when(is_defined, pearson).alias("correlation"),
        )
    )


def flag_anomalous_days(daily_trips: DataFrame) -> DataFrame:
    """Add `usual` (median trips per place and weekday) and `kind` ('peak', 'drop' or null)."""
    trips, baseline = col("trips"), col("usual")
    anomaly_type = when(trips >= PEAK_RATIO * baseline, "peak").when(
        trips <= DROP_RATIO * baseline, "drop"
    )
    median = F.median("trips").over(Window.partitionBy(*PLACE, iso_weekday("fecha")))
    return daily_trips.withColumn("usual", median).withColumn(
        "kind", when(baseline > 0, anomaly_type)
    )


def find_demand_anomalies(
    ridership: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return each place's days of unusually high or low demand, with weather and holiday flag."""
    daily_trips = daily_trips_with_weather(ridership, weather, ["tmax", "precip"])
    return flag_holidays(
        flag_anomalous_days(daily_trips).dropna(subset="kind"), holidays
    ).select(*PLACE_DAY, "kind", "trips", "usual", "tmax", "precip", "is_feriado")


def heat_spell_demand(
    ridership: DataFrame, weather: DataFrame, min_tmax: float = 30.0, min_days: int = 3
) -> DataFrame:
    """Compare each place's trips during heat waves with the same days a week earlier."""
    previous_week_window = (
        Window.partitionBy(*PLACE).orderBy(unix_date("fecha")).rangeBetween(-7, -7)
    )
    has_both_counts = isnotnull("trips") & isnotnull("earlier")
    hot_days = (
        combine_daily_trips_and_weather(ridership, weather, ["tmax"])
        .withColumn("earlier", F.max("trips").over(previous_week_window))
        .filter(col("tmax") >= min_tmax)
    )
    hot_periods = find_consecutive_day_ranges(
        hot_days,
        PLACE,
        F.max("tmax").alias("peak_tmax"),
        count_if(has_both_counts).cast("int").alias("paired_days"),
        sum_or_zero(when(has_both_counts, col("trips"))).alias("trips"),
        sum_or_zero(when(has_both_counts, col("earlier"))).alias("trips_week_before"),
    )
    return hot_periods.filter(col("n_days") >= min_days).drop("n_days")
