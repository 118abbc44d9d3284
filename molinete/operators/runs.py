"""Maximal ranges of consecutive calendar days (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_sub


def find_consecutive_day_ranges(
    daily_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return keys, start_date, end_date, n_days and `aggregates` per key and consecutive-day range.

    `daily_df` must be unique on `keys` and `fecha`, which also limits each window partition to one
    row per calendar day.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("fecha"))
    return (
        daily_df.withColumn("_run", date_sub("fecha", row_number))
        .groupBy(*keys, "_run")
        .agg(
            F.min("fecha").alias("start_date"),
            F.max("fecha").alias("end_date"),
            count("*").cast("int").alias("n_days"),
            *aggregates,
        )
        .drop("_run")
    )
