"""Bitmap aggregation of the distinct days on which each key occurs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    date_from_unix_date,
    flatten,
    getbit,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    unix_date,
)

_DAYS_PER_BITMAP = 64


def collect_distinct_days(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect each key's distinct non-null `fecha` into a sorted `days` array, and sum `sum_cols`.

    Days are packed into 64-bit bitmaps, which shuffles far less data than one row per day.
    """
    epoch_day = unix_date("fecha")
    offset = pmod(epoch_day, lit(_DAYS_PER_BITMAP))
    day_mask = call_function("shiftleft", lit(1).cast("bigint"), offset)
    totals = [F.sum(name).alias(name) for name in sum_cols]
    bitmaps = df.groupBy(*keys, (epoch_day - offset).alias("block")).agg(
        bit_or(day_mask).alias("bits"), *totals
    )
    offsets = sequence(lit(0), lit(_DAYS_PER_BITMAP - 1))
    present_offsets = F.filter(offsets, lambda day: getbit("bits", day) == 1)
    days = transform(
        present_offsets, lambda day: date_from_unix_date(col("block") + day)
    )
    return (
        bitmaps.dropna(subset="bits")
        .groupBy(*keys)
        .agg(sort_array(flatten(collect_list(days))).alias("days"), *totals)
    )
