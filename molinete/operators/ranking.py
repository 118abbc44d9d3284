"""Exact ranks within groups that may be too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum

from molinete.operators.joins import join_null_safe

# Buckets are about 0.4% wide, so fewer than 23,000 of them cover all 64-bit integers.
_BUCKETS_PER_LOG_UNIT = 256


def rank_values(counts_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add a `below` column with the total `weight` of all smaller values in each row's group.

    `counts_df` must have one row per group and non-null `value`. Values are split into logarithmic
    buckets that are sorted independently, and only the bucket totals are accumulated per group.
    """
    value = col("value").cast("double")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    bucketed_df = counts_df.withColumn("_band", bucket)
    bucket_keys = [*group_keys, "_band"]

    def sum_preceding_weights(partition_keys: Sequence[str], order_by: str) -> Column:
        return F.sum("weight").over(
            Window.partitionBy(*partition_keys).orderBy(order_by)
        ) - col("weight")

    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.sum("weight").alias("weight"))
        .select(
            *bucket_keys, sum_preceding_weights(group_keys, "_band").alias("_offset")
        )
    )
    return join_null_safe(bucketed_df, offsets_df, bucket_keys).select(
        *counts_df.columns,
        (col("_offset") + sum_preceding_weights(bucket_keys, "value")).alias("below")
    )
