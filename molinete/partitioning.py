"""Partitioning helpers for cases where Spark's size-based partition count would be too low."""

import math

from pyspark.sql import DataFrame, SparkSession

# Uncompressed bytes that one task can hold in a hash table, leaving memory headroom.
TASK_BYTES = 96 * 1024 * 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the partitions needed to fit `n_bytes` in memory, at least the shuffle default."""
    return max(get_shuffle_partitions(spark), math.ceil(n_bytes / TASK_BYTES))


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition round-robin or by `keys` before an expensive per-row operation."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
