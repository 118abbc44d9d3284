"""Materialize corpus-sized intermediate tables in the cluster's shared scratch directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
)

from molinete.operators.joins import broadcast_limit
from molinete.partitioning import get_shuffle_partitions
from molinete.sources.scratch import (
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)

_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_HASHED_ROW_BYTES = 48


def store(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and read it back. The result survives executor loss."""
    with _apply_write_settings(df.sparkSession):
        return materialize(df)


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and evaluate one small aggregate in the same pass."""
    with _apply_write_settings(df.sparkSession):
        return materialize_with_metric(df, aggregate)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` bucketed by `key`, so joins and aggregations on that key avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"molinete_{uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(get_shuffle_partitions(spark), key)
    with _apply_write_settings(spark):
        writer.saveAsTable(table_name, path=create_scratch_folder(spark))
    bucketed = spark.table(table_name)
    # Safe to drop: the files and buckets are already resolved, and external table data is retained.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize one side of a join, with a broadcast hint if it fits within `broadcast_limit`.

    A larger side is shuffled. Because it is read directly from files, Spark can split skewed keys.
    """
    materialized, is_broadcastable = materialize_and_check_size(df)
    return broadcast(materialized) if is_broadcastable else materialized


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether its estimated size fits `broadcast_limit`."""
    row_bytes = octet_length(to_json(struct("*"))) + _HASHED_ROW_BYTES
    materialized, n_bytes = materialize_with_aggregate(df, F.sum(row_bytes))
    return materialized, (n_bytes or 0) <= broadcast_limit(df.sparkSession)


def with_index(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add a zero-based `index` column in the given order, using a distributed sort."""
    with_ids = df.orderBy(*order_by).select(
        "*",
        spark_partition_id().alias("_part"),
        monotonically_increasing_id().alias("_label"),
    )
    ordered = store(with_ids)
    partition_stats = ordered.groupBy("_part").agg(
        count("*").alias("n"), F.min("_label").alias("first")
    )
    # There is only one row per shuffle partition, so a global window and a broadcast are safe.
    preceding_rows = F.sum("n").over(Window.orderBy("_part")) - col("n")
    offsets = partition_stats.select(
        "_part", (preceding_rows - col("first")).alias("_shift")
    )
    index = col("_label") + col("_shift")
    return ordered.join(broadcast(offsets), "_part").select(
        *df.columns, index.alias("index")
    )


@contextmanager
def _apply_write_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any write settings that are not already configured on the session."""
    unset_keys = [key for key in _WRITE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _WRITE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
