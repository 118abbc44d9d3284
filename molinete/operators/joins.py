"""Helpers for size-aware broadcasts, null-safe joins and salted joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from molinete.operators.codebook import CODE, Codebook
from molinete.partitioning import (
    TASK_BYTES,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from molinete.sources.scratch import materialize

BROADCAST_SETTING = "spark.molinete.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_SALT_BUCKETS = 64

_FIELD_BYTES = 8
# Estimated size of one encoded row during a sort.
_ENCODED_ROW_BYTES = 64


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def uncompressed_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the uncompressed size of a flat-schema DataFrame."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    fixed_bytes = lit(_FIELD_BYTES * len(df.columns)).cast("bigint")
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in string_cols), fixed_bytes
    )
    return zeroifnull(F.sum(row_bytes))


def measure_bytes(df: DataFrame) -> int:
    """Compute the `uncompressed_bytes` of `df`. Triggers a scan."""
    return df.agg(uncompressed_bytes(df)).first()[0]


def is_broadcastable(df: DataFrame, n_bytes: int | None = None) -> bool:
    """Check if a flat-schema `df` fits the `broadcast_limit`. Scans it unless `n_bytes` is given."""
    if n_bytes is None:
        n_bytes = measure_bytes(df)
    return n_bytes <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to `df` if it passes `is_broadcastable`."""
    return broadcast(df) if is_broadcastable(df, n_bytes) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def suffix_collisions(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with their shared non-key columns suffixed `_x` and `_y`."""
    shared_cols = set(left.columns) & set(right.columns) - set(keys)
    return (
        left.withColumnsRenamed({name: f"{name}_x" for name in shared_cols}),
        right.withColumnsRenamed({name: f"{name}_y" for name in shared_cols}),
    )


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    is_materialized: bool = False,
) -> DataFrame:
    """Left-join a potentially skewed DataFrame to an aggregate with one row per key.

    Spark's skew join optimization requires both sides to come directly from a shuffle, which an
    aggregation's output does not. Materializing the summary fixes that and also gives Spark its
    actual size. The optimization does not apply to stateful streams, so streams use a broadcast or
    salted join. Set `is_materialized` to avoid materializing the summary again.
    """
    summary = summary if is_materialized else materialize(summary)
    if not df.isStreaming:
        return df.join(summary, list(keys), "left")
    if is_broadcastable(summary):
        return df.join(broadcast(summary), list(keys), "left")
    return salted_join(df, summary, keys, "left", is_hot=lit(True))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_hot: Column | None = None,
) -> DataFrame:
    """Perform an inner or left sort-merge join, salting keys to spread them across tasks.

    Each left row is assigned one salt bucket, and the right side is replicated to all buckets. If
    `is_hot`, a predicate on the keys, is given, only the keys that satisfy it are salted.
    """
    salted, replicated = _salt_and_replicate(left, right, is_hot)
    return salted.join(replicated.hint("merge"), [*keys, "_lane"], how).drop("_lane")


def salted_hash_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    partition_keys: Sequence[str],
    right_bytes: int,
    codebook: Codebook | None = None,
) -> DataFrame:
    """Like a left `salted_join`, but avoids sorting, and therefore spilling, the wide left rows.

    Each task builds a hash table from its partition of the right side. Hash tables cannot spill, so
    this falls back to a sort-merge join if any partition is too large. Rows with the same
    `partition_keys`, which determine `is_hot`, are colocated unless they are hot. Given a `codebook`
    that covers those keys, the left side is dictionary-encoded for the shuffle.
    """
    left_bytes = codebook.n_rows * _ENCODED_ROW_BYTES if codebook else 0
    n_partitions = estimate_num_partitions(
        left.sparkSession, left_bytes + 2 * right_bytes
    )
    n_buckets = when(is_hot, min(MAX_SALT_BUCKETS, n_partitions)).otherwise(1)
    all_salts = sequence(lit(0), n_buckets - 1)
    partition_id = pmod(
        F.hash(*partition_keys).cast("bigint") + pmod("_lane", n_buckets),
        lit(n_partitions),
    )

    def assign_partition(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_lane", salt)
            .withColumn("_task", partition_id.cast("int"))
            .drop("_lane")
        )

    def shuffle(df: DataFrame) -> DataFrame:
        return df.repartitionById(n_partitions, "_task")

    if codebook:
        # Regular codes each use a single salt bucket, so only hot codebook entries are replicated.
        encoded = codebook.encode(
            assign_partition(left, _salt_hot_codes(left, codebook))
        )
        entry_salts = when(codebook.is_hot, all_salts).otherwise(array(CODE))
        entries = assign_partition(
            codebook.entries.drop("n_rows"), explode(entry_salts)
        )
        probe_side = (
            shuffle(encoded)
            .join(shuffle(entries).hint("merge"), [CODE, "_task"], "left")
            .drop(CODE)
        )
    else:
        probe_side = shuffle(assign_partition(left, _salt(left)))
    replicated = assign_partition(right, explode(all_salts))
    partition_sizes = replicated.groupBy("_task").agg(
        uncompressed_bytes(right).alias("n_bytes")
    )
    fits_in_memory = partition_sizes.filter(col("n_bytes") > TASK_BYTES).isEmpty()
    build_side = shuffle(replicated).hint("shuffle_hash" if fits_in_memory else "merge")
    return probe_side.join(build_side, [*keys, "_task"], "left").drop("_task")


def _salt_hot_codes(df: DataFrame, codebook: Codebook) -> Column:
    return when(codebook.code.isin(list(codebook.hot_codes)), _salt(df)).otherwise(
        codebook.code
    )


def _salt(df: DataFrame) -> Column:
    # The partition ID spreads exact duplicates. Unlike a random salt, it is stable across retries.
    return F.hash(spark_partition_id(), *df.columns)


def _salt_and_replicate(
    left: DataFrame, right: DataFrame, is_hot: Column | None
) -> tuple[DataFrame, DataFrame]:
    if is_hot is None:
        n_buckets = lit(
            min(MAX_SALT_BUCKETS, 2 * get_shuffle_partitions(left.sparkSession))
        )
    else:
        n_buckets = when(is_hot, MAX_SALT_BUCKETS).otherwise(1)
    salted = left.withColumn(
        "_lane", when(n_buckets > 1, pmod(_salt(left), n_buckets)).otherwise(0)
    )
    replicated = right.withColumn("_lane", explode(sequence(lit(0), n_buckets - 1)))
    return salted, replicated
