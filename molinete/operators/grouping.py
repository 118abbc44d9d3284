"""Aggregate large tables on high-cardinality keys, where nearly every row is its own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from molinete.operators.codebook import CODE, Codebook
from molinete.partitioning import estimate_num_partitions

# Estimated size of one encoded group in a hash table.
_GROUP_BYTES = 128


def group_high_cardinality(
    df: DataFrame, keys: Sequence[str], names: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `groupBy(keys).agg(aggregates)`, shuffling each row once with `names` encoded.

    `names` are the key columns with long, repeated values. Building their codebook takes a scan.
    """
    codebook = Codebook.of(df, names)
    other_keys = [key for key in keys if key not in names]
    regular_groups, hot_groups = map(
        codebook.decode, group_encoded(df, codebook, other_keys, *aggregates)
    )
    return regular_groups.union(hot_groups).select(
        *keys, *regular_groups.drop(*keys).columns
    )


def group_encoded(
    df: DataFrame, codebook: Codebook, keys: Sequence[str], *aggregates: Column
) -> list[DataFrame]:
    """Aggregate by code and `keys`, returning one DataFrame for regular codes and one for hot codes.

    Spark's partial aggregation before the shuffle saves nothing on high-cardinality keys and spills
    to disk. Instead, rows are first repartitioned by code into enough partitions to fit in memory.
    Only rows with hot codes are partially aggregated first, and then shuffled by all keys.
    """
    encoded = codebook.encode(df)
    n_partitions = estimate_num_partitions(
        df.sparkSession, codebook.n_rows * _GROUP_BYTES
    )
    subsets = encoded.filter(~codebook.is_hot).repartition(
        n_partitions, CODE
    ), encoded.filter(codebook.is_hot)
    return [subset.groupBy(CODE, *keys).agg(*aggregates) for subset in subsets]
