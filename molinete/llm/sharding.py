"""Partition a corpus into shards of nearly equal byte size, keeping identical texts together.

Identical texts form a group, and groups are sorted by digest, which also randomizes corpus order.
Each shard is a contiguous key range, chosen to minimize the largest shard: a binary search finds
the smallest capacity at which greedy packing needs no extra shard.

The search avoids collecting all groups. It starts from the corpus total and assumes each digest
range can be split at any point, which can only lower the capacity. The few ranges that contain a
shard boundary are then refined until every boundary lies between known groups. The resulting
capacity is both a lower bound and feasible, so it is optimal.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    count,
    crc32,
    get,
    left,
    lit,
    octet_length,
    substring,
    when,
)

from molinete.llm.storage import store, with_index
from molinete.llm.text import DIGEST_BYTES, digest, text_or_empty

PAGE_GROUPS = 2048


class _KeyRange(NamedTuple):
    """Totals for the groups whose keys share a prefix of `depth` hexadecimal digits."""

    first_key: str
    depth: int
    size: int
    n_rows: int
    n_groups: int


@dataclass(frozen=True)
class ShardPlan:
    """Shard boundaries (the first key of each shard after shard 0) and each shard's row offset."""

    cuts: list[str]
    rows_before: list[int]

    def shard_of(self, key: Column) -> Column:
        """Find a key's shard by binary search over the boundaries."""
        boundaries = lit(self.cuts).cast("array<string>")
        steps = lit([2**bit for bit in range(len(self.cuts).bit_length(), -1, -1)])

        def advance(shard: Column, step: Column) -> Column:
            return when(
                get(boundaries, shard + step - 1) <= key, shard + step
            ).otherwise(shard)

        return aggregate(steps, lit(0), advance)


def assign_shards(
    docs: DataFrame, n_shards: int, page_groups: int = PAGE_GROUPS
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `text_crc32`, `shard` and zero-based `slot` in the shard.

    A row's size is its text's UTF-8 length plus one separator byte; null text is treated as empty.
    Identical texts get consecutive slots ordered by id, nulls last, and each duplicate row gets its
    own slot. A group that exceeds the capacity gets a dedicated shard. With few groups, trailing
    shards stay empty.
    """
    indexed = with_index(
        store(_compute_row_sizes(docs)), "key", asc_nulls_last("doc_id")
    )
    plan = plan_shards(indexed, n_shards, page_groups)
    slot = col("index") - lit(plan.rows_before)[col("shard")]
    sharded = indexed.withColumn("shard", plan.shard_of(col("key")))
    return sharded.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write full rows to new `path/shard=N` partitions, with file names sorting in slot order.

    A shard can be written by multiple tasks. An existing `shard` column is replaced.
    """
    plan = plan_shards(_compute_row_sizes(docs), n_shards)
    sharded = docs.withColumn("shard", plan.shard_of(_group_key()))
    ordered = sharded.orderBy("shard", _group_key(), asc_nulls_last("doc_id"))
    ordered.write.partitionBy("shard").parquet(path)


def plan_shards(
    df: DataFrame, n_shards: int, page_groups: int = PAGE_GROUPS
) -> ShardPlan:
    """Compute minimax shard boundaries for rows with a `size` and a hexadecimal group `key`.

    Each refinement pass collects at most `page_groups` or 256 aggregate rows per boundary.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    totals = df.groupBy("key").agg(
        F.sum("size").alias("size"), count("*").alias("n_rows")
    )
    groups = store(totals)
    ranges = _aggregate_by_prefix(groups, lit(0))
    while True:
        boundaries = _find_minimax_boundaries(ranges, n_shards)
        unresolved = {ranges[i] for i in boundaries if ranges[i].n_groups > 1}
        if not unresolved:
            break
        subranges = _aggregate_by_prefix(
            groups, _refined_prefix_length(unresolved, page_groups)
        )
        ranges = sorted({*ranges, *subranges} - unresolved)
    row_offsets = [0, *accumulate(key_range.n_rows for key_range in ranges)]
    return ShardPlan(
        [ranges[i].first_key for i in boundaries],
        [row_offsets[i] for i in [0, *boundaries]],
    )


def _group_key() -> Column:
    return F.hex(digest(text_or_empty()))


def _compute_row_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        _group_key().alias("key"),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )


def _aggregate_by_prefix(groups: DataFrame, prefix_length: Column) -> list[_KeyRange]:
    """Collect totals by key prefix, skipping groups whose `prefix_length` is null."""
    selected = groups.withColumn("depth", prefix_length).dropna(subset="depth")
    totals = selected.groupBy(left("key", "depth").alias("prefix")).agg(
        F.min("key"), F.min("depth"), F.sum("size"), F.sum("n_rows"), count("*")
    )
    return [_KeyRange(*row) for row in totals.drop("prefix").collect()]


def _refined_prefix_length(ranges: set[_KeyRange], page_groups: int) -> Column:
    """Return the prefix length that splits small ranges into groups and large ones 256 ways."""
    prefixes_by_depth = defaultdict(list)
    for key_range in ranges:
        next_depth = (
            2 * DIGEST_BYTES
            if key_range.n_groups <= page_groups
            else key_range.depth + 2
        )
        prefixes_by_depth[key_range.depth, next_depth].append(
            key_range.first_key[: key_range.depth]
        )
    cases = [
        when(substring("key", 1, depth).isin(prefixes), next_depth)
        for (depth, next_depth), prefixes in prefixes_by_depth.items()
    ]
    return coalesce(*cases)


def _find_minimax_boundaries(ranges: list[_KeyRange], n_shards: int) -> list[int]:
    """Return the first range index of each shard after shard 0, at minimum feasible capacity."""
    offsets = [0, *accumulate(key_range.size for key_range in ranges)]

    def try_pack(capacity: int) -> list[int] | None:
        return _find_greedy_boundaries(ranges, offsets, capacity, n_shards)

    return try_pack(
        bisect_left(
            range(offsets[-1]), True, key=lambda size: try_pack(size) is not None
        )
    )


def _find_greedy_boundaries(
    ranges: list[_KeyRange], offsets: list[int], capacity: int, n_shards: int
) -> list[int] | None:
    """Pack shards greedily and return their boundaries, or None if `n_shards` is too few."""
    boundaries = []
    packed_bytes = 0
    total_bytes = offsets[-1]
    for _ in range(n_shards):
        if packed_bytes + capacity >= total_bytes:
            return boundaries
        boundary = bisect_right(offsets, packed_bytes + capacity) - 1
        if ranges[boundary].n_groups > 1:
            packed_bytes += capacity
        else:
            if offsets[boundary] == packed_bytes:
                boundary += 1
            packed_bytes = offsets[boundary]
        if packed_bytes == total_bytes:
            return boundaries
        boundaries.append(boundary)
    return None
