"""Tests for shard assignment against the exact optimum computed by dynamic programming."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from molinete.llm.sharding import assign_shards, write_shards
from tests.helpers import session_settings
from tests.llm.corpora import make_corpus, make_edge_case_rows, make_random_text


def compute_optimal_capacity(rows, n_shards):
    group_sizes = Counter()
    for _, text in rows:
        group_sizes[hashlib.sha256((text or "").encode()).digest()] += (
            len((text or "").encode()) + 1
        )
    prefix_sums = [0, *accumulate(size for _, size in sorted(group_sizes.items()))]

    @cache
    def get_min_capacity(n_groups, shards_left):
        if shards_left == 1 or n_groups == 0:
            return prefix_sums[n_groups]
        return min(
            max(
                get_min_capacity(i, shards_left - 1),
                prefix_sums[n_groups] - prefix_sums[i],
            )
            for i in range(n_groups)
        )

    return get_min_capacity(len(group_sizes), n_shards)


def make_random_rows(seed, n_rows=500):
    rng = random.Random(seed)
    texts = [
        make_random_text(rng, int(rng.paretovariate(1.5) * 5)) for _ in range(n_rows)
    ]
    return [(i, rng.choice(texts)) for i in range(n_rows)]


def validate_and_get_shard_sizes(assignments, rows):
    """Assert slots are contiguous and duplicates share a shard; return sorted shard sizes in bytes."""
    expected = [
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()))
        for i, t in rows
    ]
    assert Counter(row[:3] for row in assignments) == Counter(expected)
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    shard_sizes = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    return sorted(shard_sizes.values())


@pytest.mark.parametrize(
    ("n_shards", "page_groups"), [(1, 2048), (16, 2048), (7, 1), (16, 3)]
)
def test_minimizes_largest_shard_size(spark, n_shards, page_groups):
    rows = make_random_rows(n_shards)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments = assign_shards(
            make_corpus(spark, rows), n_shards, page_groups
        ).collect()
    shard_sizes = validate_and_get_shard_sizes(assignments, rows)
    assert len(shard_sizes) <= n_shards and shard_sizes[-1] == compute_optimal_capacity(
        rows, n_shards
    )


def test_isolates_skewed_group_and_balances_remaining_shards(spark):
    rng = random.Random(0)
    rows = [
        (i, "copied " * 50 if i % 3 == 0 else make_random_text(rng, 10))
        for i in range(900)
    ]
    shard_sizes = validate_and_get_shard_sizes(
        assign_shards(make_corpus(spark, rows), 16, page_groups=8).collect(), rows
    )
    assert shard_sizes[-1] == 300 * 351
    assert len(shard_sizes) == 16 and shard_sizes[-2] < sum(shard_sizes[:-1]) / 13


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], make_edge_case_rows()], ids=["empty", "one", "odd"]
)
def test_handles_edge_case_inputs(spark, rows):
    shard_sizes = validate_and_get_shard_sizes(
        assign_shards(make_corpus(spark, rows), 16).collect(), rows
    )
    assert max(shard_sizes, default=0) == compute_optimal_capacity(rows, 16)


def test_writes_rows_in_slot_order(spark, tmp_path):
    docs_df = make_corpus(spark, make_random_rows(0, 200))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(docs_df, 3, str(tmp_path / "shards"))
    written_rows = [
        (int(path.parent.name.removeprefix("shard=")), doc_id)
        for path in sorted(tmp_path.glob("shards/*/part-*"))
        for doc_id in pq.ParquetFile(path).read()["doc_id"].to_pylist()
    ]
    assignments_df = assign_shards(docs_df, 3).orderBy("shard", "slot")
    assert written_rows == [(row.shard, row.doc_id) for row in assignments_df.collect()]
