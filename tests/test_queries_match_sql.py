"""Tests that queries match their reference SQL, if any, on clean, edge-case and empty input."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from molinete.queries.catalog import all_queries, has_sql, load_reference_sql
from tests.comparison import assert_same_table, run_sql

QUERIES = all_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, name):
    def assert_matches_sql(data_dir):
        assert_same_table(
            QUERIES[name](spark, data_dir), run_sql(data_dir, load_reference_sql(name))
        )

    # Queries on tiny inputs spend most of their time waiting, so run the datasets concurrently.
    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_matches_sql, [small_dir, odd_dir, empty_dir]))


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_query_without_reference_sql_handles_empty_input(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    if name == "csv_scan_inferred":
        assert [column_stats.n_rows for column_stats in rows] == [0] * 10
    else:
        assert rows == []


def test_all_queries_are_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### `(\w+)`", docs, re.MULTILINE) == list(QUERIES)
