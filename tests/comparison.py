"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from molinete.queries.catalog import with_shared_ctes
from molinete.schemas import INPUT_TABLES
from molinete.sources.tables import get_table_path


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(get_table_path(data_dir, name))
            parquet_path = path / "*.parquet" if path.is_dir() else path
            scan = f"read_parquet('{parquet_path}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {scan}")
        return connection.sql(query).to_arrow_table()


def run_sql_to_pandas(data_dir: str, query: str):
    """Run a query with the shared CTEs and return a pandas DataFrame."""
    return run_sql(data_dir, with_shared_ctes(query)).to_pandas()


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order, with a 1e-9 float tolerance."""
    actual = _normalize_table(result.toArrow())
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_null_safe_equal(actual[name], expected[name]))
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: {actual.take(mismatches[:2]).to_pylist()} "
            f"instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones and sort rows by the non-float columns, then by the float columns."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _null_safe_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(left.is_null(), right.is_null()).to_numpy().astype(bool)
    if pa.types.is_floating(left.type):
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
        )
    return both_null | pc.equal(left, right).fill_null(False).to_numpy().astype(bool)
