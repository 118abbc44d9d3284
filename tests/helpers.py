"""Helpers for building small test DataFrames and inspecting results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from molinete.operators.ridership import clean_ridership
from molinete.schemas import RIDERSHIP_RAW


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def evaluate(spark: SparkSession, column_fn, values: list) -> list:
    """Apply a column function to a list of strings and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [result for (result,) in df.select(column_fn(df.value)).collect()]


def make_clean_ridership(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a cleaned ridership DataFrame from rows created by `odd_tables.make_ridership_row`."""
    return clean_ridership(spark.createDataFrame(rows, RIDERSHIP_RAW))


def get_data_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each data file under `folder`, to detect rewrites."""
    mtimes = {str(path): path.stat().st_mtime_ns for path in folder.rglob("part-*")}
    assert mtimes, f"nothing was written to {folder}"
    return mtimes


def read_folder_text(folder: Path) -> str:
    """Return the concatenated text of all data files under `folder`."""
    return "".join(
        path.read_bytes().decode() for path in sorted(folder.rglob("part-*"))
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily set Spark configs that the test session otherwise leaves at their defaults."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
