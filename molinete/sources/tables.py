"""Readers for the input tables, each stored as a Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from molinete.schemas import INPUT_TABLES


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(get_table_path(data_dir, name))


def read_table_inferred(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for validation jobs."""
    return spark.read.parquet(get_table_path(data_dir, name))
