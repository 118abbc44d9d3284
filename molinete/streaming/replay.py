"""Replay a stored table as a stream of bounded micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from molinete.schemas import INPUT_TABLES
from molinete.sources import files
from molinete.sources.landing import (
    DEFAULT_BATCHES,
    land_if_absent,
    create_stream_reader,
)
from molinete.sources.tables import read_table, get_table_path

_MAX_ROWS_PER_FILE = 125_000


class ReplacedTableError(RuntimeError):
    """Raised when a stream's source table was replaced, so new rows can no longer be identified."""


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream an input table with its declared schema, in roughly `n_batches` or more micro-batches.

    A folder is monitored in place, and each file added to it is read once. Spark cannot stream a
    single file, so it is split into smaller files in `work_dir`. Single-file tables cannot grow: if
    the file has changed on restart, this raises `ReplacedTableError` rather than miss new rows.
    """
    path = get_table_path(data_dir, name)
    signature = files.get_file_signature(spark, path)
    metadata = files.get_or_create_json_record(
        spark, f"{work_dir}/replay/{name}.json", {"file": signature}
    )
    if metadata["file"] != signature:
        raise ReplacedTableError(
            f"{path} was replaced; a table that grows must be a folder"
        )
    if signature:
        path = f"{work_dir}/replay/{name}"
        df = read_table(spark, data_dir, name)
        land_if_absent(spark, path, lambda: _split_into_files(df, path, n_batches))
    return (
        create_stream_reader(spark, path, n_batches)
        .schema(INPUT_TABLES[name])
        .parquet(path)
    )


def _split_into_files(df: DataFrame, folder: str, n_batches: int) -> None:
    rows_per_file = min(math.ceil(df.count() / n_batches), _MAX_ROWS_PER_FILE)
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
        folder
    )
