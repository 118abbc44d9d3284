"""Intermediate tables, materialized to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from molinete.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(
        files.create_application_folder(spark, Path(tempfile.gettempdir()).as_uri())
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application ends."""
    return files.create_application_folder(spark, get_shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back to truncate lineage and avoid recomputation."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


def materialize_with_metric(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize the rows and evaluate one small aggregate over them in the same pass."""
    return _write_and_reload_with_metric(
        rows, aggregate, create_scratch_folder(rows.sparkSession)
    )


@contextmanager
def staged(rows: DataFrame, aggregate: Column) -> Iterator[tuple[DataFrame, Any]]:
    """Like `materialize_with_metric`, but clean up on exit so streams don't accumulate files."""
    with files.temporary_folder(
        rows.sparkSession, get_shared_folder(rows.sparkSession)
    ) as folder:
        yield _write_and_reload_with_metric(rows, aggregate, folder)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _write_and_reload_with_metric(
    rows: DataFrame, aggregate: Column, folder: str
) -> tuple[DataFrame, Any]:
    observation = Observation()
    materialized = _write_and_reload(
        rows.observe(observation, aggregate.alias("value")), folder
    )
    return materialized, observation.get["value"]
