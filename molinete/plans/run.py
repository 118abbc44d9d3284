"""Directory layout and progress tracking for a job run.

<output>/landing/                      raw source data, shared by all jobs and runs
<output>/runs/<job>/run_tag=<tag>/     the run's extracts, incident logs and metadata
<output>/final/<job>/run_tag=<tag>/    the run's published output
"""

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from molinete.operators.joins import uncompressed_bytes
from molinete.plans.inputs import Inputs
from molinete.sources import files
from molinete.sources.csv_files import (
    read_csv,
    get_tag_folder,
    write_compressed_csv,
    write_tagged,
)
from molinete.sources.reports import log_incidents

log = logging.getLogger(__name__)

_RUN_METADATA_FILE = "run.json"
_STAGE_MARKER_FILE = "_STAGE"


class JobResult(NamedTuple):
    """A job's published rows, read back from storage, and its run report."""

    rows: DataFrame
    report: dict[str, object]


class MissingExtractError(RuntimeError):
    """Raised when a stage starts before an upstream stage has completed."""


class Run:
    """A single run of a job, identified by a run date or tag.

    If the previous run with this tag did not finish and had the same `settings`, this run resumes
    it and reuses its completed extracts. Otherwise every extract is rebuilt.
    """

    def __init__(
        self, inputs: Inputs, output_dir: str, job: str, tag: str, **settings: object
    ) -> None:
        self.inputs = inputs
        self.spark = inputs.spark
        self.report: dict[str, object] = {}
        self._output_dir = output_dir
        self._job, self._tag = job, tag
        self._folder = get_tag_folder(f"{output_dir}/runs/{job}", tag)
        self._stages: dict[str, dict] = {}
        self._settings = {name: str(value) for name, value in settings.items()}
        self._settings["input"] = inputs.data_dir

        last_run = self._read_record(_RUN_METADATA_FILE)
        should_resume = (
            last_run.get("settings") == self._settings and not last_run["finished"]
        )
        self._attempt = last_run["attempt"] if should_resume else uuid4().hex
        self._write_run_record(finished=False)

    def landing(self, name: str) -> str:
        """Return the landing directory for the named source."""
        return f"{self._output_dir}/landing/{name}"

    def extract(
        self, name: str, build: Callable[[], DataFrame], csv: bool = False
    ) -> DataFrame:
        """Return an extract, writing it as Parquet or CSV with a header if this run has not yet."""
        metadata = self._read_record(f"{name}/{_STAGE_MARKER_FILE}")
        reused = metadata.get("attempt") == self._attempt
        if reused:
            log.info("Keeping the finished extract %s", name)
        else:
            metadata = self._write_extract(name, build, csv)
        self._stages[name] = {
            "rows": metadata["rows"],
            "seconds": metadata["seconds"],
            "kept": reused,
        }
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read the latest completed extract with this name and run tag, using its saved schema."""
        metadata = self._finished(name)
        path = f"{self._folder}/{name}"
        schema = StructType.fromJson(metadata["schema"])
        if metadata["csv"]:
            return read_csv(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)

    def size(self, name: str) -> int:
        """Return the `uncompressed_bytes` of a completed extract, measured at write time."""
        return self._finished(name)["bytes"]

    def note(self, name: str, value: object) -> None:
        """Log a small value at INFO level and add it to the report."""
        log.info("%s: %s", name, value)
        self.report[name] = value

    def warn(self, name: str, value: object) -> None:
        """Log a small value at WARNING level and add it to the report."""
        log.warning("%s: %s", name, value)
        self.report[name] = value

    def incidents(self, name: str, df: DataFrame) -> None:
        """Log every row as an incident and add the count to the report."""
        self.report[name] = log_incidents(df, f"{self._folder}/incidents/{name}")

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the job's output for this run tag and read it back."""
        return write_tagged(df, _result_folder(self._output_dir, self._job), self._tag)

    def finish(self, df: DataFrame) -> JobResult:
        """Mark the run as complete and save its report and stage metrics."""
        self._write_run_record(finished=True)
        return JobResult(df, self.report)

    def _write_extract(
        self, name: str, build: Callable[[], DataFrame], csv: bool
    ) -> dict:
        start_time = time.monotonic()
        path = f"{self._folder}/{name}"
        metrics = Observation()
        df = build()
        observed = df.observe(
            metrics, count("*").alias("rows"), uncompressed_bytes(df).alias("bytes")
        )
        if csv:
            write_compressed_csv(observed, path)
        else:
            observed.write.mode("overwrite").parquet(path, compression="zstd")
        seconds = round(time.monotonic() - start_time, 1)
        log.info("Wrote %d rows to %s in %s s", metrics.get["rows"], path, seconds)
        metadata = {
            "schema": df.schema.jsonValue(),
            "csv": csv,
            "seconds": seconds,
            **metrics.get,
        }
        self._write_record(f"{name}/{_STAGE_MARKER_FILE}", **metadata)
        return metadata

    def _finished(self, name: str) -> dict:
        metadata = self._read_record(f"{name}/{_STAGE_MARKER_FILE}")
        if not metadata:
            raise MissingExtractError(
                f"there is no finished extract {name!r} in {self._folder}"
            )
        return metadata

    def _write_run_record(self, finished: bool) -> None:
        run_state = {
            "finished": finished,
            "stages": self._stages,
            "report": self.report,
        }
        self._write_record(_RUN_METADATA_FILE, settings=self._settings, **run_state)

    def _write_record(self, path: str, **fields: object) -> None:
        record = {"attempt": self._attempt, **fields}
        files.write_json_record(self.spark, f"{self._folder}/{path}", record)

    def _read_record(self, path: str) -> dict:
        return files.read_json_record(self.spark, f"{self._folder}/{path}")


def read_published(
    spark: SparkSession, output_dir: str, job: str, tag: str, schema: StructType
) -> DataFrame:
    """Read a job's currently published output for the given run tag."""
    return read_csv(spark, get_tag_folder(_result_folder(output_dir, job), tag), schema)


def _result_folder(output_dir: str, job: str) -> str:
    return f"{output_dir}/final/{job}"


def run_concurrently(run: Run, *stages: Callable[[Run], object]) -> list:
    """Run independent stages concurrently and return their results in order."""
    thread_targets = [inheritable_thread_target(run.spark)(stage) for stage in stages]
    with ThreadPoolExecutor(len(stages)) as pool:
        futures = [pool.submit(target, run) for target in thread_targets]
    return [future.result() for future in futures]
