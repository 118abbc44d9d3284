"""Shared runner and exactly-once sinks for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from molinete.sources.upserts import UpsertTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming query and the table it maintains in `output_dir`.

    Offsets and state are checkpointed there too, so a job restarted on the same directory
    resumes without losing or duplicating rows. `result()` returns the table's current contents.
    """

    writer: DataStreamWriter
    output_dir: str
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start a long-running query with `every` as its processing-time trigger interval."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.writer.option(
            "checkpointLocation", f"{self.output_dir}/checkpoint"
        )
        return writer.trigger(**trigger).start()


def create_append_job(df: DataFrame, output_dir: str) -> StreamJob:
    """Create a job that appends a streaming DataFrame to a Parquet table."""
    folder = f"{output_dir}/table"
    reader = df.sparkSession.read.schema(df.schema)
    writer = df.writeStream.format("parquet").option("path", folder)
    return StreamJob(writer, output_dir, lambda: reader.parquet(folder))


def create_upsert_job(
    aggregated: DataFrame, output_dir: str, keys: Sequence[str]
) -> StreamJob:
    """Create a job that upserts a streaming aggregation into a table with one row per key."""
    table = UpsertTable(
        aggregated.sparkSession, f"{output_dir}/table", aggregated.schema, keys
    )
    writer = aggregated.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamJob(writer, output_dir, table.read)
