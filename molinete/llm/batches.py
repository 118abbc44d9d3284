"""Run Python functions on executors over Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from molinete.partitioning import repartition_for_parallelism

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024
_OUTPUT_BATCH_ROWS = 512
_HELD_BYTES = 48 * 1024 * 1024


def chunked(values: Iterable, size: int) -> Iterator[list]:
    """Yield the values in lists of at most `size` items."""
    iterator = iter(values)
    while chunk := list(islice(iterator, size)):
        yield chunk


def map_batches(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Call `mapInArrow` with a batch size limit suited to long texts."""
    _limit_batch_size(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer batches in compressed form, flushing at the size limit or the end of the input.

    A worker that produces output faster than it receives input keeps both directions of its socket
    full, and a packet dropped by the kernel in that state can hang the task indefinitely.
    """
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    buffers, buffered_bytes = [], 0
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        buffers.append(sink.getvalue())
        buffered_bytes += buffers[-1].size
        if buffered_bytes >= _HELD_BYTES:
            yield from _decompress_batches(buffers)
            buffered_bytes = 0
    yield from _decompress_batches(buffers)


def release_memory() -> None:
    """Return unused Arrow memory to the OS, as a reused worker would retain it between tasks."""
    pa.default_memory_pool().release_unused()


def _decompress_batches(buffers: list[pa.Buffer]) -> Iterator[pa.RecordBatch]:
    while buffers:
        yield from pa.ipc.open_stream(buffers.pop(0))
    release_memory()


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows as dicts through a function that yields dicts."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = function(row for batch in batches for row in batch.to_pylist())
        for chunk in chunked(results, _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(rows, process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[list[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Group rows by `key` and apply a function to each group. The caller must bound group sizes.

    Unlike `applyInArrow` this sends many groups in one batch, which matters when most are tiny.
    """

    def process_groups(sorted_rows: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(sorted_rows, itemgetter(key)):
            yield from function(list(group))

    return map_rows(
        repartition_for_parallelism(rows, key).sortWithinPartitions(key),
        process_groups,
        schema,
    )


def make_udf(
    spark: SparkSession, function: Callable, returns: str
) -> Callable[..., Column]:
    """Wrap a scalar Python function in an Arrow UDF."""
    _limit_batch_size(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(function, *(column.to_pylist() for column in columns)), arrow_type
        )

    return arrow_udf(apply, returns)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless configured, as batches grow tenfold as Python objects."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
