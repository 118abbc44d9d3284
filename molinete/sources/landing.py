"""Landing zone for raw copies of source data, written once and then reused."""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from molinete.functions.csv_text import text_digest
from molinete.functions.responses import is_valid_array_response
from molinete.partitioning import repartition_for_parallelism
from molinete.schemas import HOLIDAY_RECORD, INT, LONG, RIDERSHIP_RAW, TEXT, struct
from molinete.sources import files
from molinete.sources.csv_files import read_csv_by_name, write_compressed_csv
from molinete.sources.json_files import read_json_arrays
from molinete.sources.scratch import staged

log = logging.getLogger(__name__)

DEFAULT_BATCHES = 3
MAX_BATCH_BYTES = 1 << 40

_WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}
_MANIFEST_SCHEMA = struct(file_id=LONG, batch=INT, digest=TEXT)
# By default Spark skips files over a week older than the newest, which can include moved files.
_MAX_FILE_AGE = "365000d"


def create_stream_reader(
    spark: SparkSession, folder: str, num_batches: int = DEFAULT_BATCHES
) -> DataStreamReader:
    """Create a stream reader that reads current files of any age in about `num_batches` batches."""
    bytes_per_batch = math.ceil(
        1.1 * files.get_total_bytes(spark, folder) / num_batches
    )
    max_bytes = min(bytes_per_batch or MAX_BATCH_BYTES, MAX_BATCH_BYTES)
    return spark.readStream.options(
        maxBytesPerTrigger=max_bytes, maxFileAge=_MAX_FILE_AGE
    )


def land_if_absent(spark: SparkSession, folder: str, write: Callable[[], None]) -> bool:
    """Call `write` unless the folder has a completed write. Return whether the data was reused."""
    reused = files.is_write_complete(spark, folder)
    if reused:
        log.info("Reusing the landing in %s", folder)
    else:
        write()
    return reused


def land_ridership(
    spark: SparkSession, read_source: Callable[[], DataFrame], folder: str
) -> bool:
    """Land ridership as CSV with uppercase headers, skipping `read_source` if already landed."""

    def write() -> None:
        raw_df = read_source()
        write_compressed_csv(
            raw_df.toDF(*(name.upper() for name in raw_df.columns)), folder
        )

    return land_if_absent(spark, folder, write)


def read_landed_ridership(
    spark: SparkSession, folder: str, optional_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the ten raw ridership columns. Raise if one is missing and not in `optional_columns`."""
    return read_csv_by_name(
        spark, folder, RIDERSHIP_RAW, optional_columns, lineSep="\n"
    )


def land_holidays(
    spark: SparkSession,
    read_source: Callable[[], DataFrame],
    folder: str,
    year: int | None = None,
) -> bool:
    """Land each valid holiday response as a JSON file. Return whether no year had to be added.

    Previously landed years are never overwritten. `read_source` is not called if the requested
    `year` has already been landed.
    """
    landed_years = (
        files.list_numeric_suffixes(spark, folder, "anio=")
        if files.is_write_complete(spark, folder)
        else []
    )
    if year in landed_years:
        log.info("Reusing the landing in %s", folder)
        return True
    new_df = (
        read_source()
        .filter(is_valid_array_response() & ~col("anio").isin(landed_years))
        .select("anio", "body")
    )
    new_df.write.mode("append" if landed_years else "overwrite").partitionBy(
        "anio"
    ).text(folder)
    return (
        bool(landed_years)
        and files.list_numeric_suffixes(spark, folder, "anio=") == landed_years
    )


def read_landed_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed holiday records, leaving dates as strings."""
    return read_json_arrays(spark, folder, HOLIDAY_RECORD)


def land_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Write a new batch with the `csv_text` of each `file_id` that has not been landed yet.

    Each distinct text is written to a file under `files/batch=<n>`. The Parquet `manifest`, written
    last, maps file IDs to content digests, so existing files are never listed or opened.
    """
    spark = deliveries.sparkSession
    for subfolder in ("files", "manifest"):
        files.create_folder(spark, f"{folder}/{subfolder}")
    contents = deliveries.filter(col("csv_text").isNotNull()).select(
        "file_id", "csv_text"
    )
    new_df = contents.join(_read_manifest(spark, folder), "file_id", "left_anti")
    with staged(new_df.withColumn("digest", text_digest()), count("*")) as (
        new_df,
        new_count,
    ):
        if not new_count:
            return
        batch = (
            max(
                files.list_numeric_suffixes(spark, f"{folder}/files", "batch="),
                default=-1,
            )
            + 1
        )
        deduplicated = new_df.dropDuplicates(["digest"])
        partitioned = repartition_for_parallelism(deduplicated, "digest").select(
            "csv_text", spark_partition_id().alias("lot")
        )
        writer = partitioned.write.partitionBy("lot").option("maxRecordsPerFile", 1)
        writer.text(f"{folder}/files/batch={batch}")
        manifest_entries = new_df.withColumn("batch", lit(batch)).select(
            *_MANIFEST_SCHEMA.names
        )
        manifest_entries.write.mode("append").parquet(f"{folder}/manifest")


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `file_id` and full `csv_text` of every landed delivery."""
    batch = regexp_extract(
        "_metadata.file_path", r"/batch=(\d+)/lot=\d+/[^/]+$", 1
    ).cast(INT)
    raw_df = spark.read.text(f"{folder}/files", **_WHOLE_FILE_OPTIONS)
    contents = raw_df.select(batch.alias("batch"), _extract_csv_text()).withColumn(
        "digest", text_digest()
    )
    return (
        _read_manifest(spark, folder)
        .join(contents, ["batch", "digest"])
        .select("file_id", "csv_text")
    )


def stream_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each file's `csv_text` as it lands. `file_id` is a path hash, not the original ID."""
    raw_df = create_stream_reader(spark, f"{folder}/files").text(
        f"{folder}/files", **_WHOLE_FILE_OPTIONS
    )
    return raw_df.select(
        xxhash64("_metadata.file_path").alias("file_id"), _extract_csv_text()
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _extract_csv_text() -> Column:
    # Strip the trailing newline that the text writer appends to every value.
    return regexp_replace("value", r"\n\z", "").alias("csv_text")
