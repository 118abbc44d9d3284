"""CSV I/O with a header row, doubled quotes, nulls as empty fields and whitespace preserved."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, from_csv, lit
from pyspark.sql.types import StructField, StructType

from molinete.functions.csv_text import token_to_null
from molinete.schemas import TEXT, require_columns, struct
from molinete.sources import files
from molinete.sources.csv_records import read_records, has_multiline_records

log = logging.getLogger(__name__)

COMPRESSION_SETTING = "spark.molinete.csvCompression"
DEFAULT_COMPRESSION = "gzip"

_ROWS_PER_FILE = (125_000, 1_000_000)
_ROWS_PER_FILE_AND_CORE = 10_000

# The dialect has no second escape character. It defaults to NUL, so use a Unicode noncharacter.
_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": "\ufffe"}
_DIALECT = {"header": True, **_QUOTING}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "zlib.compress.level": "FIVE",
}
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}
# A fixed line separator preserves carriage returns in fields. With a noncharacter as the null
# token, a quoted empty field is read as an empty string and an unquoted one as null.
_READ_BACK_OPTIONS = {**_READ_OPTIONS, "lineSep": "\n", "nullValue": "\uffff"}

_TAG_PREFIX = "run_tag="


def write_csv(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write the DataFrame as CSV, overwriting the folder."""
    writer = df.write.options(
        **_WRITE_OPTIONS, maxRecordsPerFile=_get_max_rows_per_file(df.sparkSession)
    )
    writer.mode("overwrite").csv(folder, compression=compression)


def write_compressed_csv(df: DataFrame, folder: str) -> None:
    """Write CSV with the session's codec. Uncompressed ridership is many times its source size."""
    write_csv(
        df, folder, df.sparkSession.conf.get(COMPRESSION_SETTING, DEFAULT_COMPRESSION)
    )


def _get_max_rows_per_file(spark: SparkSession) -> int:
    """Return the configured row limit per CSV file, or a default that scales with the core count.

    Fields may contain line breaks, so a file cannot be split across tasks when it is read back.
    """
    min_rows, max_rows = _ROWS_PER_FILE
    scaled_limit = _ROWS_PER_FILE_AND_CORE * spark.sparkContext.defaultParallelism
    configured_limit = int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
    return configured_limit or min(max(scaled_limit, min_rows), max_rows)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output losslessly. The read fails if the header differs from the schema."""
    return spark.read.schema(schema).options(**_READ_BACK_OPTIONS).csv(folder)


def write_extract(df: DataFrame, folder: str) -> DataFrame:
    """Write a CSV extract, record its row count in the log and `_REPORT`, and read it back."""
    observation = Observation()
    write_compressed_csv(df.observe(observation, count("*").alias("rows")), folder)
    log.info("Wrote %d rows to %s", observation.get["rows"], folder)
    files.write_json_record(df.sparkSession, f"{folder}/_REPORT", observation.get)
    return read_csv(df.sparkSession, folder, df.schema)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of the first file in a folder."""
    return spark.read.options(**_READ_OPTIONS).csv(path).columns


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_columns: Sequence[str] = (),
    null_tokens: bool = False,
    large_files: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read the schema's columns from CSV by header name, ignoring column order and case.

    Extra columns are ignored. Missing `optional_columns` are null; other missing columns raise.
    With `null_tokens`, values such as NA and NULL are also null. Each file is read by one task
    unless `large_files` is set, which costs an extra scan. `options` are passed to Spark's reader.
    """
    header = read_header(spark, path)
    require_columns(
        header, [name for name in schema.names if name not in optional_columns], path
    )
    string_schema = struct(**dict.fromkeys(header, TEXT))
    reader = spark.read.schema(string_schema).options(**{**_READ_OPTIONS, **options})
    if large_files and has_multiline_records(spark, path):
        fields = from_csv("record", string_schema.toDDL(), _QUOTING)
        df = read_records(spark, path).select(fields.alias("fields")).select("fields.*")
    else:
        df = reader.csv(path, multiLine=not large_files)
    header_names = {name.lower() for name in header}

    def cast_field(field: StructField) -> Column:
        text = (
            col(field.name)
            if field.name.lower() in header_names
            else lit(None).cast(TEXT)
        )
        value = token_to_null(text) if null_tokens else text
        return value.try_cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, schema))


def read_csv_inferred(
    spark: SparkSession, path: str, sample_ratio: float = 1.0
) -> DataFrame:
    """Read CSV, inferring the schema in an extra pass over all rows or a sample."""
    reader = spark.read.options(**_READ_OPTIONS)
    return reader.csv(path, inferSchema=True, samplingRatio=sample_ratio)


def get_tag_folder(folder: str, tag: str) -> str:
    """Return the partition folder for a run date or tag."""
    if not re.fullmatch(r"[\w.-]+", tag):
        raise ValueError(
            f"a tag holds only letters, digits, dots, dashes and underscores: {tag!r}"
        )
    return f"{folder}/{_TAG_PREFIX}{tag}"


def write_tagged(df: DataFrame, folder: str, tag: str) -> DataFrame:
    """Overwrite only the given tag's partition, even if `df` is empty, and read it back."""
    return write_extract(df, get_tag_folder(folder, tag))


def read_tagged(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all fully written tag partitions, with `run_tag` as the first column."""
    tag_paths = [
        f"{folder}/{name}" for name in files.list_names(spark, folder, _TAG_PREFIX)
    ]
    completed_paths = [
        path for path in tag_paths if files.is_write_complete(spark, path)
    ]
    reader = spark.read.schema(struct(schema, run_tag=TEXT)).option("basePath", folder)
    df = reader.options(**_READ_BACK_OPTIONS).csv(completed_paths)
    return df.select("run_tag", *schema.names)
