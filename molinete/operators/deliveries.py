"""Parsing, validation and type inference for operators' CSV reports, whose headers vary by file.

`deliveries` has one row per file, with `file_id` and the full `csv_text`. Spark's CSV reader
applies one header to all files in a directory, so lines are parsed here against their file's own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    array_sort,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
)

from molinete.functions.csv_text import (
    split_fields,
    split_lines,
    text_digest,
    token_to_null,
)
from molinete.functions.dates import parse_exact_date
from molinete.functions.numbers import is_decimal, parse_integer
from molinete.operators.joins import join_summary
from molinete.operators.ridership import clean_ridership
from molinete.schemas import RIDERSHIP, RIDERSHIP_RAW, UNUSED_COLUMNS

EXPECTED_HEADER = [name.upper() for name in RIDERSHIP_RAW.names]
LINES_PER_CHUNK = 5_000


def _parse_header(lines: Column) -> Column:
    """Parse column names from the first line, splitting on commas if its quoting is malformed."""
    first_line = get(lines, 0)
    return coalesce(split_fields(first_line), split(first_line, ","))


def _with_lines_and_header(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("lines", split_lines(col("csv_text"))).withColumn(
        "header", _parse_header(col("lines"))
    )


def has_valid_header() -> Column:
    """Check whether a file has a header line with valid quoting."""
    return split_fields(get(split_lines(col("csv_text")), 0)).isNotNull()


def parse_data_lines(
    deliveries: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Return `file_id`, `header`, `line`, `fields` and `sound` for each line after the header.

    `sound` is true if the line has valid quoting and as many fields as the header. Files are
    split into chunks and repartitioned, so a very large file is parsed by many tasks in parallel.
    """
    lines = col("lines")
    chunk_starts = sequence(lit(2), greatest(size(lines), lit(2)), lit(lines_per_chunk))
    chunks = transform(
        chunk_starts, lambda start: F.slice(lines, start, lines_per_chunk)
    )
    return (
        _with_lines_and_header(deliveries)
        .select("file_id", "header", posexplode(chunks).alias("chunk_no", "chunk"))
        .repartition("file_id", "chunk_no")
        .select("file_id", "header", explode_outer("chunk").alias("line"))
        .filter(isnotnull("line"))
        .withColumn("fields", split_fields(col("line")))
        .withColumn("sound", array_size("fields").eqNullSafe(array_size("header")))
    )


def parse_ridership_rows(lines: DataFrame) -> DataFrame:
    """Convert valid lines from `parse_data_lines` to cleaned ridership rows with `file_id`.

    Columns missing from a file are null.
    """

    def extract_field(name: str) -> Column:
        index = array_position("header", name.upper()).cast("int") - 1
        return get("fields", index).alias(name)

    raw = lines.filter("sound").select(
        "file_id", *map(extract_field, RIDERSHIP_RAW.names)
    )
    raw = raw.withColumns(
        {name: token_to_null(col(name)) for name in RIDERSHIP_RAW.names}
    )
    raw = raw.withColumn("cantidad", parse_integer(col("cantidad")))
    return clean_ridership(raw, keep=["file_id"]).select("file_id", *RIDERSHIP.names)


def unsound_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines from `parse_data_lines` with their `file_id` and `reason`."""
    reason = when(isnull("fields"), "broken_quoting").otherwise("field_count")
    return lines.filter(~col("sound")).select("file_id", reason.alias("reason"), "line")


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns, line counts and schema validation results.

    For a duplicate file, `copy_of` identifies the original.
    """
    header = coalesce("header", array())
    expected = lit(EXPECTED_HEADER)
    file_metadata = _with_lines_and_header(deliveries).select(
        "file_id",
        text_digest().alias("digest"),
        array_except(expected, header).alias("missing"),
        array_except(header, expected).alias("extra"),
    )
    originals = file_metadata.groupBy("digest").agg(F.min("file_id").alias("original"))
    line_counts = (
        parse_data_lines(deliveries)
        .groupBy("file_id")
        .agg(count("*").alias("data_lines"), count_if(~col("sound")).alias("bad_lines"))
    )
    missing_required = array_except(
        "missing", lit([name.upper() for name in UNUSED_COLUMNS])
    )
    return (
        join_summary(file_metadata, originals, ["digest"])
        .join(line_counts, "file_id", "left")
        .fillna(0, ["data_lines", "bad_lines"])
        .select(
            "file_id",
            array_join(array_sort("missing"), ",").alias("missing_columns"),
            array_join(array_sort("extra"), ",").alias("extra_columns"),
            "data_lines",
            "bad_lines",
            (size("missing") == 0).alias("strict_ok"),
            (size(missing_required) == 0).alias("lenient_ok"),
            nullif("original", "file_id").alias("copy_of"),
        )
    )


def infer_column_types(
    deliveries: DataFrame, sample_ratio: float | None = None, seed: int = 0
) -> DataFrame:
    """Infer the narrowest type (bigint, double, date or string) for each column of each file.

    Uses all valid lines, or a sample of them if `sample_ratio` is given.
    """
    lines = parse_data_lines(deliveries)
    if sample_ratio is not None:
        lines = lines.sample(fraction=sample_ratio, seed=seed)
    value = col("value")
    type_checks = {
        "bigint": parse_integer(value).isNotNull(),
        "double": is_decimal(value),
        "date": parse_exact_date(value).isNotNull(),
    }
    narrowest_type = coalesce(
        *(when(bool_and(check), dtype) for dtype, check in type_checks.items())
    )
    inferred_types = (
        lines.filter("sound")
        .select("file_id", posexplode_outer("fields").alias("index", "value"))
        .filter(token_to_null(value).isNotNull())
        .groupBy("file_id", "index")
        .agg(narrowest_type.alias("kind"))
    )
    columns = _with_lines_and_header(deliveries).select(
        "file_id", posexplode("header").alias("index", "column_name")
    )
    return columns.join(inferred_types, ["file_id", "index"], "left").select(
        "file_id",
        (col("index") + 1).alias("position"),
        "column_name",
        coalesce("kind", lit("string")).alias("inferred_type"),
    )
