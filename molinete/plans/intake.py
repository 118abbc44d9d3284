"""Ridership ingestion jobs: land and clean the data, and quarantine invalid records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from molinete.functions.dates import parse_exact_date
from molinete.functions.numbers import sum_or_zero
from molinete.operators.deliveries import (
    parse_data_lines,
    parse_ridership_rows,
    unsound_lines,
)
from molinete.operators.grouping import group_high_cardinality
from molinete.operators.ridership import clean_ridership, first_validation_error
from molinete.plans import stages
from molinete.plans.inputs import NO_LIVE_SOURCES, Inputs, LiveSources
from molinete.plans.run import JobResult, Run
from molinete.schemas import RIDERSHIP_RAW
from molinete.sources import landing
from molinete.sources.csv_files import read_header
from molinete.sources.reports import log_incidents


class RowCountError(RuntimeError):
    """Raised when input and output row counts do not reconcile."""


def land_and_clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    year: int,
    strict: bool = False,
    live: LiveSources = NO_LIVE_SOURCES,
) -> JobResult:
    """Land both sources, report their columns and clean the ridership using exact date parsing.

    With `strict`, a failed holiday response aborts the job before any ridership is landed.
    """
    run = Run(
        Inputs(spark, input_dir, live), output_dir, "intake", str(run_date), year=year
    )
    holidays = landing.read_landed_holidays(
        spark, stages.land_holidays(run, year, strict)
    )
    run.note("holiday_columns", holidays.columns)
    landing_dir = stages.land_ridership(run, year)
    run.note("ridership_columns", read_header(spark, landing_dir))
    landed = landing.read_landed_ridership(spark, landing_dir)
    return run.finish(clean_ridership(landed, date_rule=parse_exact_date))


def load_deliveries(
    spark: SparkSession, input_dir: str, quarantine_dir: str
) -> DataFrame:
    """Load ridership from a directory of delivered files, quarantining malformed lines."""
    lines = parse_data_lines(landing.read_deliveries(spark, input_dir))
    log_incidents(unsound_lines(lines), quarantine_dir)
    return parse_ridership_rows(lines)


def quarantine_ridership(raw: DataFrame, output_dir: str, year: int) -> DataFrame:
    """Split raw ridership into the `accepted` and `quarantine` tables and return the latter.

    Valid rows are deduplicated, with the occurrence count in `copies`; duplicates are rejected as
    'repeat'. Raises `RowCountError` unless the accepted and rejected counts sum to the input count.
    """

    def write_table(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{output_dir}/{name}", compression="zstd")
        return raw.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    columns = RIDERSHIP_RAW.names
    error = first_validation_error(year)
    valid = raw.filter(error.isNull())
    copies = count("*").alias("copies")
    dimension_cols = [
        name for name in columns if name not in ("dia_transporte", "cantidad")
    ]
    accepted = write_table(
        group_high_cardinality(valid, columns, dimension_cols, copies), "accepted"
    )
    invalid = raw.filter(error.isNotNull()).groupBy(*columns, error.alias("reason"))
    duplicates = accepted.filter(col("copies") > 1).select(
        *columns, lit("repeat"), col("copies") - 1
    )
    quarantine = write_table(
        invalid.agg(count("*").alias("rejected")).union(duplicates), "quarantine"
    )

    n_accepted = accepted.count()
    n_rejected = quarantine.agg(sum_or_zero("rejected")).first()[0]
    if n_accepted + n_rejected != (n_rows := raw.count()):
        raise RowCountError(
            f"{n_accepted} accepted and {n_rejected} rejected of {n_rows} rows"
        )
    return quarantine
