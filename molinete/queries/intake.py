"""Ingestion, cleaning and validation of ridership, holidays and delivered files."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from molinete.operators import deliveries, holidays, ridership
from molinete.operators.profile import profile_columns
from molinete.operators.reconciliation import reconcile
from molinete.plans import intake
from molinete.plans.inputs import Inputs
from molinete.queries.defaults import DAY, YEAR
from molinete.sources import landing
from molinete.sources.csv_files import read_csv_inferred, write_extract
from molinete.sources.reports import log_incidents
from molinete.sources.scratch import create_scratch_folder
from molinete.sources.tables import read_table


def land_and_clean_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Land ridership and holidays, then clean the ridership using strict date parsing."""
    output_dir = output_dir or create_scratch_folder(spark)
    return intake.land_and_clean(
        spark, data_dir, output_dir, date.today(), year, strict
    ).rows


def csv_scan_inferred(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_ratio: float = 1.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile landed ridership with inferred types to detect drift from the declared schema."""
    landing_dir = f"{output_dir or create_scratch_folder(spark)}/landing/ridership"
    landing.land_ridership(
        spark, Inputs(spark, data_dir).published_ridership, landing_dir
    )
    return profile_columns(read_csv_inferred(spark, landing_dir, sample_ratio))


def clean_ridership(
    spark: SparkSession,
    data_dir: str,
    *,
    excuse_unused: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the published ridership and write it as a typed seven-column extract."""
    raw = Inputs(spark, data_dir).published_ridership()
    cleaned = ridership.empty_to_null(
        ridership.clean_ridership(raw, excuse_unused=excuse_unused)
    )
    return write_extract(
        cleaned, f"{output_dir or create_scratch_folder(spark)}/ridership"
    )


def clean_ridership_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned ridership extract for one calendar day."""
    cleaned = Inputs(spark, data_dir).ridership(day)
    return write_extract(
        cleaned, f"{output_dir or create_scratch_folder(spark)}/ridership_{day}"
    )


def quarantine_ridership(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Split published ridership into accepted and rejected rows and return the rejected rows."""
    raw = read_table(spark, data_dir, "ridership_raw")
    return intake.quarantine_ridership(
        raw, output_dir or create_scratch_folder(spark), year
    )


def clean_holidays(
    spark: SparkSession,
    data_dir: str,
    *,
    date_column: str = "fecha",
    output_dir: str | None = None,
) -> DataFrame:
    """Land the holiday JSON for all years and write it as a single cleaned table."""
    output_dir = output_dir or create_scratch_folder(spark)
    landing_dir = f"{output_dir}/landing/holidays"
    landing.land_holidays(
        spark, lambda: read_table(spark, data_dir, "holiday_responses"), landing_dir
    )
    cleaned = holidays.clean_holidays(
        landing.read_landed_holidays(spark, landing_dir), date_column
    )
    return write_extract(cleaned, f"{output_dir}/holidays")


def holiday_notices_with_default(
    spark: SparkSession,
    data_dir: str,
    *,
    default: Sequence[Mapping[str, str]] = holidays.DEFAULT_HOLIDAYS,
    greeting: str = holidays.DEFAULT_GREETING,
    output_dir: str | None = None,
) -> DataFrame:
    """Build one notice per holiday. Years that failed to load are logged and use `default`."""
    responses = read_table(spark, data_dir, "holiday_responses")
    incident_dir = f"{output_dir or create_scratch_folder(spark)}/incidents/years_with_default_holidays"
    log_incidents(holidays.get_failed_years(responses), incident_dir)
    return holidays.build_holiday_notices(responses, default, greeting)


def read_ridership_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Land delivered CSV files and load them into one typed table, quarantining malformed lines."""
    output_dir = output_dir or create_scratch_folder(spark)
    landing_dir = f"{output_dir}/landing/deliveries"
    landing.land_deliveries(read_table(spark, data_dir, "ridership_files"), landing_dir)
    return intake.load_deliveries(
        spark, landing_dir, f"{output_dir}/incidents/unsound_lines"
    )


def validate_ridership_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's columns and count its malformed lines and duplicates."""
    return deliveries.validate_deliveries(
        read_table(spark, data_dir, "ridership_files")
    )


def infer_csv_types(
    spark: SparkSession, data_dir: str, *, sample_ratio: float | None = None
) -> DataFrame:
    """Infer the column types of each delivered file to detect schema drift between deliveries."""
    files = read_table(spark, data_dir, "ridership_files")
    return deliveries.infer_column_types(files, sample_ratio)


def reconcile_operator_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify operator-reported counts as matching, different or missing in the published data."""
    inputs = Inputs(spark, data_dir)
    return reconcile(inputs.table("ridership_files"), inputs.ridership())
