"""Publish the yearly, fallback and single-day datasets together."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from molinete.operators.totals import sum_by_normalized_keys
from molinete.plans import daily, yearly
from molinete.plans.inputs import NO_LIVE_SOURCES, LiveSources
from molinete.plans.run import JobResult, read_published
from molinete.schemas import MEASURES
from molinete.sources.weather_service import Period


def publish_all(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    day: date,
    period: Period | None = None,
    live: LiveSources = NO_LIVE_SOURCES,
) -> JobResult:
    """Publish all three datasets and return their totals by normalized province.

    Ridership and holidays cover the year of `day`, as does the weather in the yearly datasets
    unless `period` is given. Jobs run sequentially so later ones reuse the first one's landed data.
    """
    common_args = spark, input_dir, output_dir, run_date
    results = {
        "enrich_year": yearly.enrich_year(
            *common_args, day.year, live=live, period=period
        ),
        "enrich_year_with_fallback": yearly.enrich_year_with_fallback(
            *common_args, day.year, live=live, period=period
        ),
        "enrich_single_day": daily.enrich_single_day(*common_args, day, live),
    }
    totals = (
        _compute_totals(
            job,
            read_published(spark, output_dir, job, str(run_date), result.rows.schema),
        )
        for job, result in results.items()
    )
    reports = {job: result.report for job, result in results.items()}
    return JobResult(reduce(DataFrame.union, totals), reports)


def _compute_totals(job: str, df: DataFrame) -> DataFrame:
    totals = sum_by_normalized_keys(
        df.withColumnRenamed("provincia_x", "provincia"),
        ["provincia"],
        n_rows=count("*"),
        trips=F.sum("cantidad"),
        weather_rows=count(coalesce(*MEASURES)),
        holiday_rows=count_if(col("is_feriado") == 1),
    )
    return totals.select(lit(job).alias("job"), "*")
