"""Input data profiling and join quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from molinete.functions import text
from molinete.operators import coverage, profile
from molinete.operators.enrichment import attach_daily_weather
from molinete.operators.geocoding import get_normalized_centroids
from molinete.operators.places import distinct_normalized_places
from molinete.operators.problem_places import days_by_place, explain_missing_weather
from molinete.operators.totals import daily_weather
from molinete.plans.inputs import Inputs
from molinete.queries.defaults import WHOLE_YEAR, YEAR
from molinete.schemas import MEASURES, PLACE, POINT
from molinete.sources.reports import write_report
from molinete.sources.scratch import materialize, create_scratch_folder
from molinete.sources.tables import read_table, read_table_inferred
from molinete.sources.weather_service import Period, RecordedWeatherService

_DATE_COLUMNS = {
    "ridership_raw": "dia_transporte",
    "weather_stored": "fecha",
    "weather_lookups": "fecha",
}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, columns, types and missing values of both weather join inputs."""
    profiles = {
        name: profile.profile_columns(read_table_inferred(spark, data_dir, name))
        for name in ("ridership_raw", "weather_stored")
    }
    return profile.union_with_label("table_name", profiles)


def preview_ridership(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return the first and last `n` rows of cleaned ridership, using a deterministic order."""
    ridership = Inputs(spark, data_dir).ridership()
    samples = {
        "head": profile.get_head_or_tail(ridership, n),
        "tail": profile.get_head_or_tail(ridership, n, last=True),
    }
    return profile.union_with_label("side", samples)


def sample_places(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the first `n` distinct places of each weather join input, to compare spellings."""
    inputs = Inputs(spark, data_dir)
    sources = {"ridership": inputs.ridership(), "weather": inputs.stored_weather()}
    samples = {
        source: profile.get_first_places(df, n) for source, df in sources.items()
    }
    return profile.union_with_label("source", samples)


def parse_dates(
    spark: SparkSession, data_dir: str, *, raising: bool = False
) -> DataFrame:
    """Compare strict and lenient parsing of every date string in the inputs."""
    audits = {
        name: profile.audit_dates(read_table(spark, data_dir, name), column, raising)
        for name, column in _DATE_COLUMNS.items()
    }
    return profile.union_with_label("source", audits)


def describe_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each stored weather measure by province, with exact quartiles."""
    weather = read_table(spark, data_dir, "weather_stored")
    return profile.describe(weather, MEASURES, by=["provincia"]).drop("total_rows")


def summarize_results(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the row count and weather statistics of ridership joined to weather.

    Also writes the joined table's columns and five sample rows to `preview.json`.
    """
    inputs = Inputs(spark, data_dir)
    ridership = inputs.ridership()
    weather = inputs.stored_weather()
    sample = spark.createDataFrame(ridership.limit(profile.PREVIEW_ROWS).toArrow())
    preview = attach_daily_weather(
        sample, daily_weather(weather.join(sample, "fecha", "left_semi"))
    )
    path = f"{output_dir or create_scratch_folder(spark)}/preview.json"
    write_report(spark, path, columns=preview.columns, rows=preview.collect())
    # Rows for the same place and day share the same weather, so aggregate to one weighted row.
    place_days = coverage.aggregate_by_place_day(ridership, weather, measures=MEASURES)
    return profile.describe(place_days, MEASURES, weight="n_rows")


def match_count_by_normalizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ridership rows that match stored weather under each name normalization rule."""
    inputs = Inputs(spark, data_dir)
    rules = {
        "none": text.as_written,
        "sql": text.sql_key,
        "spanish": text.spanish_key,
        "folded": text.fold,
    }
    return coverage.count_matches_by_rule(
        inputs.ridership(), inputs.stored_weather(), rules
    )


def join_fanout(spark: SparkSession, data_dir: str, *, year: int = YEAR) -> DataFrame:
    """Find duplicate weather keys and holiday dates that would inflate row and trip counts."""
    inputs = Inputs(spark, data_dir)
    return coverage.find_join_fanout(
        inputs.ridership(), inputs.stored_weather(), inputs.holidays(year)
    )


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much ridership is covered by stored weather, by province and month."""
    inputs = Inputs(spark, data_dir)
    return coverage.weather_coverage(inputs.ridership(), inputs.stored_weather())


def weather_backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges that need a weather backfill for each place."""
    inputs = Inputs(spark, data_dir)
    return coverage.find_backfill_ranges(inputs.ridership(), inputs.stored_weather())


def weather_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the final outcome of each weather request to identify which ones to retry."""
    return coverage.classify_request_outcomes(
        read_table(spark, data_dir, "weather_responses")
    )


def find_problem_places(
    spark: SparkSession, data_dir: str, *, period: Period = WHOLE_YEAR
) -> DataFrame:
    """List places missing weather, with the cause and whether the capital fallback would work."""
    inputs = Inputs(spark, data_dir)
    gazetteer = materialize(inputs.gazetteer())
    centroids = get_normalized_centroids(gazetteer)
    ridership = inputs.ridership().filter(
        col("fecha").between(period.start, period.end)
    )
    places = materialize(days_by_place(ridership).join(centroids, PLACE, "left"))
    capitals_by_province = (
        distinct_normalized_places(inputs.table("capitals"))
        .join(centroids, PLACE)
        .groupBy("provincia")
    )
    capitals = capitals_by_province.agg(F.min(struct(*POINT)).alias("point")).select(
        "provincia", "point.*"
    )
    requests = period.requests(places.unionByName(capitals, allowMissingColumns=True))
    responses = materialize(
        RecordedWeatherService(inputs.table("weather_responses")).answer(requests)
    )
    fallback_names = inputs.table("fallback_names")
    return explain_missing_weather(
        places, capitals, responses, gazetteer, fallback_names
    )
