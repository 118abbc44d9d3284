"""Gazetteer, geocoding and place name matching queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull

from molinete.functions import text
from molinete.functions.phonetics import spanish_sound
from molinete.operators import gazetteer, geocoding, lookups, places, spelling
from molinete.operators.nearest import find_nearest_points
from molinete.operators.paging import read_listings
from molinete.operators.search import search_places
from molinete.plans.inputs import NO_LIVE_SOURCES, Inputs, LiveSources
from molinete.schemas import GAZETTEER_RECORD, PLACE, POINT
from molinete.sources.csv_files import write_extract
from molinete.sources.json_files import read_json_lines, write_json_lines
from molinete.sources.listing_service import ListingService, RecordedListingService
from molinete.sources.reports import log_incidents
from molinete.sources.scratch import materialize, create_scratch_folder
from molinete.sources.tables import read_table

_TABLES_WITH_PLACES = ["ridership_raw", "weather_stored", "weather_lookups"]


def build_gazetteer(
    spark: SparkSession,
    data_dir: str,
    *,
    official_spelling: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a table of municipality names and coordinates from the fetched gazetteer pages.

    Names are normalized with `text.fold` unless `official_spelling` is set.
    """
    rule = text.as_written if official_spelling else text.fold
    gazetteer_df = gazetteer.build_gazetteer(
        read_table(spark, data_dir, "gazetteer_pages"), rule
    )
    return write_extract(
        gazetteer_df, f"{output_dir or create_scratch_folder(spark)}/gazetteer"
    )


def read_paged_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    service: ListingService | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read deduplicated records from paginated listings, logging and skipping aborted listings."""
    service = service or RecordedListingService(
        read_table(spark, data_dir, "gazetteer_pages")
    )
    records, aborted = read_listings(service)
    log_incidents(
        aborted,
        f"{output_dir or create_scratch_folder(spark)}/incidents/aborted_listings",
    )
    return records


def export_gazetteer_json(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the records from all successfully fetched pages as JSON Lines."""
    export_dir = f"{output_dir or create_scratch_folder(spark)}/gazetteer_records"
    pages = gazetteer.get_successful_pages(
        read_table(spark, data_dir, "gazetteer_pages")
    )
    write_json_lines(gazetteer.explode_page_records(pages), export_dir)
    return read_json_lines(spark, export_dir, GAZETTEER_RECORD)


def distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ridership places with their join keys and spelling variant counts."""
    return places.count_spellings(read_table(spark, data_dir, "ridership_raw"))


def places_by_python_rule(
    spark: SparkSession,
    data_dir: str,
    *,
    normalize: Callable[[str], str] = spanish_sound,
) -> DataFrame:
    """Count place name variants that share a key under a Python normalizer (phonetic by default).

    The normalizer runs once per distinct place rather than once per ridership row.
    """
    raw = read_table(spark, data_dir, "ridership_raw")
    return places.count_spellings(raw, text.make_python_rule(normalize))


def normalize_place_names(
    spark: SparkSession, data_dir: str, *, custom: Callable[[str], str] | None = None
) -> DataFrame:
    """Apply each normalization rule, plus an optional `custom` function, to every place name."""
    rules = {
        "unaccented": text.unaccent,
        "folded": text.fold,
        "lowered": text.lower_strip,
        "spanish": text.spanish_key,
        "sql_key": text.register_sql_key(spark),
    }
    if custom:
        rules["custom"] = text.make_python_rule(custom)
    tables = [read_table(spark, data_dir, name) for name in _TABLES_WITH_PLACES]
    return places.compare_name_rules(places.distinct_raw_places(*tables), **rules)


def geocode_places(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Geocode the ridership places and write them with their original spelling."""
    inputs = Inputs(spark, data_dir)
    geocoded = geocoding.geocode(
        places.distinct_raw_places(inputs.ridership()), inputs.gazetteer()
    )
    return write_extract(
        geocoded, f"{output_dir or create_scratch_folder(spark)}/places"
    )


def geocode_places_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized ridership places with their coordinates, using a null-safe join."""
    inputs = Inputs(spark, data_dir)
    return geocoding.geocode_normalized(
        places.distinct_raw_places(inputs.ridership()), inputs.gazetteer()
    )


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places that could not be geocoded, with their row and trip counts."""
    inputs = Inputs(spark, data_dir)
    agg_exprs = count("*").alias("n_rows"), F.sum("cantidad").alias("trips")
    return geocoding.find_unmatched_places(
        inputs.ridership().groupBy(*PLACE).agg(*agg_exprs), inputs.gazetteer()
    )


def province_coordinates(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the coordinates of each provincial capital, logging any that cannot be geocoded."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or create_scratch_folder(spark)
    capitals = materialize(
        geocoding.locate(inputs.table("capitals"), inputs.gazetteer())
    )
    unmatched = capitals.filter(isnull("lat")).select(*PLACE)
    log_incidents(unmatched, f"{output_dir}/incidents/capitals_without_coordinates")
    return write_extract(capitals.filter(isnotnull("lat")), f"{output_dir}/capitals")


def geocode_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the ridership places, using the provincial capital for those in `fallback_names`."""
    inputs = Inputs(spark, data_dir)
    gazetteer_df = inputs.gazetteer()
    return geocoding.locate_with_fallback(
        places.distinct_raw_places(inputs.ridership()),
        gazetteer_df,
        geocoding.locate(inputs.table("capitals"), gazetteer_df),
        inputs.table("fallback_names"),
    )


def lookup_place(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    live: LiveSources = NO_LIVE_SOURCES,
) -> DataFrame:
    """Resolve each user-entered place name to its official municipality, ID and coordinates."""
    inputs = Inputs(spark, data_dir, live)
    requests = inputs.table("weather_lookups")
    resolved = lookups.resolve_places(
        requests, inputs.official_places_for(requests), strict
    )
    return resolved.select("lookup_id", *lookups.OFFICIAL_COLUMNS, "error")


def lookup_place_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best gazetteer match per lookup, allowing partial, abbreviated or misspelt names."""
    inputs = Inputs(spark, data_dir)
    return search_places(
        inputs.table("weather_lookups"), lookups.get_official_places(inputs.gazetteer())
    )


def resolve_place_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each search query to the best-matching municipality."""
    inputs = Inputs(spark, data_dir)
    official_places = lookups.get_official_places(inputs.gazetteer())
    return search_places(
        inputs.table("place_searches"), official_places, key="search_id"
    )


def suggest_place_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely official municipality for each misspelt ridership place name."""
    inputs = Inputs(spark, data_dir)
    official_places = places.distinct_normalized_places(inputs.gazetteer())
    return spelling.suggest_matches(
        places.distinct_normalized_places(inputs.ridership()), official_places
    )


def place_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group place names from all sources into connected components of similar spellings."""
    tables = [read_table(spark, data_dir, name) for name in _TABLES_WITH_PLACES]
    return spelling.group_similar_spellings(places.distinct_normalized_places(*tables))


def nearest_weather_point(
    spark: SparkSession, data_dir: str, *, radius_km: float = 100.0
) -> DataFrame:
    """Find the nearest weather point within `radius_km` for places without stored weather."""
    inputs = Inputs(spark, data_dir)
    weather = inputs.stored_weather()
    places_without_weather = (
        places.distinct_normalized_places(inputs.ridership())
        .join(places.distinct_normalized_places(weather), PLACE, "left_anti")
        .join(geocoding.get_normalized_centroids(inputs.gazetteer()), PLACE)
    )
    return find_nearest_points(places_without_weather, weather, radius_km).drop(*POINT)
