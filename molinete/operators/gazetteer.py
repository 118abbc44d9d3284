"""Build the official list of municipalities by flattening paginated API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, inline, max_by

from molinete.functions.responses import is_valid_response
from molinete.functions.text import NameRule, fold
from molinete.operators.places import normalize_places
from molinete.schemas import GAZETTEER_BODY, LOCATED_PLACES

# Maps the source record fields we use to their column names in the rest of the project.
RECORD_COLUMNS = {
    "id": "municipio_id",
    "provincia_nombre": "provincia",
    "nombre": "municipio",
    "centroide_lat": "lat",
    "centroide_lon": "lon",
}


def parse_page_body() -> Column:
    """Parse a page's JSON `body` into a struct of `total` and the `municipios` array."""
    return from_json("body", GAZETTEER_BODY)


def get_successful_pages(attempts: DataFrame) -> DataFrame:
    """Return all successful fetch attempts, without deduplicating pages."""
    return attempts.filter(is_valid_response())


def get_latest_pages(attempts: DataFrame) -> DataFrame:
    """Return the body of the latest successful attempt for each listing and offset."""
    by_offset = get_successful_pages(attempts).groupBy("listing_id", "inicio")
    return by_offset.agg(max_by("body", "page_id").alias("body"))


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record. Fields match by name, and missing ones are null."""
    return pages.select(inline(parse_page_body()["municipios"]))


def extract_municipalities(pages: DataFrame) -> DataFrame:
    """Return each record's municipio_id, provincia, municipio, lat and lon, as officially spelled."""
    return (
        explode_page_records(pages)
        .withColumnsRenamed(RECORD_COLUMNS)
        .select(*RECORD_COLUMNS.values())
    )


def build_gazetteer(attempts: DataFrame, rule: NameRule = fold) -> DataFrame:
    """Return names and coordinates from deduplicated pages. `as_written` keeps official spelling."""
    municipalities = extract_municipalities(get_latest_pages(attempts)).select(
        *LOCATED_PLACES.names
    )
    return normalize_places(municipalities, rule)
