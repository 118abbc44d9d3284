"""Schemas for all inputs and outputs, plus commonly used column groups.

Columns keep the Spanish names under which the data is published: fecha (date), empresa (operator),
linea (route), cantidad (trips), provincia and municipio (together a place), feriado (holiday),
tipo (type), nombre (name), viento (wind), anio (year), inicio (offset).
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

# Default ridership year, used unless a job overrides it.
PUBLISHED_YEAR = 2024

PLACE = ["provincia", "municipio"]
PLACE_KEY = ["prov_key", "muni_key"]
PLACE_DAY = [*PLACE, "fecha"]
POINT = ["lat", "lon"]
ROUTE = ["empresa", "linea"]

# Maps each weather measure to the name of its daily array in weather service responses.
METRICS = {
    "tmax": "temperature_2m_max",
    "tmin": "temperature_2m_min",
    "precip": "precipitation_sum",
    "viento": "windspeed_10m_max",
}
MEASURES = list(METRICS)
TEMPERATURES = ["tmax", "tmin"]


def struct(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RIDERSHIP_RAW = struct(
    dia_transporte=TEXT,
    nombre_empresa=TEXT,
    linea=TEXT,
    amba=TEXT,
    tipo_transporte=TEXT,
    jurisdiccion=TEXT,
    provincia=TEXT,
    municipio=TEXT,
    cantidad=LONG,
    dato_preliminar=TEXT,
)
# Source columns that are dropped from the cleaned extract.
UNUSED_COLUMNS = ["amba", "jurisdiccion", "dato_preliminar"]

RIDERSHIP_UPDATES = struct(struct(update_id=LONG, received_at=TIMESTAMP), RIDERSHIP_RAW)
RIDERSHIP_FILES = struct(
    file_id=LONG, file_name=TEXT, received_at=TIMESTAMP, csv_text=TEXT
)
RIDERSHIP = struct(
    fecha=DATE,
    empresa=TEXT,
    linea=TEXT,
    tipo_transporte=TEXT,
    provincia=TEXT,
    municipio=TEXT,
    cantidad=LONG,
)

PLACES = struct(provincia=TEXT, municipio=TEXT)
LOCATED_PLACES = struct(PLACES, lat=DOUBLE, lon=DOUBLE)
FALLBACK_NAMES = struct(municipio=TEXT)

GAZETTEER_PAGES = struct(
    page_id=LONG,
    listing_id=LONG,
    inicio=LONG,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)
GAZETTEER_RECORD = struct(
    id=TEXT,
    nombre=TEXT,
    provincia_id=TEXT,
    provincia_nombre=TEXT,
    categoria=TEXT,
    centroide_lat=DOUBLE,
    centroide_lon=DOUBLE,
)
GAZETTEER_BODY = struct(total=LONG, municipios=ArrayType(GAZETTEER_RECORD))

_MEASURES = struct(**dict.fromkeys(MEASURES, DOUBLE))
WEATHER_REQUEST = struct(
    lat=DOUBLE, lon=DOUBLE, start_date=DATE, end_date=DATE, tz=TEXT
)
WEATHER_ANSWER = struct(WEATHER_REQUEST, body=TEXT, error=TEXT)
WEATHER_RESPONSES = struct(
    struct(response_id=LONG),
    WEATHER_REQUEST,
    metrics=ArrayType(TEXT),
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)
WEATHER_BODY = struct(
    daily=struct(
        time=ArrayType(TEXT), **dict.fromkeys(METRICS.values(), ArrayType(DOUBLE))
    )
)
WEATHER_STORED = struct(LOCATED_PLACES, struct(fecha=TEXT), _MEASURES)
WEATHER = struct(LOCATED_PLACES, struct(fecha=DATE), _MEASURES)
DAILY_WEATHER = struct(PLACES, struct(fecha=DATE), _MEASURES)
POINT_READINGS = struct(
    struct(lat=DOUBLE, lon=DOUBLE, tz=TEXT, fecha=DATE, response_id=LONG), _MEASURES
)
WEATHER_LOOKUPS = struct(
    lookup_id=LONG,
    requested_at=TIMESTAMP,
    provincia=TEXT,
    municipio=TEXT,
    fecha=TEXT,
    tz=TEXT,
)
PLACE_SEARCHES = struct(struct(search_id=LONG, requested_at=TIMESTAMP), PLACES)
REQUEST = WEATHER_REQUEST.fieldNames()

HOLIDAY_RESPONSES = struct(anio=LONG, http_status=INT, body=TEXT)
HOLIDAY_RECORD = struct(fecha=TEXT, tipo=TEXT, nombre=TEXT)

ENRICHED = struct(
    RIDERSHIP, _MEASURES, is_feriado=INT, tipo_feriado=TEXT, nombre_feriado=TEXT
)

# Tables that accept corrections track the source update message of each corrected row.
REVISED_RIDERSHIP = struct(
    RIDERSHIP, dato_preliminar=TEXT, update_id=LONG, received_at=TIMESTAMP
)
REVISED_ENRICHED = struct(
    ENRICHED, dato_preliminar=TEXT, update_id=LONG, received_at=TIMESTAMP
)

INPUT_TABLES = {
    "ridership_raw": RIDERSHIP_RAW,
    "ridership_updates": RIDERSHIP_UPDATES,
    "ridership_files": RIDERSHIP_FILES,
    "gazetteer_pages": GAZETTEER_PAGES,
    "weather_responses": WEATHER_RESPONSES,
    "weather_stored": WEATHER_STORED,
    "weather_lookups": WEATHER_LOOKUPS,
    "place_searches": PLACE_SEARCHES,
    "holiday_responses": HOLIDAY_RESPONSES,
    "capitals": PLACES,
    "fallback_names": FALLBACK_NAMES,
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(available: list[str], required: list[str], source: str) -> None:
    """Raise if any required column is missing. Matching is case-insensitive, as in Spark."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
