"""Job inputs: tables in an input directory, optionally overridden by live sources."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from molinete.functions.dates import matches_date
from molinete.operators.gazetteer import (
    RECORD_COLUMNS,
    get_successful_pages,
    extract_municipalities,
)
from molinete.operators.holidays import parse_holidays
from molinete.operators.lookups import get_official_places
from molinete.operators.paging import read_listings
from molinete.operators.places import distinct_normalized_places
from molinete.operators.ridership import clean_ridership, filter_by_day
from molinete.operators.weather import clean_weather
from molinete.schemas import RIDERSHIP_RAW, TEMPERATURES
from molinete.sources.answers import Service
from molinete.sources.csv_files import read_csv_by_name, read_header
from molinete.sources.listing_service import LiveListingService
from molinete.sources.place_service import (
    LivePlaceService,
    RecordedPlaceService,
    parse_place_responses,
)
from molinete.sources.scratch import materialize
from molinete.sources.tables import read_table, read_table_inferred
from molinete.sources.weather_service import (
    LiveWeatherService,
    RecordedWeatherService,
    CachedWeatherService,
)
from molinete.sources.web import Endpoint, fetch

# Default timeouts, in seconds, for a lookup's place and weather requests.
PLACE_TIMEOUT = 20.0
TEMPERATURE_TIMEOUT = 40.0


class SourceError(RuntimeError):
    """Raised when a required source fails."""


@dataclass(frozen=True)
class LiveSources:
    """Optional live sources that override the tables in the input directory.

    `ridership_csv` is a published CSV file or a directory of them. The holiday URL takes the year
    as `{anio}`. Batch jobs paginate through the gazetteer, while lookups query it by name.
    """

    ridership_csv: str | None = None
    holidays: Endpoint | None = None
    gazetteer: Endpoint | None = None
    weather: Endpoint | None = None
    weather_instalments: int = 1


NO_LIVE_SOURCES = LiveSources()


@dataclass(frozen=True)
class Inputs:
    """A job's data sources, each opened lazily when a stage needs it."""

    spark: SparkSession
    data_dir: str
    live: LiveSources = NO_LIVE_SOURCES

    def table(self, name: str) -> DataFrame:
        """Read a table from the input directory."""
        return read_table(self.spark, self.data_dir, name)

    def ridership(self, day: date | None = None) -> DataFrame:
        """Read and clean ridership from the input directory, optionally filtered to `day`."""
        raw = self.table("ridership_raw")
        return clean_ridership(filter_by_day(raw, day) if day else raw)

    def stored_weather(self, day: date | None = None) -> DataFrame:
        """Read and clean stored weather from the input directory, optionally filtered to `day`."""
        stored = self.table("weather_stored")
        return clean_weather(
            stored.filter(matches_date(col("fecha"), day)) if day else stored
        )

    def holidays(self, year: int | None = None) -> DataFrame:
        """Return cleaned holidays for `year`, or for all years in the input directory."""
        return parse_holidays(
            self.holiday_response(year) if year else self.table("holiday_responses")
        )

    def in_context(self, year: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the ridership, the stored weather and the holidays for `year`."""
        return self.ridership(), self.stored_weather(), self.holidays(year)

    def published_ridership(self) -> DataFrame:
        """Read raw ridership with whichever of the ten published columns the source provides."""
        path = self.live.ridership_csv
        if path is None:
            return read_table_inferred(self.spark, self.data_dir, "ridership_raw")
        header = {name.lower() for name in read_header(self.spark, path)}
        missing = [name for name in RIDERSHIP_RAW.names if name not in header]
        options = {"null_tokens": True, "large_files": True}
        return read_csv_by_name(
            self.spark, path, RIDERSHIP_RAW, missing, **options
        ).drop(*missing)

    def holiday_response(self, year: int) -> DataFrame:
        """Return the holiday API response for `year`, if there is one."""
        if self.live.holidays is None:
            return self.table("holiday_responses").filter(col("anio") == year)
        request = self.spark.range(year, year + 1).toDF("anio")
        return materialize(fetch(request, self.live.holidays, {"anio": col("anio")}))

    def gazetteer(self) -> DataFrame:
        """Return municipalities with their official names. Raises if a live listing is incomplete."""
        if self.live.gazetteer is None:
            return extract_municipalities(
                get_successful_pages(self.table("gazetteer_pages"))
            )
        listing = read_listings(LiveListingService(self.spark, self.live.gazetteer))
        if aborted := listing.aborted.first():
            raise SourceError(f"the gazetteer failed at offset {aborted.failed_offset}")
        return listing.records.select(*RECORD_COLUMNS.values())

    def weather_service(self, cache_dir: str) -> Service:
        """Return the weather service, with responses cached in `cache_dir`."""
        if self.live.weather is None:
            return CachedWeatherService(
                RecordedWeatherService(self.table("weather_responses")), cache_dir
            )
        return CachedWeatherService(
            LiveWeatherService(self.live.weather),
            cache_dir,
            self.live.weather_instalments,
        )

    def place_service(self) -> Service:
        """Return the service that resolves a normalized place name to a single match."""
        if self.live.gazetteer is None:
            return RecordedPlaceService(get_official_places(self.gazetteer()))
        return LivePlaceService(self.live.gazetteer.with_default_timeout(PLACE_TIMEOUT))

    def temperature_service(self) -> Service:
        """Return the service that provides daily minimum and maximum temperatures."""
        if self.live.weather is None:
            return RecordedWeatherService(self.table("weather_responses"))
        endpoint = self.live.weather.with_default_timeout(TEMPERATURE_TIMEOUT)
        return LiveWeatherService(endpoint, TEMPERATURES)

    def official_places_for(self, lookups: DataFrame) -> DataFrame:
        """Return the official places for `lookups`. A live gazetteer is queried once per place."""
        if self.live.gazetteer is None:
            return get_official_places(self.gazetteer())
        return parse_place_responses(
            materialize(
                self.place_service().answer(distinct_normalized_places(lookups))
            )
        )
