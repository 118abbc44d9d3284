"""Tables maintained incrementally through idempotent merges."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from molinete.functions.text import as_written
from molinete.operators.enrichment import (
    enrich,
    enrich_from_daily,
    expand_weather_to_spellings,
)
from molinete.operators.places import distinct_raw_places
from molinete.operators.revisions import (
    apply_updates,
    clean_updates,
    get_undated_updates,
    to_revised_schema,
)
from molinete.operators.weather import overlay_weather
from molinete.schemas import (
    DAILY_WEATHER,
    REVISED_ENRICHED,
    REVISED_RIDERSHIP,
    RIDERSHIP_UPDATES,
    TEXT,
    struct,
)
from molinete.sources.monthly import MonthlyTable
from molinete.sources.scratch import materialize


class RidershipTable:
    """Published ridership with corrections and late-arriving counts merged in."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = MonthlyTable(spark, f"{table_dir}/rows", REVISED_RIDERSHIP)
        self._undated = f"{table_dir}/undated_updates"

    def create(self, raw: DataFrame) -> None:
        """Create the table from raw ridership if it does not exist."""
        self._table.create(to_revised_schema(raw))

    def merge(self, updates: DataFrame) -> None:
        """Apply update messages, quarantining those without a date."""
        get_undated_updates(updates).write.mode("append").parquet(self._undated)
        self._table.merge(clean_updates(updates), apply_updates)

    def read(self) -> DataFrame:
        """Return the current rows. `update_id` is null for rows that were never updated."""
        return self._table.read().drop("received_at")

    def undated(self) -> DataFrame:
        """Return the distinct undated messages quarantined by previous merges."""
        return (
            self._table.spark.read.schema(RIDERSHIP_UPDATES)
            .parquet(self._undated)
            .distinct()
        )


class EnrichedTable:
    """Enriched ridership, updated incrementally by enriching only the corrected rows."""

    def __init__(
        self, table_dir: str, daily_weather: DataFrame, holidays: DataFrame
    ) -> None:
        self._table = MonthlyTable(holidays.sparkSession, table_dir, REVISED_ENRICHED)
        self._weather = daily_weather
        self._holidays = holidays

    def create(self, raw: DataFrame) -> None:
        """Enrich raw ridership and create the table if it does not exist."""
        if self._table.exists():
            return
        weather = materialize(
            expand_weather_to_spellings(self._weather, distinct_raw_places(raw))
        )
        self._table.create(
            enrich(to_revised_schema(raw), weather, self._holidays, as_written)
        )

    def merge(self, updates: DataFrame) -> None:
        """Apply update messages, rewriting only the affected monthly partitions."""
        enrich_fn = partial(
            enrich_from_daily, daily=self._weather, holidays=self._holidays
        )
        self._table.merge(
            clean_updates(updates), partial(apply_updates, complete=enrich_fn)
        )

    def read(self) -> DataFrame:
        """Return the current rows with the fourteen columns of the final dataset."""
        return self._table.read().drop("dato_preliminar", "update_id", "received_at")


class WeatherTable:
    """Weather keyed by normalized place and date. Merges never overwrite a value with null."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = MonthlyTable(spark, table_dir, struct(DAILY_WEATHER, origin=TEXT))

    def create(self, provisional: DataFrame) -> None:
        """Create the table from provisional daily weather if it does not exist."""
        self._table.create(provisional.withColumn("origin", lit("old")))

    def merge(self, fetched: DataFrame) -> None:
        """Upsert fetched readings, which must be unique per normalized place and date."""
        self._table.merge(fetched.select(*DAILY_WEATHER.names), overlay_weather)

    def read(self) -> DataFrame:
        """Return the current rows. `origin` is 'old' (provisional), 'new' (fetched) or 'both'."""
        return self._table.read()
