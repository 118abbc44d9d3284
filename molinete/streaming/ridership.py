"""Streaming jobs for ridership data.

Counts are reported and corrected months late, so these jobs use no watermark and drop no late rows.
Jobs that deduplicate by message ID have unbounded state and are best run on the RocksDB state store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, when

from molinete.functions.csv_text import text_digest
from molinete.functions.dates import truncate_to_month
from molinete.functions.numbers import sum_or_zero
from molinete.functions.text import as_written
from molinete.operators.deliveries import parse_data_lines, parse_ridership_rows
from molinete.operators.enrichment import (
    attach_holidays,
    attach_weather,
    expand_weather_to_spellings,
)
from molinete.operators.geocoding import get_normalized_centroids
from molinete.operators.joins import uncompressed_bytes, is_broadcastable
from molinete.operators.places import distinct_normalized_places, distinct_raw_places
from molinete.operators.revisions import COUNT_KEY, clean_updates, get_latest_updates
from molinete.operators.ridership import clean_ridership
from molinete.operators.totals import sum_by_normalized_keys
from molinete.schemas import (
    DAILY_WEATHER,
    DATE,
    ENRICHED,
    LOCATED_PLACES,
    LONG,
    PLACE,
    TEXT,
    struct,
)
from molinete.sources import files
from molinete.sources.monthly import MonthlyTable, read_dates, write_by_month
from molinete.sources.scratch import materialize, create_scratch_folder, staged
from molinete.streaming.job import StreamJob, create_upsert_job


def enrich_messages(
    updates: DataFrame, daily_weather: DataFrame, holidays: DataFrame, output_dir: str
) -> StreamJob:
    """Append deduplicated updates, enriched with a startup snapshot of weather and holidays.

    Each micro-batch is joined only to the weather for its own dates and places. It overwrites
    its own output partition, so replaying a batch is idempotent.
    """
    spark = updates.sparkSession
    folder = f"{output_dir}/table"
    weather_folder = create_scratch_folder(spark)
    write_by_month(daily_weather.select(*DAILY_WEATHER.names), weather_folder)
    holidays = materialize(holidays)
    holidays = broadcast(holidays) if is_broadcastable(holidays) else holidays
    files.create_folder(spark, folder)
    schema = struct(struct(update_id=LONG), ENRICHED)

    def write_enriched_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(batch_df, collect_set("fecha")) as (messages, dates):
            weather_for_dates = read_dates(
                batch_df.sparkSession, weather_folder, DAILY_WEATHER, dates
            )
            batch_weather = expand_weather_to_spellings(
                weather_for_dates, distinct_raw_places(messages)
            )
            with staged(batch_weather, uncompressed_bytes(batch_weather)) as (
                weather,
                n_bytes,
            ):
                joined = attach_weather(
                    messages, weather, as_written, weather_bytes=n_bytes
                )
                enriched = attach_holidays(joined, holidays).select(*schema.names)
                enriched.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    def read_result() -> DataFrame:
        return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)

    deduplicated = clean_ridership(updates, keep=["update_id"]).dropDuplicates(
        ["update_id"]
    )
    return StreamJob(
        deduplicated.writeStream.foreachBatch(write_enriched_batch),
        output_dir,
        read_result,
    )


def upsert_latest_revisions(updates: DataFrame, output_dir: str) -> StreamJob:
    """Upsert the latest revision of each ridership count, along with its number of `versions`."""
    messages = clean_updates(updates).dropDuplicates(["update_id"])
    latest = get_latest_updates(messages, versions=count("*")).drop(
        "received_at", "tipo_transporte"
    )
    return create_upsert_job(latest, output_dir, COUNT_KEY)


def aggregate_daily_demand(raw_ridership: DataFrame, output_dir: str) -> StreamJob:
    """Maintain row, trip and preliminary trip totals by normalized province and date."""
    ridership = clean_ridership(raw_ridership, keep=["dato_preliminar"]).dropna(
        subset="fecha"
    )
    preliminary_trips = when(col("dato_preliminar") == "SI", col("cantidad"))
    return _upsert_running_totals(
        ridership,
        "fecha",
        output_dir,
        trips=col("cantidad"),
        preliminary_trips=preliminary_trips,
    )


def aggregate_deliveries(deliveries: DataFrame, output_dir: str) -> StreamJob:
    """Maintain row and trip totals by normalized province and month, skipping duplicate files."""
    deduplicated = deliveries.withColumn("digest", text_digest()).dropDuplicates(
        ["digest"]
    )
    ridership = parse_ridership_rows(parse_data_lines(deduplicated)).dropna(
        subset=["fecha", "cantidad"]
    )
    monthly = ridership.withColumn("month", truncate_to_month("fecha"))
    return _upsert_running_totals(monthly, "month", output_dir, trips=col("cantidad"))


def geocode_new_places(
    raw_ridership: DataFrame, gazetteer: DataFrame, output_dir: str
) -> StreamJob:
    """Geocode and append each normalized place in the micro-batch where it first appears.

    New places are found by an anti-join against the output table, so replaying a batch is
    idempotent. Each batch is reduced to its distinct places first, because streaming deduplication
    would send every row of a hot key to a single task.
    """
    spark = raw_ridership.sparkSession
    folder = f"{output_dir}/table"
    centroids = materialize(get_normalized_centroids(gazetteer))
    files.create_folder(spark, folder)

    def read_known_places() -> DataFrame:
        return spark.read.schema(LOCATED_PLACES).parquet(folder)

    def append_new_places(batch_df: DataFrame, _: int) -> None:
        new_places = distinct_normalized_places(batch_df).join(
            read_known_places(), PLACE, "left_anti"
        )
        new_places.join(centroids, PLACE, "left").write.mode("append").parquet(folder)

    writer = raw_ridership.select(*PLACE).writeStream.foreachBatch(append_new_places)
    return StreamJob(writer, output_dir, read_known_places)


def _upsert_running_totals(
    df: DataFrame, period_col: str, output_dir: str, **measures: Column
) -> StreamJob:
    """Accumulate each batch's row count and summed `measures` by normalized province and period."""
    keys = ["provincia", period_col]
    total_cols = ["n_rows", *measures]
    schema = struct(
        provincia=TEXT, **{period_col: DATE}, **dict.fromkeys(total_cols, LONG)
    )
    table = MonthlyTable(df.sparkSession, f"{output_dir}/table", schema, period_col)

    def add_increments(current: DataFrame, increments: DataFrame) -> DataFrame:
        grouped = current.unionByName(increments).groupBy(*keys)
        return grouped.agg(*(F.sum(name).alias(name) for name in total_cols))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        sums = {name: sum_or_zero(name) for name in measures}
        table.merge(
            sum_by_normalized_keys(batch_df, keys, n_rows=count("*"), **sums),
            add_increments,
            batch_id,
        )

    projected = df.withColumns(measures).select(*keys, *measures)
    return StreamJob(
        projected.writeStream.foreachBatch(merge_batch), output_dir, table.read
    )
