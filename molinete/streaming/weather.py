"""Streaming jobs for weather responses and user lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    unix_micros,
    unix_seconds,
    window,
)

from molinete.functions.responses import HTTP_TOO_MANY_REQUESTS, is_valid_response
from molinete.operators.joins import MAX_SALT_BUCKETS
from molinete.operators.lookups import to_weather_requests, resolve_places
from molinete.operators.weather import parse_first_readings, parse_readings
from molinete.partitioning import get_shuffle_partitions
from molinete.schemas import (
    DATE,
    DOUBLE,
    LONG,
    POINT,
    POINT_READINGS,
    REQUEST,
    TEMPERATURES,
    struct,
)
from molinete.sources import files
from molinete.sources.scratch import materialize
from molinete.sources.upserts import UpsertTable
from molinete.streaming.job import StreamJob, create_append_job, create_upsert_job

# A response matches a request if fetched up to RESPONSE_TTL before or MAX_RESPONSE_DELAY after it.
RESPONSE_TTL = "24 hours"
MAX_RESPONSE_DELAY = "10 minutes"

_READING_KEY = [*POINT, "tz", "fecha"]
_MATCH_SCHEMA = struct(
    lookup_id=LONG, response_id=LONG, fecha=DATE, tmax=DOUBLE, tmin=DOUBLE
)
_SECONDS_PER_DAY = 86_400


def upsert_latest_readings(responses: DataFrame, output_dir: str) -> StreamJob:
    """Upsert the reading with the highest `response_id` for each point, time zone and date.

    Invalid responses leave existing readings intact and are quarantined in `<output_dir>/rejected`.
    """
    spark = responses.sparkSession
    folder = f"{output_dir}/table"
    table = UpsertTable(
        spark, folder, POINT_READINGS, _READING_KEY, precedence=["response_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected = batch_df.filter(~is_valid_response())
        valid = batch_df.filter(is_valid_response())
        rejected.write.mode("overwrite").parquet(
            f"{output_dir}/rejected/batch={batch_id}"
        )
        readings = parse_readings(
            valid, [*POINT, "tz", "response_id"], once_per_date=True
        )
        table.upsert(readings, batch_id)

    return StreamJob(
        responses.writeStream.foreachBatch(upsert_batch), output_dir, table.read
    )


def aggregate_request_failures(
    responses: DataFrame,
    output_dir: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamJob:
    """Count attempts, failures, throttled calls and timeouts per sliding window in UTC."""
    flagged = responses.withColumn("failed", ~is_valid_response())
    window_counts = flagged.groupBy(
        window("fetched_at", window_duration, slide_duration)
    ).agg(
        count("*").alias("attempts"),
        count_if("failed").alias("failures"),
        count_if(col("http_status") == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        count_if(isnull("http_status")).alias("timeouts"),
    )
    flattened = window_counts.select(
        col("window.start").alias("window_start"), "*"
    ).drop("window")
    return create_upsert_job(flattened, output_dir, ["window_start"])


def join_lookups_to_responses(
    lookups: DataFrame,
    responses: DataFrame,
    official_places: DataFrame,
    output_dir: str,
    max_lateness: str | None = None,
) -> StreamJob:
    """Append every match between a lookup and a valid response within the allowed time interval.

    By default both sides are retained indefinitely in tables, so arrival order does not matter.
    Setting `max_lateness` (e.g. '2 days') uses a watermarked stream-stream join, which keeps only
    recent rows in state and drops late data. A job that already has such state keeps using that join.
    """
    layout_path = f"{output_dir}/layout.json"
    if max_lateness or files.exists(lookups.sparkSession, layout_path):
        matches = _join_streams(
            lookups, responses, official_places, layout_path, max_lateness
        )
        return create_append_job(matches, output_dir)
    return _join_via_tables(
        lookups, responses, materialize(official_places), output_dir
    )


def _join_via_tables(
    lookups: DataFrame,
    responses: DataFrame,
    official_places: DataFrame,
    output_dir: str,
) -> StreamJob:
    """Store each request and response once, and emit a match when the later of the two arrives.

    These are batch joins, so Spark handles skewed join keys automatically. Each micro-batch
    overwrites only its own partitions, so replaying a batch is idempotent.
    """
    spark = lookups.sparkSession
    commits_dir = f"{output_dir}/finished_batches"
    lookup_events, response_events = (
        df.select(F.struct("*").alias(name))
        for name, df in {"lookup": lookups, "response": responses}.items()
    )

    def write_batch_and_read_table(
        df: DataFrame, name: str, batch_id: int
    ) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{output_dir}/{name}/batch={batch_id}")
        return spark.read.schema(struct(df.schema, batch=LONG)).parquet(
            f"{output_dir}/{name}"
        )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lookups, new_responses = (
            batch_df.filter(isnotnull(name)).select(f"{name}.*")
            for name in ("lookup", "response")
        )
        resolved_lookups = resolve_places(new_lookups, official_places, stored=True)
        all_requests = write_batch_and_read_table(
            _prepare_requests(resolved_lookups), "questions", batch_id
        )
        all_responses = write_batch_and_read_table(
            _prepare_responses(new_responses), "answers", batch_id
        )
        is_new = col("batch") == batch_id
        is_earlier = col("batch") < batch_id
        matches = _join_overlapping_range(
            all_requests.filter(is_new), all_responses
        ).union(
            _join_overlapping_range(
                all_requests.filter(is_earlier), all_responses.filter(is_new)
            )
        )
        matches.write.mode("overwrite").parquet(f"{output_dir}/table/batch={batch_id}")
        files.create_folder(spark, f"{commits_dir}/batch={batch_id}")

    def read_result() -> DataFrame:
        committed = files.list_names(spark, commits_dir)
        return spark.read.schema(_MATCH_SCHEMA).parquet(
            *(f"{output_dir}/table/{name}" for name in committed)
        )

    events = lookup_events.unionByName(response_events, allowMissingColumns=True)
    return StreamJob(
        events.writeStream.foreachBatch(join_batch), output_dir, read_result
    )


def _join_overlapping_range(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Run `_interval_join` on only the tables' overlapping time range, to reduce the shuffle."""
    requested_at, (lower_bound, upper_bound) = unix_micros("requested_at"), map(
        unix_micros, _get_request_time_bounds()
    )
    min_requested_at, max_requested_at = requests.agg(
        F.min(requested_at), F.max(requested_at)
    ).first()
    request_in_range = requested_at.between(
        *responses.agg(F.min(lower_bound), F.max(upper_bound)).first()
    )
    response_in_range = (upper_bound >= min_requested_at) & (
        lower_bound <= max_requested_at
    )
    return _interval_join(
        requests.filter(request_in_range), responses.filter(response_in_range), REQUEST
    )


def _join_streams(
    lookups: DataFrame,
    responses: DataFrame,
    official_places: DataFrame,
    layout_path: str,
    max_lateness: str | None,
) -> DataFrame:
    """Join the two streams, adding the request day and a salt to the join key to reduce skew."""
    spark = lookups.sparkSession
    # The salt is part of the streaming state, so the bucket count is fixed on the first run.
    layout = {"lanes": min(MAX_SALT_BUCKETS, get_shuffle_partitions(spark))}
    n_salt_buckets = files.get_or_create_json_record(spark, layout_path, layout)[
        "lanes"
    ]
    if max_lateness:
        lookups = lookups.withWatermark("requested_at", max_lateness)
        responses = responses.withWatermark("fetched_at", max_lateness)
    salted_requests = _prepare_requests(
        resolve_places(lookups, official_places)
    ).select(
        "*",
        _to_epoch_day(col("requested_at")).alias("asked_on"),
        pmod(F.hash("lookup_id"), lit(n_salt_buckets)).alias("lane"),
    )
    salted_responses = (
        _prepare_responses(responses)
        .withColumn(
            "asked_on",
            explode(sequence(*map(_to_epoch_day, _get_request_time_bounds()))),
        )
        .withColumn("lane", explode(sequence(lit(0), lit(n_salt_buckets - 1))))
    )
    return _interval_join(
        salted_requests, salted_responses, [*REQUEST, "asked_on", "lane"]
    )


def _prepare_requests(resolved_lookups: DataFrame) -> DataFrame:
    return to_weather_requests(resolved_lookups).select(
        "lookup_id", "requested_at", *REQUEST
    )


def _prepare_responses(responses: DataFrame) -> DataFrame:
    single_day_responses = responses.filter(
        (col("start_date") == col("end_date")) & is_valid_response()
    )
    return parse_first_readings(
        single_day_responses, ["response_id", "fetched_at", *REQUEST], TEMPERATURES
    )


def _get_request_time_bounds() -> tuple[Column, Column]:
    """Return the earliest and latest request timestamps that a response can match."""
    fetched_at = col("fetched_at")
    return fetched_at - expr(f"INTERVAL {MAX_RESPONSE_DELAY}"), fetched_at + expr(
        f"INTERVAL {RESPONSE_TTL}"
    )


def _interval_join(
    requests: DataFrame, responses: DataFrame, join_keys: list[str]
) -> DataFrame:
    matches = requests.join(responses, join_keys).filter(
        col("requested_at").between(*_get_request_time_bounds())
    )
    return matches.withColumn("fecha", col("start_date")).select(*_MATCH_SCHEMA.names)


def _to_epoch_day(moment: Column) -> Column:
    return floor(unix_seconds(moment) / _SECONDS_PER_DAY)
