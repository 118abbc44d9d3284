"""Tests that streaming jobs process micro-batches and restart without data loss or duplicates."""

import os
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, lit

from molinete.operators.joins import BROADCAST_SETTING
from molinete.operators.lookups import get_official_places, resolve_places
from molinete.operators.totals import daily_weather
from molinete.plans.inputs import Inputs
from molinete.queries.catalog import all_queries, load_reference_sql, with_shared_ctes
from molinete.schemas import INPUT_TABLES, MEASURES
from molinete.streaming import ridership, weather
from molinete.streaming.job import create_append_job
from molinete.streaming.replay import ReplacedTableError, replay_table
from tests.comparison import assert_same_table, run_sql
from tests.helpers import to_multiset, make_clean_ridership, session_settings
from tests.odd_tables import (
    NOON,
    make_edge_case_tables,
    make_ridership_row,
    write_tables,
)

STREAM_QUERIES = {
    name: query for name, query in all_queries().items() if name.startswith("stream_")
}
NO_OPTIMIZATIONS_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


class StreamInputFolder:
    """A streaming file source for one input table that tests can append rows to."""

    def __init__(self, spark, base_dir, table_name):
        (base_dir / table_name).mkdir()
        self._spark = spark
        self._folder = str(base_dir / table_name)
        self._schema = INPUT_TABLES[table_name]
        self.stream = spark.readStream.schema(self._schema).parquet(self._folder)

    def deliver(self, rows):
        batch_df = self._spark.createDataFrame(rows, self._schema).coalesce(1)
        batch_df.write.mode("append").parquet(self._folder)


def test_replay_raises_when_single_file_table_is_replaced(spark, tmp_path):
    data_dir = write_tables(tmp_path / "input")
    replay_table(spark, data_dir, "ridership_raw", str(tmp_path))
    write_tables(
        tmp_path / "input",
        ridership_raw=[make_ridership_row("2024-01-05", ("P", "M"), 1)],
    )
    with pytest.raises(ReplacedTableError, match="ridership_raw"):
        replay_table(spark, data_dir, "ridership_raw", str(tmp_path))


def largest_file_share(df):
    row_counts = [count for _, count in df.groupBy(input_file_name()).count().collect()]
    return max(row_counts) / sum(row_counts)


def make_skewed_place(n):
    return ("P", "M" if n % 10 else str(n))


def test_stream_enrichment_spreads_hot_key_across_tasks(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    source = StreamInputFolder(spark, tmp_path, "ridership_updates")
    rows = [
        make_ridership_row("2024-01-05", make_skewed_place(n), 1) for n in range(2000)
    ]
    source.deliver([row | {"update_id": n} for n, row in enumerate(rows)])
    weather_df = make_clean_ridership(spark, rows).withColumns(
        dict.fromkeys(MEASURES, lit(20.0))
    )
    # The holidays table fits under this broadcast threshold, but the weather table does not.
    with session_settings(spark, NO_OPTIMIZATIONS_CONF | {BROADCAST_SETTING: "2000"}):
        static_dfs = daily_weather(weather_df), inputs.holidays(2024)
        result_df = ridership.enrich_messages(
            source.stream, *static_dfs, str(tmp_path / "out")
        ).catch_up()
    assert (
        result_df.filter("tmax = 20").count() == 2000
        and largest_file_share(result_df) < 0.4
    )


def test_stream_place_resolution_spreads_hot_key_across_tasks(spark, odd_dir, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "weather_lookups")
    source.deliver([(n, NOON, *make_skewed_place(n), None, None) for n in range(2000)])
    with session_settings(spark, NO_OPTIMIZATIONS_CONF):
        resolved_df = resolve_places(
            source.stream, get_official_places(Inputs(spark, odd_dir).gazetteer())
        )
        result_df = create_append_job(resolved_df, str(tmp_path / "out")).catch_up()
    assert result_df.count() == 2000 and largest_file_share(result_df) < 0.4


def test_invalid_responses_are_quarantined(spark, odd_dir, tmp_path):
    STREAM_QUERIES["stream_weather_readings"](spark, odd_dir, output_dir=str(tmp_path))
    invalid_ids_sql = "SELECT response_id FROM weather_responses EXCEPT SELECT response_id FROM responses"
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select("response_id")
    assert_same_table(rejected_df, run_sql(odd_dir, with_shared_ctes(invalid_ids_sql)))


def test_upsert_keeps_latest_revision_when_older_message_arrives_after_restart(
    spark, tmp_path
):
    def make_message(update_id, days, trips):
        metadata = {"update_id": update_id, "received_at": NOON + timedelta(days)}
        return make_ridership_row("2024-01-05", ("P", None), trips) | metadata

    def run_upsert():
        job = ridership.upsert_latest_revisions(source.stream, str(tmp_path / "output"))
        return to_multiset(job.catch_up().select("update_id", "cantidad", "versions"))

    source = StreamInputFolder(spark, tmp_path, "ridership_updates")
    source.deliver([make_message(1, days=5, trips=None)])
    assert run_upsert() == {(1, None, 1): 1}
    source.deliver(
        [make_message(2, days=0, trips=7), make_message(1, days=5, trips=None)]
    )
    assert run_upsert() == {(1, None, 2): 1}


def test_running_job_appends_only_new_places_in_each_batch(spark, odd_dir, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "ridership_raw")
    gazetteer_df = Inputs(spark, odd_dir).gazetteer()
    job = ridership.geocode_new_places(
        source.stream, gazetteer_df, str(tmp_path / "output")
    )
    query = job.start(every="100 milliseconds")
    snapshots = []
    try:
        for places in (
            [("LLANURA", "VILLA SOL")],
            [("Llanura", "Villa Sol "), ("X", "Y")],
        ):
            source.deliver(
                [make_ridership_row("2024-01-05", place, 1) for place in places]
            )
            query.processAllAvailable()
            snapshots.append(to_multiset(job.result()))
    finally:
        query.stop()
    matched_row = ("llanura", "villa sol", -35.0, -62.0)
    unmatched_row = ("x", "y", None, None)
    assert snapshots == [{matched_row: 1}, {matched_row: 1, unmatched_row: 1}]


@pytest.mark.parametrize(
    ("first", "max_lateness"),
    [("weather_lookups", None), ("weather_responses", "2 days")],
)
def test_stream_stream_join_is_independent_of_arrival_order(
    spark, odd_dir, tmp_path, first, max_lateness
):
    table_names = ["weather_lookups", "weather_responses"]
    sources = {name: StreamInputFolder(spark, tmp_path, name) for name in table_names}
    job = weather.join_lookups_to_responses(
        *(source.stream for source in sources.values()),
        get_official_places(Inputs(spark, odd_dir).gazetteer()),
        str(tmp_path / "output"),
        max_lateness,
    )
    for name in sorted(sources, key=lambda name: name != first):
        sources[name].deliver(make_edge_case_tables()[name])
        job.catch_up()
    assert job.result().count()
    assert_same_table(
        job.result(), run_sql(odd_dir, load_reference_sql("stream_point_weather"))
    )
