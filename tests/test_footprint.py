"""Tests that limit shuffle volume and output size. All test data is synthetic."""

import gzip
import json
import re
import time
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, md5, startswith

from molinete.models.prediction import SERIES_KEYS, build_series_days
from molinete.operators import codebook, revisions
from molinete.operators.joins import BROADCAST_SETTING
from molinete.operators.reconciliation import reconcile
from molinete.operators.search import find_partial_candidates
from molinete.operators.spelling import find_similar_names
from molinete.operators.totals import daily_trips
from molinete.operators.weather import get_failed_requests
from molinete.plans.inputs import Inputs
from molinete.queries.catalog import all_queries, load_reference_sql
from molinete.schemas import RIDERSHIP
from molinete.session import releasing_shuffles
from molinete.sources.csv_files import read_tagged, write_tagged
from molinete.sources.landing import land_ridership
from molinete.sources.monthly import write_by_month
from molinete.sources.scratch import materialize
from molinete.sources.weather_service import (
    Period,
    RecordedWeatherService,
    CachedWeatherService,
)
from tests.comparison import assert_same_table, run_sql
from tests.helpers import to_multiset, session_settings
from tests.odd_tables import (
    PLACES,
    make_edge_case_tables,
    make_ridership_row,
    write_tables,
)

QUERIES = all_queries()
N_ROUTES, N_DAYS = 200, 40
LONG_BODY = json.dumps({"daily": {"time": ["2024-01-01"] * 2000}})


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write the edge-case tables with enough extra routes that no original route is a hot key."""
    tables = make_edge_case_tables()
    tables["ridership_raw"] += [
        make_ridership_row(
            date(2024, 1, 1) + timedelta(day),
            PLACES[n % len(PLACES)],
            n + day,
            ("BUS", str(n)),
        )
        for day in range(N_DAYS)
        for n in range(N_ROUTES)
    ]
    tables["ridership_raw"] += [
        make_ridership_row("2024-01-20", PLACES[0], 5, ("BUS", "hot"))
    ] * N_ROUTES
    return write_tables(tmp_path_factory.mktemp("busy"), **tables)


def run_checked(spark, name, data_dir, **options):
    result_df = QUERIES[name](spark, data_dir, **options)
    assert_same_table(result_df, run_sql(data_dir, load_reference_sql(name)))
    return result_df


def assert_compressed_csv(directory, first_column):
    compressed = [path.read_bytes() for path in directory.rglob("part-*")]
    decompressed = list(map(gzip.decompress, compressed))
    assert all(
        content.startswith(f"{first_column},".encode()) for content in decompressed
    )
    assert 3 * sum(map(len, compressed)) < sum(map(len, decompressed))


def test_enrich_date_range_compresses_landing_and_output(spark, busy_dir, tmp_path):
    run_checked(spark, "enrich_date_range", busy_dir, output_dir=str(tmp_path))
    assert_compressed_csv(tmp_path / "landing" / "ridership_2024", "DIA_TRANSPORTE")
    assert_compressed_csv(tmp_path / "final", "fecha")


@pytest.fixture
def no_broadcasts(spark):
    """Lower the broadcast threshold so that only the holidays table fits."""
    settings = {BROADCAST_SETTING: "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written during a test."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, rows):
        written_dfs.append(rows)
        original_init(writer, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


def assert_shuffles_exclude_names(*dfs):
    explain = dfs[0].sparkSession._jvm.PythonSQLUtils.explainString
    plans = "".join(explain(df._jdf.queryExecution(), "formatted") for df in dfs)
    shuffles = re.findall(r"\) Exchange\nInput.*cantidad.*", plans)
    assert shuffles and not any("empresa" in columns for columns in shuffles)


def test_stored_weather_is_joined_without_shuffling_names(
    spark, busy_dir, no_broadcasts, written
):
    run_checked(spark, "enrich_ridership", busy_dir)
    assert_shuffles_exclude_names(*written)


def test_codebook_assigns_unique_codes_on_hash_collision(spark, monkeypatch):
    original_hash = codebook._hash
    monkeypatch.setattr(
        codebook, "_hash", lambda names, n: original_hash(names, n) if n else lit(0)
    )
    pairs = [("a", None), (None, "a"), (None, None), ("", "a"), ("a", ""), ("a", "")]
    df = spark.createDataFrame(pairs, "one string, other string")
    encoder = codebook.Codebook.of(df, df.columns)
    assert to_multiset(encoder.decode(encoder.encode(df))) == to_multiset(df)


def test_enrich_year_does_not_shuffle_names(spark, busy_dir, no_broadcasts, written):
    run_checked(spark, "enrich_year", busy_dir)
    assert_shuffles_exclude_names(*written)


def list_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for local_dir in disk_manager.localDirsString()
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


@pytest.mark.parametrize("chosen", [None, "false", "true"])
def test_releasing_shuffles_preserves_session_config(spark, chosen):
    session = spark.newSession()
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if chosen:
        session.conf.set(config_key, chosen)
    with pytest.raises(InterruptedError), releasing_shuffles(session):
        assert session.conf.get(config_key) == (chosen or "true")
        raise InterruptedError
    assert session.conf.get(config_key, None) == chosen


def test_publish_all_datasets_compresses_output(spark, busy_dir, tmp_path):
    run_checked(spark, "publish_all_datasets", busy_dir, output_dir=str(tmp_path))
    for job in ("enrich_year", "enrich_year_with_fallback", "enrich_single_day"):
        assert_compressed_csv(tmp_path / "final" / job, "fecha")


def test_stream_point_weather_stores_each_response_once(spark, busy_dir, tmp_path):
    run_checked(spark, "stream_point_weather", busy_dir, output_dir=str(tmp_path))
    response_counts = to_multiset(
        spark.read.parquet(str(tmp_path / "answers")).select("response_id")
    )
    assert set(response_counts.values()) == {1}
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_write_by_month_leaves_config_set_for_concurrent_writes(spark, tmp_path):
    session = spark.newSession()
    write_by_month(session.sql("SELECT date'2024-01-05' AS fecha"), str(tmp_path))
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "24"


def shuffled_rows(rows):
    """Execute the DataFrame and return the number of shuffle records written."""
    return sum_shuffle_metric(rows, "shuffleRecordsWritten")


def get_shuffle_bytes(rows):
    """Execute the DataFrame and return its uncompressed shuffle size in bytes."""
    return sum_shuffle_metric(rows, "dataSize")


def sum_shuffle_metric(rows, metric):
    def sum_subtree(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        children = node.children()
        total = sum(sum_subtree(children.apply(i)) for i in range(children.size()))
        if node_type == "ShuffleExchangeExec":
            total += node.metrics().apply(metric).value()
        return total

    rows.collect()
    return sum_subtree(rows._jdf.queryExecution().executedPlan())


def make_requests_and_service(spark):
    """Build requests for four points and a service that replays recorded responses.

    The first point succeeds, the next two fail, and the last has no recorded response.
    """
    attempts = [(1, 1.0, 200, LONG_BODY), (2, 1.0, 500, "{}")]
    attempts += [(3, 2.0, 500, "{}"), (None, 3.0, 500, "{}")]
    schema = "response_id long, lat double, http_status int, body string"
    points = spark.range(1, 5).selectExpr("double(id) AS lat", "-60D AS lon")
    requests = Period.year(2024).requests(points)
    responses = materialize(
        spark.createDataFrame(attempts, schema).join(requests, "lat")
    )
    return requests, RecordedWeatherService(responses)


def test_recorded_weather_is_shuffled_only_for_lookup_and_ranking(spark, no_broadcasts):
    requests, service = make_requests_and_service(spark)
    responses = service.answer(requests)
    assert 0 < get_shuffle_bytes(responses) < 2.5 * len(LONG_BODY)
    assert to_multiset(
        responses.select("lat", "body", col("error") == "not recorded")
    ) == {
        (1.0, LONG_BODY, None): 1,
        (2.0, None, False): 1,
        (3.0, None, False): 1,
        (4.0, None, True): 1,
    }


def test_get_failed_requests_does_not_shuffle_cached_bodies(
    spark, no_broadcasts, tmp_path
):
    requests, service = make_requests_and_service(spark)
    cached_service = CachedWeatherService(service, str(tmp_path / "answers"))
    cached_service.answer(requests)
    places = requests.selectExpr(
        "'RÍO' AS provincia", "'VILLA' AS municipio", "lat", "lon"
    )
    failures = get_failed_requests(places, cached_service.answer(requests))
    assert 0 < get_shuffle_bytes(failures) < len(LONG_BODY)
    assert to_multiset(failures.select("lat")) == {(2.0,): 1, (3.0,): 1, (4.0,): 1}


def test_upsert_does_not_shuffle_unchanged_rows(spark, busy_dir, no_broadcasts):
    inputs = Inputs(spark, busy_dir)
    updates = revisions.clean_updates(inputs.table("ridership_updates"))
    merged = revisions.apply_updates(
        revisions.to_revised_schema(inputs.table("ridership_raw")), updates
    )
    assert 0 < shuffled_rows(merged) < N_ROUTES * N_DAYS / 4
    run_checked(spark, "upsert_ridership", busy_dir)


def test_revision_impact_shuffles_only_revised_rows(spark, busy_dir, no_broadcasts):
    impact = run_checked(spark, "revision_impact", busy_dir)
    assert 0 < shuffled_rows(impact) < N_ROUTES * N_DAYS / 4


def make_route_counts(spark, n_routes):
    return spark.range(n_routes).selectExpr(
        "date'2024-01-05' AS fecha",
        "'BUS' AS empresa",
        "string(id) AS linea",
        "'OMNIBUS' AS tipo_transporte",
        "'RÍO' AS provincia",
        "'VILLA' AS municipio",
        "5L AS cantidad",
    )


def test_revision_impact_shuffles_each_row_and_update_once(spark, no_broadcasts):
    ridership = make_route_counts(spark, 1000)
    updates = ridership.drop("cantidad").selectExpr(
        "*",
        "7L AS cantidad",
        "'NO' AS dato_preliminar",
        "bigint(linea) AS update_id",
        "timestamp'2024-02-01' AS received_at",
    )
    impact = revisions.revision_impact(ridership, updates)
    assert 0 < shuffled_rows(impact) < 2100
    assert to_multiset(impact) == {("rio", date(2024, 1, 1), 1000, 0, 5000, 7000): 1}


def test_upsert_groups_updates_once(spark, no_broadcasts, written):
    def make_revised_counts(n_routes, trips, update_id):
        update_columns = {
            "cantidad": lit(trips).cast("long"),
            "dato_preliminar": lit("NO"),
            "update_id": lit(update_id).cast("long"),
            "received_at": lit(update_id).cast("timestamp"),
        }
        return make_route_counts(spark, n_routes).withColumns(update_columns)

    merged = revisions.apply_updates(
        make_revised_counts(1200, 5, None), make_revised_counts(1000, 7, 1)
    )
    assert 0 < sum(map(shuffled_rows, [*written, merged])) < 3400
    assert to_multiset(merged.select("cantidad", "update_id")) == {
        (7, 1): 1000,
        (5, None): 200,
    }


def test_reconcile_shuffles_only_reported_counts(spark, busy_dir, no_broadcasts):
    reconciled = run_checked(spark, "reconcile_operator_reports", busy_dir)
    assert 0 < shuffled_rows(reconciled) < N_ROUTES * N_DAYS / 4


def test_reconcile_matches_reports_to_published_counts_in_one_shuffle(
    spark, no_broadcasts, written
):
    header = "DIA_TRANSPORTE,NOMBRE_EMPRESA,LINEA,PROVINCIA,MUNICIPIO,CANTIDAD\n"
    csv_text = header + "".join(
        f"2024-01-05,BUS,{n},Rio,Villa,7\n" for n in range(1000)
    )
    deliveries = spark.sql("SELECT 1L AS file_id, timestamp'2024-02-01' AS received_at")
    deliveries = deliveries.withColumn("csv_text", lit(csv_text))
    reconciled = reconcile(deliveries, make_route_counts(spark, 1000))
    assert 0 < sum(map(shuffled_rows, [*written, reconciled])) < 3200
    assert to_multiset(reconciled.select("reported", "published", "status")) == {
        (7, 5, "differs"): 1000
    }


def test_duplicates_are_quarantined_without_shuffling_names(spark, busy_dir, written):
    run_checked(spark, "quarantine_ridership", busy_dir)
    assert_shuffles_exclude_names(*(df for df in written if "copies" in df.columns))


def test_compressed_landing_files_are_reused(spark, busy_dir, tmp_path):
    source = Inputs(spark, busy_dir).published_ridership
    assert [land_ridership(spark, source, str(tmp_path)) for _ in range(2)] == [
        False,
        True,
    ]
    assert_compressed_csv(tmp_path, "DIA_TRANSPORTE")


def test_build_series_days_shuffles_one_row_per_series(spark, busy_dir):
    inputs = Inputs(spark, busy_dir)
    series_days = build_series_days(inputs.ridership(), inputs.holidays())
    assert 0 < shuffled_rows(series_days) < 2 * N_ROUTES
    assert to_multiset(
        series_days.select(*SERIES_KEYS, "fecha", "trips")
    ) == to_multiset(daily_trips(inputs.ridership(), SERIES_KEYS))


def test_settled_ridership_does_not_shuffle_names(spark, busy_dir):
    assert_shuffles_exclude_names(QUERIES["settled_ridership"](spark, busy_dir))
    run_checked(spark, "settled_ridership", busy_dir)


def test_find_similar_names_does_not_shuffle_unmatched_probe_keys(spark, no_broadcasts):
    input_names = spark.range(200).select(
        md5(col("id").cast("string")).alias("municipio")
    )
    known_names = spark.range(5).select(md5(col("id").cast("string")).substr(2, 31))
    pairs = find_similar_names(input_names, known_names.toDF("municipio"))
    assert 0 < shuffled_rows(pairs) < 2000
    assert to_multiset(pairs.select("distance")) == {(1,): 5}


def test_unmatched_prefixes_are_not_written_or_shuffled(spark, no_broadcasts, written):
    known_names = spark.range(1000).selectExpr(
        "'*' AS scope", "md5(string(id)) AS other"
    )
    input_names = spark.range(5).selectExpr(
        "'*' AS scope", "left(md5(string(id)), 8) AS name"
    )
    pairs = find_partial_candidates(input_names, known_names)
    assert 0 < sum(df.count() for df in written) < 1000
    assert 0 < sum(map(shuffled_rows, [*written, pairs])) < 2000
    assert to_multiset(pairs.select(startswith("other", "name"))) == {(True,): 5}


def test_enrich_first_day_compresses_output(spark, busy_dir, tmp_path):
    run_checked(spark, "enrich_first_day", busy_dir, output_dir=str(tmp_path))
    assert_compressed_csv(tmp_path / "final", "fecha")


def test_enrich_single_day_compresses_landing_and_output(spark, busy_dir, tmp_path):
    run_checked(spark, "enrich_single_day", busy_dir, output_dir=str(tmp_path))
    assert_compressed_csv(tmp_path / "landing" / "ridership_2024", "DIA_TRANSPORTE")
    assert_compressed_csv(tmp_path / "final", "fecha")


def test_rerun_overwrites_compressed_output(spark, busy_dir, tmp_path):
    ridership = Inputs(spark, busy_dir).ridership()
    for df in (ridership.limit(10), ridership):
        write_tagged(df, str(tmp_path), "a")
    assert to_multiset(
        read_tagged(spark, str(tmp_path), RIDERSHIP).drop("run_tag")
    ) == to_multiset(ridership)
    assert_compressed_csv(tmp_path, "fecha")


def test_schema_is_inferred_from_compressed_landing_files(spark, busy_dir, tmp_path):
    profile = QUERIES["csv_scan_inferred"](spark, busy_dir, output_dir=str(tmp_path))
    trips_profile = profile.filter("column_name = 'CANTIDAD'").first()
    assert (trips_profile.data_type, trips_profile.n_rows) == (
        "int",
        Inputs(spark, busy_dir).ridership().count(),
    )
    assert_compressed_csv(tmp_path, "DIA_TRANSPORTE")


def test_extract_is_compressed_unless_disabled_in_session_config(
    spark, busy_dir, tmp_path
):
    run_checked(spark, "clean_ridership", busy_dir, output_dir=str(tmp_path))
    assert_compressed_csv(tmp_path, "fecha")
    with session_settings(spark, {"spark.molinete.csvCompression": "none"}):
        run_checked(spark, "clean_ridership", busy_dir, output_dir=str(tmp_path))
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".csv"}
