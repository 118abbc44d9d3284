"""End-to-end tests for batch job outputs, reports and restart behavior."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from molinete import cli
from molinete.plans import daily, intake, questions, stages, yearly
from molinete.plans.inputs import Inputs, LiveSources, SourceError
from molinete.plans.run import MissingExtractError, Run
from molinete.queries import diagnostics, modelling
from molinete.queries import intake as intake_queries
from molinete.queries import places as place_queries
from molinete.queries import weather as weather_queries
from molinete.queries.catalog import load_reference_sql
from molinete.schemas import ENRICHED, UNUSED_COLUMNS, MissingColumnsError
from molinete.sources.tables import read_table, get_table_path
from molinete.sources.weather_service import Period
from tests.comparison import assert_same_table, run_sql
from tests.fake_services import (
    FakeListingService,
    FakePlaceService,
    FakeWeatherService,
    endpoint,
    fake_holidays,
)
from tests.helpers import to_multiset, get_data_file_mtimes, read_folder_text
from tests.odd_tables import (
    HEADER,
    GAZETTEER_RECORDS,
    make_edge_case_tables,
    write_tables,
)

RUN_DATE = date(2025, 1, 2)
RUN_PARTITION = f"run_tag={RUN_DATE}"
DAY = date(2024, 1, 15)
QUOTED_CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"'}


def incidents(directory):
    return [json.loads(line) for line in read_folder_text(directory).splitlines()]


def copy_tables_without_columns(spark, source_dir, target_dir, columns):
    """Write a copy of the edge-case tables with the given ridership columns dropped."""
    data_dir = write_tables(target_dir, **make_edge_case_tables())
    pruned_df = read_table(spark, source_dir, "ridership_raw").drop(*columns)
    pruned_df.write.mode("overwrite").parquet(get_table_path(data_dir, "ridership_raw"))
    return data_dir


def test_yearly_job_runs_from_csv_file_and_live_services(spark, tmp_path):
    csv_path = tmp_path / "published.csv"
    csv_path.write_text(
        f"{HEADER}\n"
        '2024-05-01,"SUR, S.A.",007,NO,TREN,LOCAL,RÍO ALTO,CAÑADA VERDE,120,NO\n'
        "2024-05-02,NORTE,A,NO,TREN,LOCAL,LLANURA,VILLA SOL,80,NO\n"
        "2024-05-02,NORTE,B,NO,TREN,LOCAL,NA,S/D,,NO\n",
        encoding="utf-8",
    )
    live = LiveSources(
        ridership_csv=str(csv_path),
        holidays=endpoint(fake_holidays, "{anio}"),
        gazetteer=endpoint(FakeListingService(GAZETTEER_RECORDS, longest=5)),
        weather=endpoint(FakeWeatherService(tmp_path / "calls", refused=(-35.0,))),
    )
    output_dir = tmp_path / "output"
    enriched_df, report = yearly.enrich_year(
        spark, "unused", str(output_dir), RUN_DATE, 2024, live
    )

    may_1, may_2 = date(2024, 5, 1), date(2024, 5, 2)
    weather = (-30.5,) * 4
    holiday = (1, "fijo", "Día del Trabajo")
    no_enrichment = (None,) * 4 + (0, None, None)
    assert set(to_multiset(enriched_df)) == {
        (
            may_1,
            "SUR, S.A.",
            "007",
            "TREN",
            "RÍO ALTO",
            "CAÑADA VERDE",
            120,
            *weather,
            *holiday,
        ),
        (may_2, "NORTE", "A", "TREN", "LLANURA", "VILLA SOL", 80, *no_enrichment),
        (may_2, "NORTE", "B", "TREN", None, "S/D", None, *no_enrichment),
    }
    assert report["weather_matches"] == 1
    assert report["weather_places"] == [("RÍO ALTO", "CAÑADA VERDE")]
    assert len(report["ridership_places"]) == 3
    (failure,) = incidents(
        output_dir / "runs" / "enrich_year" / RUN_PARTITION / "incidents"
    )
    assert (failure["municipio"], failure["error"]) == ("VILLA SOL", "HTTP 429")


@pytest.mark.parametrize("route", ["A, B", "A,\nB"])
def test_published_ridership_selects_only_known_columns_present_in_file(
    spark, tmp_path, route
):
    path = tmp_path / "published.csv"
    path.write_bytes(
        f'CANTIDAD,TARIFA,LINEA\r\n5,1.5,"{route}"\r\nNULL,2,007\r\n'.encode()
    )
    raw_df = Inputs(spark, "unused", LiveSources(str(path))).published_ridership()
    assert raw_df.columns == ["linea", "cantidad"]
    assert to_multiset(raw_df) == {(route, 5): 1, ("007", None): 1}


def test_live_gazetteer_raises_on_pagination_failure(spark, odd_dir):
    live = LiveSources(
        gazetteer=endpoint(
            FakeListingService(GAZETTEER_RECORDS, longest=5, broken_at=10)
        )
    )
    with pytest.raises(SourceError, match="offset 10"):
        Inputs(spark, odd_dir, live).gazetteer()


def test_restart_skips_completed_stages_and_rerun_recomputes_them(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_job(run_date=RUN_DATE):
        return yearly.enrich_year(spark, odd_dir, str(tmp_path), run_date, 2024)

    def failing_join(places, *_):
        return places.withColumn("lat", raise_error("power cut").cast("double"))

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(stages, "weather_at", failing_join)
        run_job()
    extract_dir = tmp_path / "runs" / "enrich_year" / RUN_PARTITION / "ridership"
    landing_dir = tmp_path / "landing" / "ridership_2024"
    extract_mtimes = get_data_file_mtimes(extract_dir)
    landing_mtimes = get_data_file_mtimes(landing_dir)

    expected = run_sql(odd_dir, load_reference_sql("enrich_year"))
    assert_same_table(run_job().rows, expected)
    assert get_data_file_mtimes(extract_dir) == extract_mtimes

    run_job(date(2025, 1, 3))
    other_run_mtimes = get_data_file_mtimes(
        tmp_path / "final" / "enrich_year" / "run_tag=2025-01-03"
    )
    assert_same_table(run_job().rows, expected)
    assert get_data_file_mtimes(extract_dir) != extract_mtimes
    assert get_data_file_mtimes(landing_dir) == landing_mtimes
    assert (
        get_data_file_mtimes(tmp_path / "final" / "enrich_year" / "run_tag=2025-01-03")
        == other_run_mtimes
    )


def test_incomplete_run_is_not_resumed_when_settings_change(spark, odd_dir, tmp_path):
    def extract_and_count(year, n_rows):
        run = Run(Inputs(spark, odd_dir), str(tmp_path), "job", "tag", year=year)
        return run.extract("numbers", lambda: spark.range(n_rows)).count()

    assert [
        extract_and_count(2023, 1),
        extract_and_count(2023, 2),
        extract_and_count(2024, 3),
    ] == [1, 1, 3]


def test_each_stage_runs_standalone_after_upstream_stages(spark, odd_dir, tmp_path):
    def run_stage(stage, *args):
        run = Run(Inputs(spark, odd_dir), str(tmp_path), "by_hand", "tag")
        return run.finish(stage(run, *args)).rows

    with pytest.raises(MissingExtractError, match="ridership"):
        run_stage(stages.extract_places)
    run_stage(stages.extract_ridership, 2024)
    run_stage(stages.extract_holidays, 2024)
    run_stage(stages.extract_gazetteer)
    run_stage(stages.extract_places)
    run_stage(stages.extract_weather, Period.year(2024))
    published_df = run_stage(stages.publish_enriched, "weather_2024")
    assert_same_table(published_df, run_sql(odd_dir, load_reference_sql("enrich_year")))


def test_missing_unused_columns_raise_unless_optional(spark, odd_dir, tmp_path):
    data_dir = copy_tables_without_columns(
        spark, odd_dir, tmp_path / "input", UNUSED_COLUMNS
    )
    output_dir = str(tmp_path / "output")
    with pytest.raises(MissingColumnsError, match="amba"):
        yearly.enrich_year(spark, data_dir, output_dir, RUN_DATE, 2024)
    with pytest.raises(MissingColumnsError, match="amba"):
        intake_queries.clean_ridership(spark, data_dir)

    cleaned_df = intake_queries.clean_ridership(spark, data_dir, excuse_unused=True)
    assert_same_table(
        cleaned_df, run_sql(odd_dir, load_reference_sql("clean_ridership"))
    )
    february = date(2024, 2, 1), date(2024, 2, 29)
    result = yearly.enrich_date_range(
        spark, data_dir, output_dir, "february", *february
    )
    assert_same_table(
        result.rows, run_sql(odd_dir, load_reference_sql("enrich_date_range"))
    )


def test_date_range_across_year_boundary_preserves_holiday_flags(
    spark, odd_dir, tmp_path
):
    date_range = date(2024, 12, 15), date(2025, 1, 15)
    enriched_df, _ = yearly.enrich_date_range(
        spark, odd_dir, str(tmp_path), "new_year", *date_range
    )
    flags_sql = f"SELECT fecha, is_feriado FROM ({load_reference_sql('enrich_year')})"
    assert_same_table(
        enriched_df.select("fecha", "is_feriado"), run_sql(odd_dir, flags_sql)
    )


def test_jobs_share_output_dir_and_rerun_overwrites_only_own_files(
    spark, odd_dir, tmp_path, capsys
):
    date_args = [
        "--run-date",
        str(RUN_DATE),
        "--day",
        str(DAY),
        "--start",
        "2024-02-01",
    ]
    path_args = ["--input", odd_dir, "--output", str(tmp_path)]
    cli.main(["publish-all", *path_args, *date_args, "--end", "2024-02-29"])
    reports = json.loads(capsys.readouterr().out)
    assert [report["ridership_landing_reused"] for report in reports.values()] == [
        False,
        True,
        True,
    ]
    yearly_df = spark.read.csv(
        str(tmp_path / "final" / "enrich_year" / RUN_PARTITION), **QUOTED_CSV_OPTIONS
    )
    assert {row.fecha[:7] for row in yearly_df.dropna(subset="tmax").collect()} == {
        "2024-02"
    }

    mtimes_before = get_data_file_mtimes(tmp_path / "final") | get_data_file_mtimes(
        tmp_path / "runs"
    )
    daily.enrich_single_day(spark, odd_dir, str(tmp_path), RUN_DATE, DAY)
    overwritten = mtimes_before.items() - get_data_file_mtimes(tmp_path).items()
    assert overwritten and all("/enrich_single_day/" in path for path, _ in overwritten)


def test_live_lookups_are_requested_once_and_restart_retries_only_failures(
    spark, odd_dir, tmp_path
):
    weather_service = FakeWeatherService(tmp_path / "weather_calls")

    def run_lookups(call_log_name, is_down=False):
        place_service = FakePlaceService(tmp_path / call_log_name, is_down)
        live = LiveSources(
            gazetteer=endpoint(place_service), weather=endpoint(weather_service)
        )
        log = questions.serve_lookups(
            Inputs(spark, odd_dir, live), str(tmp_path / "output")
        )
        return log.collect(), place_service.calls(), live

    log, calls, _ = run_lookups("outage", is_down=True)
    assert len(log) == len(calls) and all(row.failed for row in log)
    assert {(call["max"], call["timeout"]) for call in calls} == {("1", 20.0)}

    log, second_calls, _ = run_lookups("recovered")
    assert len(second_calls) == len(calls)
    restart_log, third_calls, live = run_lookups("restart")
    assert sorted(restart_log, key=str) == sorted(log, key=str)
    assert 0 < len(third_calls) == sum(row.failed for row in log) < len(calls)
    assert (
        0 < len(weather_service.calls()) == sum(row.service == "weather" for row in log)
    )

    output_df = spark.read.parquet(str(tmp_path / "output" / "answers"))
    assert to_multiset(output_df) == to_multiset(
        weather_queries.point_weather(spark, odd_dir, live=live)
    )
    assert {row.tmax for row in output_df.where("error IS NULL").collect()} == {-30.5}
    places_df = place_queries.lookup_place(spark, odd_dir, live=live)
    assert {row.municipio_id for row in places_df.collect()} == {"7", None}


def test_cli_sets_query_date_range(spark, odd_dir, tmp_path):
    path_args = ["--input", odd_dir, "--output", str(tmp_path)]
    cli.main(
        [
            "query",
            "weather_range",
            *path_args,
            "--start",
            "2024-02-01",
            "--end",
            "2024-02-29",
        ]
    )
    weather_df = spark.read.parquet(str(tmp_path / "result")).dropna(subset="fecha")
    assert {row.fecha.month for row in weather_df.collect()} == {2}


@pytest.mark.parametrize(
    "query",
    [
        place_queries.build_gazetteer,
        place_queries.geocode_places,
        intake_queries.clean_ridership_day,
    ],
)
def test_extracts_report_their_row_counts(spark, odd_dir, tmp_path, query):
    n_rows = query(spark, odd_dir, output_dir=str(tmp_path)).count()
    (report_path,) = tmp_path.glob("*/_REPORT")
    assert n_rows and json.loads(report_path.read_bytes()) == {"rows": n_rows}


def test_capitals_without_coordinates_are_reported(spark, odd_dir, tmp_path):
    place_queries.province_coordinates(spark, odd_dir, output_dir=str(tmp_path))
    assert incidents(tmp_path / "incidents") == [
        {"provincia": "Islas", "municipio": "Faro"}
    ]


def test_summarize_results_writes_preview(spark, odd_dir, tmp_path):
    diagnostics.summarize_results(spark, odd_dir, output_dir=str(tmp_path))
    preview = json.loads((tmp_path / "preview.json").read_bytes())
    assert preview["columns"] == ENRICHED.names[:11]
    assert [len(row) for row in preview["rows"]] == [11] * 5


def test_cluster_report_includes_cluster_sizes(spark, small_dir, tmp_path):
    routes_df = modelling.cluster_route_profiles(
        spark, small_dir, output_dir=str(tmp_path)
    )
    reported_clusters = json.loads((tmp_path / "clusters.json").read_bytes())[
        "clusters"
    ]
    sizes = dict(routes_df.groupBy("cluster").count().collect())
    assert (
        len(sizes) > 1
        and dict(list(cluster.values())[:2] for cluster in reported_clusters) == sizes
    )


def test_fallback_list_accepts_place_names(spark, odd_dir, tmp_path):
    job = yearly.enrich_year_with_fallback
    _, report = job(spark, odd_dir, str(tmp_path), RUN_DATE, 2024, names=["sin centro"])
    places_df = spark.read.parquet(
        str(tmp_path / "runs" / job.__name__ / RUN_PARTITION / "places")
    )
    fallback_df = places_df.where("coord_source = 'provincia'").select(
        "municipio", "lat"
    )
    assert to_multiset(fallback_df) == {("SIN CENTRO", -30.5): 1}
    assert report["capitals_without_coordinates"] == 1


def test_single_day_job_reports_output_statistics(spark, odd_dir, tmp_path):
    enriched_df, report = daily.enrich_single_day(
        spark, odd_dir, str(tmp_path), RUN_DATE, DAY
    )
    enriched_pdf = enriched_df.toPandas()
    assert report["row_count"] == len(enriched_pdf)
    assert report["columns"] == list(enriched_pdf)
    assert len(report["first_rows"]) == 5
    for measure, statistics in report["statistics"].items():
        assert list(statistics.values()) == pytest.approx(
            enriched_pdf[measure].describe().tolist()
        )
    run_metadata = json.loads(
        (
            tmp_path / "runs" / "enrich_single_day" / RUN_PARTITION / "run.json"
        ).read_bytes()
    )
    assert run_metadata["finished"]
    assert (
        run_metadata["stages"]["ridership"]["rows"]
        == Inputs(spark, odd_dir).ridership(DAY).count()
    )


def test_daily_job_overwrites_only_its_own_partition(spark, odd_dir, tmp_path):
    first_result = to_multiset(
        daily.enrich_day_by_place(spark, odd_dir, str(tmp_path), DAY)
    )
    daily.enrich_day_by_place(spark, odd_dir, str(tmp_path), date(2024, 1, 16))
    other_day_mtimes = get_data_file_mtimes(tmp_path / "day=2024-01-16")
    assert (
        to_multiset(daily.enrich_day_by_place(spark, odd_dir, str(tmp_path), DAY))
        == first_result
    )
    assert get_data_file_mtimes(tmp_path / "day=2024-01-16") == other_day_mtimes


@pytest.mark.parametrize(
    ("year", "error"),
    [
        (2022, "malformed JSON"),
        (2021, "HTTP 500"),
        (2019, "not a JSON array"),
        (1999, "no response"),
    ],
)
def test_intake_reports_holiday_errors_and_raises_in_strict_mode(
    spark, odd_dir, tmp_path, year, error
):
    with pytest.raises(SourceError, match=error):
        intake.land_and_clean(
            spark, odd_dir, str(tmp_path), RUN_DATE, year, strict=True
        )
    _, report = intake.land_and_clean(spark, odd_dir, str(tmp_path), RUN_DATE, year)
    assert report["holiday_error"] == error
    assert report["ridership_columns"] == HEADER.split(",")


def test_accepted_and_quarantined_counts_sum_to_input_count(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, "ridership_raw")
    rejected = intake.quarantine_ridership(raw_df, str(tmp_path), 2024).agg(
        F.sum("rejected")
    )
    accepted = to_multiset(spark.read.parquet(str(tmp_path / "accepted")))
    assert set(accepted.values()) == {1}
    assert len(accepted) + rejected.first()[0] == raw_df.count()


def test_malformed_lines_are_quarantined_with_file_id(spark, odd_dir, tmp_path):
    intake_queries.read_ridership_files(spark, odd_dir, output_dir=str(tmp_path))
    lines = incidents(tmp_path / "incidents" / "unsound_lines")
    assert len(lines) == 6
    assert {"file_id": 48, "reason": "broken_quoting", "line": '"2024-01-01,3'} in lines
    assert {"file_id": 48, "reason": "field_count", "line": "2024-01-01,1,2"} in lines


def test_holiday_notices_fall_back_to_defaults_and_log_affected_years(
    spark, odd_dir, tmp_path
):
    default_holidays = [
        {"fecha": "{anio}-12-25", "nombre": "Navidad"},
        {"nombre": "Otro"},
    ]
    notices_df = intake_queries.holiday_notices_with_default(
        spark,
        odd_dir,
        default=default_holidays,
        greeting="100% sure",
        output_dir=str(tmp_path),
    )
    assert sorted(notices_df.where("anio = 2018").collect()) == [
        (2018, 1, 2, True, "Navidad falls on 2018-12-25! 100% sure"),
        (2018, 2, 2, True, "Otro falls on null! 100% sure"),
    ]
    assert sorted(incident["anio"] for incident in incidents(tmp_path)) == [
        2018,
        2019,
        2021,
        2022,
    ]


def test_aborted_listings_are_logged_with_failed_offset(spark, odd_dir, tmp_path):
    place_queries.read_paged_listings(spark, odd_dir, output_dir=str(tmp_path))
    failed_offsets = {
        incident["listing_id"]: incident["failed_offset"]
        for incident in incidents(tmp_path)
    }
    assert failed_offsets == {3: 1, 4: 0, 5: 0, 6: 0}


def test_cli_runs_job_and_prints_report(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "intake",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
            "--run-date",
            "2025-01-02",
        ]
    )
    assert sorted(json.loads(capsys.readouterr().out)["holiday_columns"]) == [
        "fecha",
        "nombre",
        "tipo",
    ]


def test_cli_lists_queries_and_writes_results(spark, odd_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "top_routes" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "top_routes",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
            "--n",
            "2",
        ]
    )
    top_two_sql = (
        f"SELECT * FROM ({load_reference_sql('top_routes')}) WHERE position <= 2"
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "result")), run_sql(odd_dir, top_two_sql)
    )


def test_landing_data_is_profiled_with_inferred_schema(spark, small_dir):
    raw_pdf = read_table(spark, small_dir, "ridership_raw").toPandas()
    profile = (
        intake_queries.csv_scan_inferred(spark, small_dir)
        .orderBy("position")
        .toPandas()
    )
    assert profile.column_name.tolist() == HEADER.split(",")
    assert profile.data_type.tolist() == ["string"] * 8 + ["int", "string"]
    assert set(profile.n_rows) == {len(raw_pdf)}
    assert profile.n_missing.tolist() == raw_pdf.isna().sum().tolist()


def test_csv_type_inference_supports_sampling(spark, small_dir):
    full_scan_df = intake_queries.infer_csv_types(spark, small_dir)
    assert to_multiset(
        intake_queries.infer_csv_types(spark, small_dir, sample_ratio=1.0)
    ) == to_multiset(full_scan_df)
    empty_sample_df = intake_queries.infer_csv_types(spark, small_dir, sample_ratio=0.0)
    assert to_multiset(empty_sample_df) == to_multiset(
        full_scan_df.withColumn("inferred_type", lit("string"))
    )


def test_extract_options_control_date_column_and_spelling(spark, odd_dir):
    holidays = intake_queries.clean_holidays(
        spark, odd_dir, date_column="fecha_feriado"
    )
    assert holidays.columns == ["fecha_feriado", "tipo", "nombre"]
    gazetteer = place_queries.build_gazetteer(spark, odd_dir, official_spelling=True)
    assert ("Río Alto", "São Bento", -30.7, -60.5) in to_multiset(gazetteer)
