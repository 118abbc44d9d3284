"""Tests for CSV and JSON I/O, the landing zone, monthly and upsert tables, and scratch storage."""

import csv
import json
import random
from datetime import date
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from molinete.schemas import (
    DATE,
    LONG,
    RIDERSHIP_RAW,
    TEXT,
    MissingColumnsError,
    struct,
)
from molinete.sources import csv_files, landing
from molinete.sources.json_files import read_json_lines, write_json_lines
from molinete.sources.monthly import MonthlyTable, read_date_range, write_by_month
from molinete.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_shared_folder,
)
from molinete.sources.tables import read_table
from molinete.sources.upserts import UpsertTable
from tests.helpers import (
    to_multiset,
    get_data_file_mtimes,
    session_settings,
    read_folder_text,
)

COUNTS_SCHEMA = struct(name=TEXT, trips=LONG)
DATED_SCHEMA = struct(fecha=DATE, trips=LONG)
JANUARY, FEBRUARY, MARCH = (date(2024, month, 10) for month in (1, 2, 3))

special_char_text = st.none() | st.text('a"\\, \t\r\n#ñ\0')


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(special_char_text, st.none() | st.floats(allow_nan=False)),
        min_size=30,
    )
)
def test_csv_round_trip_is_lossless(spark, records):
    df = spark.createDataFrame(records, "name string, measure double")
    assert to_multiset(
        csv_files.write_extract(df, create_scratch_folder(spark))
    ) == to_multiset(df)


def test_csv_escapes_quotes_and_writes_null_as_empty(spark, tmp_path):
    df = spark.createDataFrame(
        [('a "b", c', None), (" d\\ ", 1)], COUNTS_SCHEMA
    ).coalesce(1)
    csv_files.write_csv(df, str(tmp_path))
    assert read_folder_text(tmp_path) == 'name,trips\n"a ""b"", c",\n d\\ ,1\n'


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "counts.csv"
    path.write_bytes(
        "\N{BYTE ORDER MARK}TRIPS,EXTRA,NAME\r\n3,x,007\r\nmany,y,NA\r\n".encode()
    )
    assert to_multiset(
        csv_files.read_csv_by_name(spark, str(path), COUNTS_SCHEMA, null_tokens=True)
    ) == {
        ("007", 3): 1,
        (None, None): 1,
    }


def test_missing_csv_column_raises_unless_optional(spark, tmp_path):
    path = tmp_path / "counts.csv"
    path.write_text("name\nx\n")
    with pytest.raises(MissingColumnsError, match="trips"):
        csv_files.read_csv_by_name(spark, str(path), COUNTS_SCHEMA)
    assert to_multiset(
        csv_files.read_csv_by_name(spark, str(path), COUNTS_SCHEMA, ["trips"])
    ) == {("x", None): 1}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_csv_preserves_multiline_fields_across_partitions(
    spark, tmp_path, line_end
):
    rng = random.Random(0)
    path = tmp_path / "counts.csv"
    names = [
        "".join(rng.choices('ab", \n\n', k=rng.randint(1, 12))) for _ in range(600)
    ]
    rows = [(name, n) for n, name in enumerate([*names, "long\n" * 400])]
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([("name", "trips"), *rows])
        file.write(f'5" disk,-1{line_end}{line_end}last,-2')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 10
        actual = to_multiset(
            csv_files.read_csv_by_name(
                spark, str(path), COUNTS_SCHEMA, large_files=True
            )
        )
    assert actual == dict.fromkeys([*rows, ('5" disk', -1), ("last", -2)], 1)


def test_extract_reports_row_count(spark, tmp_path):
    csv_files.write_extract(spark.range(7), str(tmp_path))
    assert json.loads((tmp_path / "_REPORT").read_bytes()) == {"rows": 7}


def test_csv_schema_can_be_inferred(spark, tmp_path):
    path = tmp_path / "unknown.csv"
    path.write_text("day,trips,share\n2024-01-05,3,1\n2024-01-06,4,0.5\n")
    inferred_df = csv_files.read_csv_inferred(spark, str(path))
    assert inferred_df.dtypes == [
        ("day", "date"),
        ("trips", "int"),
        ("share", "double"),
    ]


def test_rerun_overwrites_only_its_tag_partition(spark, tmp_path):
    def write_run(tag, *records):
        csv_files.write_tagged(
            spark.createDataFrame(list(records), COUNTS_SCHEMA), str(tmp_path), tag
        )

    write_run("2025-01-01", ("first", 1))
    write_run("007", ("other", 2))
    write_run("emptied", ("gone", 3))
    write_run("stopped", ("partial", 4))
    (tmp_path / "run_tag=stopped" / "_SUCCESS").unlink()
    mtimes_before = get_data_file_mtimes(tmp_path / "run_tag=007")
    write_run("2025-01-01", ("again", 5))
    write_run("emptied")
    assert get_data_file_mtimes(tmp_path / "run_tag=007") == mtimes_before
    assert to_multiset(csv_files.read_tagged(spark, str(tmp_path), COUNTS_SCHEMA)) == {
        ("2025-01-01", "again", 5): 1,
        ("007", "other", 2): 1,
    }


def test_tag_with_path_traversal_is_rejected():
    with pytest.raises(ValueError, match="tag"):
        csv_files.get_tag_folder("output", "a/../..")


def test_json_lines_keep_accents_unescaped(spark, tmp_path):
    df = spark.createDataFrame([("Cañada", 1), (None, None)], COUNTS_SCHEMA)
    write_json_lines(df, str(tmp_path))
    assert "Cañada" in read_folder_text(tmp_path)
    assert to_multiset(
        read_json_lines(spark, str(tmp_path), COUNTS_SCHEMA)
    ) == to_multiset(df)


def test_landing_reuses_complete_output_and_overwrites_incomplete_output(
    spark, odd_dir, tmp_path
):
    folder = str(tmp_path)
    raw_df = read_table(spark, odd_dir, "ridership_raw")
    initial_df = read_table(spark, odd_dir, "ridership_updates").select(
        *RIDERSHIP_RAW.names
    )
    assert not landing.land_ridership(spark, lambda: initial_df, folder)
    mtimes_before = get_data_file_mtimes(tmp_path)

    assert landing.land_ridership(
        spark, lambda: pytest.fail("the source was opened"), folder
    )
    assert get_data_file_mtimes(tmp_path) == mtimes_before

    (tmp_path / "_SUCCESS").unlink()
    assert not landing.land_ridership(spark, lambda: raw_df, folder)
    assert to_multiset(landing.read_landed_ridership(spark, folder)) == to_multiset(
        raw_df.replace("", None)
    )


def test_holiday_landing_retries_after_failed_response(spark, odd_dir, tmp_path):
    responses = read_table(spark, odd_dir, "holiday_responses")
    folder = str(tmp_path)
    assert not landing.land_holidays(
        spark, lambda: responses.filter("anio = 2021"), folder
    )
    assert not landing.land_holidays(
        spark, lambda: responses.filter("anio = 2023"), folder
    )
    assert landing.land_holidays(
        spark, lambda: pytest.fail("the source was opened"), folder, 2023
    )
    assert landing.read_landed_holidays(spark, folder).count() == 1


def test_late_arriving_holiday_year_is_appended(spark, odd_dir, tmp_path):
    responses = read_table(spark, odd_dir, "holiday_responses")
    folder = str(tmp_path)
    landing.land_holidays(spark, lambda: responses.filter("anio != 2024"), folder)
    mtimes_before = get_data_file_mtimes(tmp_path / "anio=2023")
    assert not landing.land_holidays(spark, lambda: responses, folder)
    assert landing.land_holidays(spark, lambda: responses, folder)
    assert landing.read_landed_holidays(spark, folder).count() == 13
    assert get_data_file_mtimes(tmp_path / "anio=2023") == mtimes_before


def test_delivery_landing_is_idempotent_and_lossless(spark, odd_dir, tmp_path):
    files_df = read_table(spark, odd_dir, "ridership_files")
    folder = str(tmp_path / "inbox")
    landing.land_deliveries(files_df.filter("file_id > 47"), folder)
    landing.land_deliveries(files_df, folder)
    expected_df = files_df.select("file_id", "csv_text").filter(length("csv_text") >= 0)
    assert to_multiset(landing.read_deliveries(spark, folder)) == to_multiset(
        expected_df
    )


def test_delivery_landing_does_not_read_previous_deliveries(spark, odd_dir, tmp_path):
    files_df = read_table(spark, odd_dir, "ridership_files")
    landing.land_deliveries(files_df.filter("file_id != 48"), str(tmp_path))
    for path in get_data_file_mtimes(tmp_path / "files"):
        # Corrupt the file so that any read would fail checksum verification.
        with open(path, "wb") as file:
            file.write(b"spoilt")
    landing.land_deliveries(files_df, str(tmp_path))
    assert len(get_data_file_mtimes(tmp_path / "files" / "batch=1")) == 1


def test_date_range_read_prunes_month_partitions(spark, tmp_path):
    df = spark.createDataFrame(
        [(JANUARY, 1), (FEBRUARY, 2), (MARCH, 3), (None, 4)], DATED_SCHEMA
    )
    write_by_month(df, str(tmp_path))
    for month in (202401, 0):
        for path in get_data_file_mtimes(tmp_path / f"year_month={month}"):
            # Corrupt the file so that the read fails unless this partition is pruned.
            with open(path, "wb") as file:
                file.write(b"not parquet")
    result_df = read_date_range(
        spark, str(tmp_path), DATED_SCHEMA, FEBRUARY, date(2024, 3, 9)
    )
    assert to_multiset(result_df) == {(FEBRUARY, 2): 1}


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), DATED_SCHEMA)
    table.create(
        spark.createDataFrame([(JANUARY, 1), (FEBRUARY, 2), (None, 3)], DATED_SCHEMA)
    )
    return table


def test_merge_writes_only_affected_partitions(spark, table, tmp_path):
    mtimes_before = get_data_file_mtimes(tmp_path / "version=0")
    table.merge(
        spark.createDataFrame([(FEBRUARY, 4), (MARCH, 5)], DATED_SCHEMA),
        DataFrame.union,
    )
    assert get_data_file_mtimes(tmp_path / "version=0") == mtimes_before
    assert {path.name for path in (tmp_path / "version=1").glob("year_month=*")} == {
        "year_month=202402",
        "year_month=202403",
    }
    assert sorted(row.trips for row in table.read().collect()) == [1, 2, 3, 4, 5]


def test_merge_supersedes_rewritten_partitions_and_preserves_null_dates(
    spark, table, tmp_path
):
    changes_df = spark.createDataFrame([(FEBRUARY, 4)], DATED_SCHEMA)
    february_folders = [
        f"{tmp_path}/version={version}/year_month=202402" for version in (0, 1)
    ]
    assert table.superseded_folders() == []
    table.merge(changes_df, DataFrame.union)
    assert table.superseded_folders() == february_folders[:1]
    table.merge(changes_df, lambda current_df, _: current_df.limit(0))
    assert table.superseded_folders() == february_folders
    assert to_multiset(table.read()) == {(JANUARY, 1): 1, (None, 3): 1}


def test_uncommitted_merge_is_ignored_and_versioned_merge_is_idempotent(
    spark, table, tmp_path
):
    rows_before = to_multiset(table.read())
    changes_df = spark.createDataFrame([(FEBRUARY, 4)], DATED_SCHEMA)
    table.merge(changes_df, DataFrame.union, version=1)
    (tmp_path / "version=1" / "_CONTENTS").unlink()
    assert to_multiset(table.read()) == rows_before
    table.merge(changes_df, DataFrame.union, version=1)
    table.merge(changes_df, DataFrame.union, version=1)
    assert to_multiset(table.read()) == rows_before + to_multiset(changes_df)


def test_upsert_is_incremental_and_idempotent(spark, tmp_path):
    def make_batch(start, stop, trips):
        return spark.range(start, stop).selectExpr(
            "string(id) AS name", f"{trips}L AS trips"
        )

    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["name"], max_deltas=3)
    table.upsert(make_batch(0, 10_000, 0), 0)
    mtimes_before = get_data_file_mtimes(tmp_path / "version=0")
    for version in range(1, 6):
        table.upsert(make_batch(version, 10, -version), version)
    table.upsert(make_batch(0, 10, 99), 5)
    assert get_data_file_mtimes(tmp_path / "version=0") == mtimes_before
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() < 10_100
    expected_updates = {(str(n), -min(n, 5)): 1 for n in range(1, 10)}
    assert (
        table.read().count() == 10_000
        and to_multiset(table.read().filter("trips != 0")) == expected_updates
    )
    assert f"{tmp_path}/version=1/delta" in table.superseded_folders()
    active_files = table.read().inputFiles()
    assert not any(
        folder in path for folder in table.superseded_folders() for path in active_files
    )


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
