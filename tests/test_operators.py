"""Tests for join semantics, ranking and statistics on inputs small enough to verify by hand."""

import random
from collections import Counter
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import try_to_date

from molinete.functions.text import fold, sql_key
from molinete.operators.day_sets import collect_distinct_days
from molinete.operators.deliveries import parse_data_lines
from molinete.operators.enrichment import attach_weather_by_date, enrich
from molinete.operators.joins import BROADCAST_SETTING, is_broadcastable
from molinete.operators.profile import STATISTICS, describe, union_with_label
from molinete.operators.ranking import rank_values
from molinete.operators.ridership import clean_ridership
from molinete.schemas import DAILY_WEATHER, RIDERSHIP_RAW
from molinete.sources.tables import read_table
from tests.helpers import (
    to_multiset,
    make_clean_ridership,
    get_executed_plan,
    session_settings,
)
from tests.odd_tables import make_ridership_row

HOLIDAYS_SCHEMA = "fecha date, tipo string, nombre string"
DAY = date(2024, 5, 1)
RIVER = ("RÍO ALTO", "VERDE")
PLAIN = ("LLANURA", "SOL")


@pytest.fixture
def ridership(spark):
    rows = [
        make_ridership_row(DAY, RIVER, 1),
        make_ridership_row(DAY, PLAIN, 2),
        make_ridership_row(DAY, ("LLANURA", None), 3),
    ]
    return make_clean_ridership(
        spark, [*rows, make_ridership_row("2024-02-30", PLAIN, 4)]
    )


@pytest.fixture
def weather(spark):
    readings = [
        ("Río Alto", "Verde", DAY, 20.0),
        ("llanura", "sol", DAY, 21.0),
        ("Llanura", "Sol ", DAY, 22.0),
        ("LLANURA", None, DAY, 23.0),
        ("LLANURA", "SOL", None, 24.0),
    ]
    return spark.createDataFrame(
        [(*row, None, None, None) for row in readings], DAILY_WEATHER
    )


@pytest.mark.parametrize(("rule", "river_tmax"), [(fold, 20.0), (sql_key, None)])
def test_duplicate_join_keys_fan_out_and_null_keys_never_match(
    spark, ridership, weather, rule, river_tmax
):
    holidays_df = spark.createDataFrame(
        [(DAY, "a", "A"), (DAY, "b", "B"), (None, "c", "C")], HOLIDAYS_SCHEMA
    )
    enriched_df = enrich(ridership, weather, holidays_df, rule).select(
        "cantidad", "tmax", "is_feriado"
    )
    assert to_multiset(enriched_df) == {
        (1, river_tmax, 1): 2,
        (2, 21.0, 1): 2,
        (2, 22.0, 1): 2,
        (3, None, 1): 2,
        (4, None, 0): 1,
    }


def test_broadcast_and_salted_date_joins_return_same_rows(spark, ridership, weather):
    broadcast_df = attach_weather_by_date(ridership, weather)
    with session_settings(spark, {BROADCAST_SETTING: "0"}):
        salted_df = attach_weather_by_date(ridership, weather)
    assert "SortMergeJoin" not in get_executed_plan(broadcast_df)
    assert "SortMergeJoin" in get_executed_plan(salted_df)
    assert salted_df.columns == broadcast_df.columns
    assert to_multiset(salted_df) == to_multiset(broadcast_df)
    assert to_multiset(broadcast_df.select("cantidad")) == {
        (1,): 4,
        (2,): 4,
        (3,): 4,
        (4,): 1,
    }


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with session_settings(spark, {BROADCAST_SETTING: "100"}):
        assert is_broadcastable(spark.createDataFrame([("x" * 10,)] * 5, "name string"))
        assert not is_broadcastable(
            spark.createDataFrame([("x" * 100,)], "name string")
        )


def test_ranks_match_brute_force(spark):
    rng = random.Random(2)
    values = [0, -1, 1, 2**62, 2**62 + 1, -(2**62)]
    values += [rng.randint(-50, 5000) for _ in range(400)]
    counts = Counter((rng.choice(["a", "a", None]), value) for value in values * 2)
    rows = [(*key, weight) for key, weight in counts.items()]
    df = spark.createDataFrame(rows, "league string, value long, weight long")
    ranked = rank_values(df, ["league"]).collect()
    assert len(ranked) == len(rows)
    for group, value, _, weight_below in ranked:
        assert weight_below == sum(
            n
            for other_group, other_value, n in rows
            if other_group == group and other_value < value
        )


def test_describe_interpolates_quartiles_and_ignores_nulls_and_nans(spark):
    rows = [
        (value, 7.0 if value == 1 else None, None) for value in (1.0, 2.0, 3.0, 4.0)
    ]
    rows += [(float("nan"), None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "four double, one double, none double")
    summary = {row.measure: row for row in describe(df, df.columns).collect()}
    assert {row.total_rows for row in summary.values()} == {6}
    actual = {
        measure: [row[name] for name in STATISTICS] for measure, row in summary.items()
    }
    assert actual["four"] == pytest.approx([4, 2.5, 1.290994, 1, 1.75, 2.5, 3.25, 4])
    assert actual["one"] == [1, 7, None, 7, 7, 7, 7, 7]
    assert actual["none"] == [0] + [None] * 7


def test_describe_treats_weights_as_row_frequencies(spark):
    rng = random.Random(4)
    rows = [(rng.gauss(0, 10), rng.randint(1, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "x double, copies long")
    summary = describe(df, ["x"], weight="copies").select(*STATISTICS).first()
    repeated_values = pd.Series([x for x, weight in rows for _ in range(weight)])
    assert list(summary) == pytest.approx(repeated_values.describe().tolist())


def test_collect_distinct_days_deduplicates_dates_before_and_after_epoch(spark):
    days = [date(1970, 1, 1) + timedelta(n) for n in (-65, -64, -1, 0, 63, 64, 20_000)]
    rows = [("a", day) for day in [*days, *days, None]] + [("b", None)]
    df = spark.createDataFrame(rows, "key string, fecha date")
    assert collect_distinct_days(df, ["key"]).collect() == [("a", days)]


def test_union_resolves_columns_by_name_and_keeps_duplicates(spark):
    tables = {
        "one": spark.createDataFrame([(1, 2)] * 2, "a int, b int"),
        "two": spark.createDataFrame([(3, 4)], "c int, a int"),
    }
    assert to_multiset(union_with_label("page", tables)) == {
        ("one", 1, 2, None): 2,
        ("two", 4, None, 3): 1,
    }


def test_clean_ridership_accepts_custom_date_parser(spark):
    raw_df = spark.createDataFrame(
        [make_ridership_row("1/5/2024", RIVER, 1), make_ridership_row(DAY, RIVER, 2)],
        RIDERSHIP_RAW,
    )
    cleaned_df = clean_ridership(
        raw_df, date_rule=lambda col: try_to_date(col, "d/M/yyyy")
    )
    assert to_multiset(cleaned_df.select("fecha", "cantidad")) == {
        (DAY, 1): 1,
        (None, 2): 1,
    }


def test_parsed_lines_are_independent_of_chunk_size(spark, odd_dir):
    deliveries_df = read_table(spark, odd_dir, "ridership_files")
    single_chunk_df, multi_chunk_df = (
        parse_data_lines(deliveries_df, size).select("file_id", "line")
        for size in (1000, 2)
    )
    assert to_multiset(multi_chunk_df) == to_multiset(single_chunk_df)
