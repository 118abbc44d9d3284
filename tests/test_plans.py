"""Tests for the physical plan properties that jobs rely on at scale."""

import json
import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from molinete.functions.text import sql_key
from molinete.operators.deliveries import validate_deliveries
from molinete.operators.enrichment import attach_weather, enrich
from molinete.operators.joins import BROADCAST_SETTING
from molinete.operators.lookups import get_official_places, resolve_places
from molinete.operators.places import count_by_place
from molinete.operators.weather import weather_at
from molinete.plans.inputs import Inputs
from molinete.queries.catalog import all_queries, load_reference_sql
from molinete.schemas import METRICS
from molinete.sources.scratch import materialize
from tests.helpers import to_multiset, get_executed_plan, session_settings

QUERIES = all_queries()
# Lower the thresholds so a few hundred thousand rows get the same plans as terabyte-scale input.
LARGE_SCALE_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def largest_task_share(df):
    row_counts = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_enrichment_avoids_shuffles_and_python_udfs_when_weather_is_small(
    spark, small_dir
):
    ridership_df, weather_df, holidays_df = Inputs(spark, small_dir).in_context(2024)
    plan = get_executed_plan(enrich(ridership_df, weather_df, holidays_df))
    assert "hashpartitioning" not in plan
    assert "Python" not in plan


def test_non_broadcast_weather_join_spreads_duplicates_across_partitions(
    spark, small_dir
):
    inputs = Inputs(spark, small_dir)
    duplicates_df = spark.range(200_000, numPartitions=32).selectExpr(
        "date'2024-03-05' AS fecha", "'P' AS provincia", "'M' AS municipio"
    )
    ridership_df = inputs.ridership().unionByName(
        duplicates_df, allowMissingColumns=True
    )
    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        assert (
            largest_task_share(attach_weather(ridership_df, inputs.stored_weather()))
            < 0.4
        )


def test_hot_lookup_key_triggers_aqe_skew_join(spark, small_dir):
    official_df = get_official_places(Inputs(spark, small_dir).gazetteer())
    hot_place = official_df.first()
    lookups_df = spark.range(100_000, numPartitions=8).select(
        col("id").alias("lookup_id"),
        lit(hot_place.provincia_nombre).alias("provincia"),
        when(col("id") >= 1000, hot_place.nombre)
        .otherwise(F.hex("id"))
        .alias("municipio"),
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(resolve_places(lookups_df, official_df))


def test_duplicate_deliveries_trigger_aqe_skew_join(spark):
    deliveries_df = spark.range(50_000, numPartitions=8).selectExpr(
        "id AS file_id", "if(id < 500, string(id), 'LINEA') AS csv_text"
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(validate_deliveries(deliveries_df))


def test_places_with_same_coordinates_are_spread_across_partitions(spark):
    point_exprs = ["-30D AS lat", "-60D AS lon"]
    places_df = spark.range(100).selectExpr(
        "'P' AS provincia", "string(id) AS municipio", *point_exprs
    )
    daily = {"time": ["2024-01-01"] * 366, **dict.fromkeys(METRICS.values(), [0] * 366)}
    body = lit(json.dumps({"daily": daily}))
    responses_df = spark.range(1).selectExpr(*point_exprs).withColumn("body", body)
    weather_df = weather_at(materialize(places_df), materialize(responses_df))
    assert weather_df.count() == 36_600 and largest_task_share(weather_df) < 0.5
    plan = get_executed_plan(weather_df)
    assert plan.rindex("posexplode") < plan.index("Join") < plan.index("Exchange")


def test_names_are_normalised_once_per_spelling_with_precomputed_places(
    spark, small_dir
):
    ridership_df, weather_df, _ = Inputs(spark, small_dir).in_context(2024)
    joined_df = attach_weather(
        ridership_df, weather_df, sql_key, materialize(count_by_place(ridership_df))
    )
    plan_above_ridership_scan = get_executed_plan(joined_df).split("FileScan")[0]
    assert "translate" not in plan_above_ridership_scan
    assert to_multiset(joined_df) == to_multiset(
        attach_weather(ridership_df, weather_df, sql_key)
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(QUERIES["service_gaps"](spark, small_dir))
    assert "GreaterThan(cantidad,0)" in plan
    assert (
        "<dia_transporte:string,nombre_empresa:string,linea:string,cantidad:bigint>"
        in plan
    )


def test_date_filter_is_pushed_down_to_scan(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(Inputs(spark, small_dir).ridership(date(2024, 1, 15)))
    assert "StringStartsWith(dia_transporte,2024-1-15)" in plan


def test_top_routes_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(QUERIES["top_routes"](spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("seasonal_decomposition", 2), ("weekday_profile", 2), ("heat_spell_demand", 3)],
)
def test_per_place_queries_reuse_partitioning(spark, small_dir, name, shuffles):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "suggest_place_matches",
        "lookup_place_ranked",
        "nearest_weather_point",
        "long_weekend_demand",
    ],
)
def test_inexact_matching_uses_equi_joins_without_python_udfs(spark, medium_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, medium_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)
