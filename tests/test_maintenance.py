"""Tests that upserts are idempotent and independent of batch order."""

from pyspark.sql.functions import col

from molinete.operators.totals import daily_weather
from molinete.plans.inputs import Inputs
from molinete.plans.maintenance import RidershipTable
from molinete.queries.catalog import load_reference_sql
from molinete.queries.maintenance import upsert_weather
from tests.comparison import assert_same_table, run_sql, run_sql_to_pandas


def merge_out_of_order(table, inputs):
    updates = inputs.table("ridership_updates")
    has_odd_id = col("update_id") % 2 == 1
    table.create(inputs.table("ridership_raw"))
    for batch in (
        updates.where(has_odd_id),
        updates.where(~has_odd_id),
        updates.where(has_odd_id),
    ):
        table.merge(batch)


def test_merge_handles_out_of_order_and_duplicate_updates(spark, odd_dir, tmp_path):
    table = RidershipTable(spark, str(tmp_path))
    merge_out_of_order(table, Inputs(spark, odd_dir))
    assert_same_table(
        table.read(), run_sql(odd_dir, load_reference_sql("upsert_ridership"))
    )

    expected_undated = run_sql_to_pandas(
        odd_dir, "SELECT DISTINCT update_id FROM messages WHERE fecha IS NULL"
    )
    assert len(expected_undated)
    assert sorted(row.update_id for row in table.undated().collect()) == sorted(
        expected_undated.update_id
    )


def test_upsert_weather_is_idempotent(spark, odd_dir, tmp_path):
    upsert_weather(spark, odd_dir, output_dir=str(tmp_path))
    rerun_df = upsert_weather(spark, odd_dir, output_dir=str(tmp_path))
    assert (tmp_path / "daily_weather" / "version=2").is_dir()
    assert_same_table(rerun_df, run_sql(odd_dir, load_reference_sql("upsert_weather")))
