"""Reconciliation of published trip counts against those reported by transport operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from molinete.operators.deliveries import (
    parse_data_lines,
    has_valid_header,
    parse_ridership_rows,
)
from molinete.operators.joins import broadcast_if_small
from molinete.operators.places import normalize_places
from molinete.operators.revisions import COUNT_KEY
from molinete.operators.sieve import BloomFilter
from molinete.schemas import ROUTE
from molinete.sources.scratch import materialize


def reconcile(deliveries: DataFrame, ridership: DataFrame) -> DataFrame:
    """Compare `reported` and `published` trips for each reported date, route and normalized place.

    If several files report a key, the latest file is used. Rows with a null key column or count
    are ignored on both sides. `status` is 'equal', 'differs' or 'unpublished'.
    """
    file_totals_df = materialize(_sum_reported_by_file(deliveries))
    file_timestamps_df = broadcast_if_small(deliveries.select("file_id", "received_at"))
    report = struct("received_at", "file_id", "reported").alias("report")
    reports_df = file_totals_df.join(file_timestamps_df, "file_id").select(
        *COUNT_KEY, report
    )
    # Reports cover a small share of routes and dates, so filter out the rest before the shuffle.
    candidates_df = BloomFilter.of(file_totals_df, ["fecha", *ROUTE]).candidates(
        ridership
    )
    published_df = normalize_places(candidates_df.select(*COUNT_KEY, "cantidad"))
    # Union and aggregate both sides in one shuffle. Keys containing a null never match a report.
    comparison_df = (
        reports_df.unionByName(published_df, allowMissingColumns=True)
        .groupBy(*COUNT_KEY)
        .agg(F.max("report").alias("latest"), F.sum("cantidad").alias("published"))
        .filter(isnotnull("latest"))
        .select(*COUNT_KEY, "latest.file_id", "latest.reported", "published")
    )
    difference = col("reported") - col("published")
    status = when(difference == 0, "equal").when(difference != 0, "differs")
    return comparison_df.withColumns(
        {"difference": difference, "status": status.otherwise("unpublished")}
    )


def _sum_reported_by_file(deliveries: DataFrame) -> DataFrame:
    valid_df = _drop_incomplete_rows(
        parse_ridership_rows(parse_data_lines(deliveries.filter(has_valid_header())))
    )
    # Keys rarely repeat within a file, so pre-aggregating by raw name would save no normalization.
    grouped_by_file = normalize_places(valid_df).groupBy(*COUNT_KEY, "file_id")
    return grouped_by_file.agg(F.sum("cantidad").alias("reported"))


def _drop_incomplete_rows(df: DataFrame) -> DataFrame:
    return df.dropna(subset=[*COUNT_KEY, "cantidad"])
