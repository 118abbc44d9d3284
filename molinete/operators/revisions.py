"""Deduplication, upserts and impact analysis for corrected and late-arriving trip counts.

A count is keyed by date, route and raw place name, using null-safe equality. Its latest update is
the one with the greatest `received_at`, then `update_id`, regardless of processing order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from molinete.functions.dates import truncate_to_month, parse_date
from molinete.functions.numbers import sum_or_zero
from molinete.operators.grouping import group_high_cardinality
from molinete.operators.joins import join_null_safe
from molinete.operators.ridership import clean_ridership
from molinete.operators.sieve import BloomFilter
from molinete.operators.totals import sum_by_normalized_keys
from molinete.schemas import LONG, PLACE, REVISED_RIDERSHIP, ROUTE, TIMESTAMP
from molinete.sources.scratch import materialize

COUNT_KEY = ["fecha", *ROUTE, *PLACE]

_PRECEDENCE = ["received_at", "update_id"]
_PAYLOAD = ["tipo_transporte", "cantidad", "dato_preliminar"]


def clean_updates(updates: DataFrame) -> DataFrame:
    """Convert updates to the revised ridership schema, dropping those without a valid date."""
    cleaned_df = clean_ridership(
        updates, keep=["dato_preliminar", "update_id", "received_at"]
    )
    return cleaned_df.dropna(subset="fecha")


def get_undated_updates(updates: DataFrame) -> DataFrame:
    """Return the raw updates that `clean_updates` drops for a missing or invalid date."""
    return updates.filter(parse_date(col("dia_transporte")).isNull())


def to_revised_schema(raw_df: DataFrame) -> DataFrame:
    """Convert published ridership to the revised ridership schema, with null update metadata."""
    null_metadata = {
        "update_id": lit(None).cast(LONG),
        "received_at": lit(None).cast(TIMESTAMP),
    }
    return clean_ridership(raw_df, keep=["dato_preliminar"]).withColumns(null_metadata)


def get_latest_updates(updates: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest update for each key, with any extra `aggregates` over all its updates."""
    latest = F.max(struct(*_PRECEDENCE, *_PAYLOAD)).alias("latest")
    extra_aggregates = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated_df = updates.groupBy(*COUNT_KEY).agg(latest, *extra_aggregates)
    return aggregated_df.select(*COUNT_KEY, "latest.*", *aggregates)


def apply_updates(
    current: DataFrame,
    updates: DataFrame,
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert `updates` into `current`, replacing all rows of an updated key with its latest update.

    Updates already in `current` are compared too, so batches are idempotent and order-independent.
    `complete` enriches upserted rows with the columns `current` has beyond the revised schema.
    """
    bloom_filter = BloomFilter.of(updates, COUNT_KEY)
    candidates_df = bloom_filter.candidates(current)
    prior_updates_df = candidates_df.filter(isnotnull("update_id")).select(
        *REVISED_RIDERSHIP.names
    )
    versions_df = updates.withColumn("new", lit(True)).unionByName(
        prior_updates_df, allowMissingColumns=True
    )
    # Once materialized, the latest updates also provide the distinct keys without another shuffle.
    latest_df = materialize(
        get_latest_updates(versions_df, updated=bool_or("new"))
        .filter("updated")
        .drop("updated")
    )
    false_positives_df = join_null_safe(
        candidates_df, latest_df.select(*COUNT_KEY), COUNT_KEY, "left_anti"
    )
    unchanged_df = bloom_filter.strangers(current).unionByName(false_positives_df)
    return unchanged_df.unionByName(complete(latest_df) if complete else latest_df)


def revision_impact(ridership: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize revised and added keys and trips before/after, by normalized province and month."""
    versions_df = updates.select(
        *COUNT_KEY, struct(*_PRECEDENCE, *_PAYLOAD).alias("message")
    )
    candidates_df = BloomFilter.of(updates, COUNT_KEY).candidates(ridership)
    published_df = candidates_df.select(
        *COUNT_KEY, zeroifnull("cantidad").alias("before")
    )
    # Union and aggregate in one shuffle. A null-safe join would reshuffle both aggregated sides.
    comparison_df = (
        versions_df.unionByName(published_df, allowMissingColumns=True)
        .groupBy(*COUNT_KEY)
        .agg(F.max("message").alias("winner"), F.sum("before").alias("before"))
        .filter(isnotnull("winner"))
    )
    return sum_by_normalized_keys(
        comparison_df.withColumn("month", truncate_to_month("fecha")),
        ["provincia", "month"],
        keys_revised=count("before"),
        keys_added=count_if(isnull("before")),
        trips_before=sum_or_zero("before"),
        trips_after=sum_or_zero("winner.cantidad"),
    )


def deduplicate_counts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate published ridership to one count per key, dropping rows without a valid date.

    The largest non-null final count is kept, falling back to the largest provisional one.
    `n_rows` is the number of source rows and `excess_trips` is the overcount from summing them.
    """
    cleaned_df = clean_ridership(raw_df, keep=["dato_preliminar"]).dropna(
        subset="fecha"
    )
    max_final_count = F.max(when(col("dato_preliminar") == "NO", col("cantidad")))
    resolved_count = coalesce(max_final_count, F.max("cantidad"))
    return group_high_cardinality(
        cleaned_df.select(*COUNT_KEY, "cantidad", "dato_preliminar"),
        COUNT_KEY,
        [*ROUTE, *PLACE],
        resolved_count.alias("cantidad"),
        max_final_count.isNotNull().alias("is_final"),
        count("*").alias("n_rows"),
        zeroifnull(F.sum("cantidad") - resolved_count).alias("excess_trips"),
    )
