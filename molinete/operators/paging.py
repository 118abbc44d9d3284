"""Assemble complete, deduplicated offset-paginated listings from all page fetch attempts.

A listing starts at offset 0, and each page's record count determines the next offset. Pagination
ends at an empty page or at the total reported by the first page. Pages outside that chain are
ignored, and a listing with a broken chain yields no records.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from molinete.operators.gazetteer import (
    RECORD_COLUMNS,
    get_latest_pages,
    parse_page_body,
)
from molinete.sources.listing_service import ListingService
from molinete.sources.scratch import materialize, materialize_with_metric

_PAGE = ["listing_id", "inicio"]


class Listings(NamedTuple):
    """Records from complete listings, and the aborted listings with their failed offsets."""

    records: DataFrame
    aborted: DataFrame


def read_listings(service: ListingService) -> Listings:
    """Read every listing for which the service has fetch attempts."""
    attempts = service.pages()
    pages = materialize(
        get_latest_pages(attempts).select(*_PAGE, parse_page_body().alias("page"))
    )
    reachable_links = _filter_reachable_links(_build_page_links(pages))

    last_link = F.max(struct("inicio", "next")).alias("last")
    listings = attempts.select("listing_id").distinct()
    aborted = (
        listings.join(
            reachable_links.groupBy("listing_id").agg(last_link), "listing_id", "left"
        )
        .withColumn(
            "failed_offset", when(isnull("last"), 0).otherwise(col("last.next"))
        )
        .select("listing_id", "failed_offset")
        .dropna()
    )
    records = (
        pages.join(
            reachable_links.join(aborted, "listing_id", "left_anti"), _PAGE, "left_semi"
        )
        .select(*_PAGE, posexplode("page.municipios").alias("index", "record"))
        .select(
            "listing_id",
            (col("inicio") + col("index")).alias("position"),
            *(
                col(f"record.{field}").alias(name)
                for field, name in RECORD_COLUMNS.items()
            ),
        )
    )
    return Listings(records, aborted)


def _build_page_links(pages: DataFrame) -> DataFrame:
    """Return each page's `next` offset, null at the end. Drops listings with no first-page total."""
    totals = (
        pages.filter(col("inicio") == 0).select("listing_id", "page.total").dropna()
    )
    next_offset = col("inicio") + array_size("page.municipios")
    has_next = (next_offset > col("inicio")) & (next_offset < col("total"))
    return pages.join(totals, "listing_id").select(
        *_PAGE, when(has_next, next_offset).alias("next")
    )


def _filter_reachable_links(links: DataFrame) -> DataFrame:
    """Return the links reachable from offset 0, using pointer jumping.

    Each iteration marks the jump targets of reached pages and then doubles every jump's length,
    so a listing of n pages takes O(log n) joins and is never traversed by a single task.
    """
    state = links.withColumns({"jump": col("next"), "reached": col("inicio") == 0})
    while True:
        state, can_jump = materialize_with_metric(
            state, bool_or(col("reached") & isnotnull("jump"))
        )
        if not can_jump:
            return state.filter("reached").select(*_PAGE, "next")
        jump_targets = state.filter("reached").select(
            "listing_id", col("jump").alias("inicio")
        )
        double_jumps = state.select(
            "listing_id", col("inicio").alias("jump"), col("jump").alias("double_jump")
        )
        state = (
            state.join(jump_targets.withColumn("landed", lit(True)), _PAGE, "left")
            .join(double_jumps, ["listing_id", "jump"], "left")
            .select(
                *_PAGE,
                "next",
                col("double_jump").alias("jump"),
                (col("reached") | isnotnull("landed")).alias("reached"),
            )
        )
