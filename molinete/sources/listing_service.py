"""Recorded and live sources for the paginated official list of municipalities."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, least, lit, sequence, size

from molinete.functions.responses import HTTP_OK, is_valid_response
from molinete.schemas import GAZETTEER_BODY, INT, LONG, TEXT, struct
from molinete.sources.scratch import materialize
from molinete.sources.web import Endpoint

DEFAULT_PAGE_SIZE = 5000
DEFAULT_PAGE_PAUSE = 0.15

_PAGE_SCHEMA = struct(listing_id=LONG, inicio=LONG, http_status=INT, body=TEXT)


class ListingService(Protocol):
    """Interface for services that provide page fetch attempts for offset-paginated listings."""

    def pages(self) -> DataFrame:
        """Return page_id, listing_id, inicio, http_status and body. Retries have higher IDs."""


@dataclass(frozen=True)
class RecordedListingService:
    """Replays previously fetched pages."""

    attempts: DataFrame

    def pages(self) -> DataFrame:
        """Return the recorded attempts unchanged."""
        return self.attempts


@dataclass(frozen=True)
class LiveListingService:
    """Fetches listings over HTTP. Each entry in `listings` is one listing's filter parameters."""

    spark: SparkSession
    endpoint: Endpoint
    listings: Sequence[Mapping[str, str]] = ({},)
    page_size: int = DEFAULT_PAGE_SIZE

    def pages(self) -> DataFrame:
        """Fetch and materialize each listing's first page, then the rest based on its total."""
        initial_ranges = self.spark.range(len(self.listings)).select(
            col("id").alias("listing_id"), lit(0).alias("start"), lit(0).alias("stop")
        )
        first_pages = self._fetch(initial_ranges)
        body = from_json("body", GAZETTEER_BODY)
        record_count = size(body["municipios"])
        total = body["total"]
        offsets = sequence(record_count, total - 1, lit(self.page_size))
        ranges = (
            first_pages.where(
                is_valid_response() & (record_count > 0) & (record_count < total)
            )
            .select("listing_id", total.alias("total"), explode(offsets).alias("start"))
            .withColumn("stop", least(col("start") + self.page_size, col("total")))
            .drop("total")
        )
        return first_pages.unionByName(self._fetch(ranges)).withColumn(
            "page_id", col("inicio")
        )

    def _fetch(self, ranges: DataFrame) -> DataFrame:
        endpoint = self.endpoint
        listings = self.listings
        page_size = self.page_size

        def fetch_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for listing_id, start, stop in batch.itertuples(index=False):
                    pages = _fetch_pages(
                        endpoint, listings[listing_id], start, stop, page_size
                    )
                    yield pd.DataFrame(
                        [(listing_id, *page) for page in pages],
                        columns=_PAGE_SCHEMA.names,
                    )

        partitioned = ranges.repartition(endpoint.connections, "listing_id", "start")
        return materialize(partitioned.mapInPandas(fetch_ranges, _PAGE_SCHEMA))


def _fetch_pages(
    endpoint: Endpoint,
    filters: Mapping[str, str],
    offset: int,
    stop: int,
    page_size: int,
) -> Iterator[tuple[int, int | None, str | None]]:
    """Yield pages from `offset` to `stop`, handling short pages. An empty range yields one page."""
    while True:
        pagination = {"max": stop - offset or page_size, "inicio": offset}
        status, body = endpoint.call({**filters, "aplanar": "true", **pagination})
        yield offset, status, body
        record_count = _count_records(body) if status == HTTP_OK else 0
        offset += record_count
        if not record_count or offset >= stop:
            return


def _count_records(body: str) -> int:
    try:
        return len(json.loads(body)["municipios"])
    except (ValueError, KeyError, TypeError):
        return 0
