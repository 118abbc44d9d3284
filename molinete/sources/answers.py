"""Service response caching to avoid duplicate requests."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, when, xxhash64
from pyspark.sql.types import StructType

from molinete.functions.responses import failure_reason
from molinete.schemas import TEXT, struct
from molinete.sources import files
from molinete.sources.scratch import materialize


class Service(Protocol):
    """Interface for services that return responses for a DataFrame of distinct requests."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return each request with either a well-formed JSON `body` or an `error`, never both."""


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add an `error` column and set `body` to null for invalid responses."""
    with_error = responses.withColumn("error", failure_reason())
    return with_error.withColumn("body", when(col("error").isNull(), col("body")))


def deduplicate_responses(
    responses: DataFrame, keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Keep one response per request, preferring successes, then the highest `tiebreaker` value."""
    priority = F.struct(col("error").isNull(), tiebreaker)
    # Aggregate each column separately so that queries reading only `error` don't shuffle `body`.
    aggregations = (max_by(name, priority).alias(name) for name in ("body", "error"))
    return responses.groupBy(*keys).agg(*aggregations)


@dataclass(frozen=True)
class ResponseCache:
    """Caches raw responses and calls the service only for requests with no cached success.

    Responses are committed in `instalments` batches, so an interruption loses only the current one.
    Subclasses define the request schema in `request`.
    """

    request: ClassVar[StructType]

    service: Service
    folder: str
    instalments: int = 1

    def answer(self, requests: DataFrame) -> DataFrame:
        """Eagerly fetch and store cache misses, then return the responses from the cache."""
        spark = requests.sparkSession
        keys = self.request.names

        def read_cache() -> DataFrame:
            return spark.read.schema(self._schema).parquet(self.folder)

        if not files.exists(spark, self.folder):
            self._fetch(requests)
            return read_cache()
        successes = read_cache().filter(col("error").isNull())
        self._fetch(materialize(requests.join(successes, keys, "left_anti")))
        return deduplicate_responses(
            read_cache().join(requests, keys, "left_semi"), keys, "error"
        )

    @property
    def _schema(self) -> StructType:
        return struct(self.request, body=TEXT, error=TEXT)

    def _fetch(self, requests: DataFrame) -> None:
        for batch in self._split(requests):
            responses = self.service.answer(batch).select(*self._schema.names)
            responses.write.mode("append").parquet(self.folder, compression="zstd")

    def _split(self, requests: DataFrame) -> list[DataFrame]:
        if self.instalments == 1:
            return [requests]
        bucket = pmod(xxhash64(*self.request.names), lit(self.instalments))
        return [requests.filter(bucket == index) for index in range(self.instalments)]
