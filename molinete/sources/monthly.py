"""Parquet tables partitioned by the month of a date column."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    lit,
    split,
    year,
    zeroifnull,
)
from pyspark.sql.types import StructType

from molinete.schemas import INT, struct
from molinete.session import set_default
from molinete.sources import files
from molinete.sources.scratch import staged
from molinete.sources.versions import VersionStore

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_MONTH_COLUMN = "year_month"
_MONTH_PREFIX = f"{_MONTH_COLUMN}="
# One open writer per month lets a task skip sorting. Beyond this limit, it falls back to a sort.
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", "24"


def _to_year_month(day: Column | str) -> Column:
    """Convert a date to yyyyMM (0 if null). Partitioned writes sort ints faster than strings."""
    return zeroifnull(year(day) * 100 + F.month(day))


def write_by_month(df: DataFrame, folder: str, date_column: str = "fecha") -> None:
    """Overwrite the folder with one partition per month, plus one for null dates."""
    writer = df.withColumn(
        _MONTH_COLUMN, _to_year_month(date_column)
    ).write.partitionBy(_MONTH_COLUMN)
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    set_default(df.sparkSession, *_CONCURRENT_WRITERS_CONF)
    writer.parquet(folder, compression="zstd")


def read_date_range(
    spark: SparkSession, folder: str, schema: StructType, start: date, end: date
) -> DataFrame:
    """Read `write_by_month` output from `start` to `end` inclusive, with partition pruning."""
    df = spark.read.schema(struct(schema, **{_MONTH_COLUMN: INT})).parquet(folder)
    partition_filter = col(_MONTH_COLUMN).between(
        _to_year_month(lit(start)), _to_year_month(lit(end))
    )
    return df.filter(partition_filter & col("fecha").between(start, end)).drop(
        _MONTH_COLUMN
    )


def read_dates(
    spark: SparkSession, folder: str, schema: StructType, dates: Sequence[date]
) -> DataFrame:
    """Read `write_by_month` output for the given dates, with partition pruning."""
    df = spark.read.schema(struct(schema, **{_MONTH_COLUMN: INT})).parquet(folder)
    partition_filter = col(_MONTH_COLUMN).isin(
        sorted({day.year * 100 + day.month for day in dates})
    )
    # Use a single literal, since passing hundreds of dates to Spark individually is slow.
    date_array = split(lit(" ".join(map(str, dates))), " ").try_cast("array<date>")
    return df.filter(partition_filter & array_contains(date_array, col("fecha"))).drop(
        _MONTH_COLUMN
    )


@dataclass(frozen=True)
class MonthlyTable:
    """A single-writer table whose merges rewrite only the affected month partitions.

    Each write commits a `VersionStore` version whose metadata maps each month to its data version.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    date_column: str = "fecha"

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest()[0] >= 0

    def create(self, df: DataFrame) -> None:
        """Write the initial version if the table does not exist."""
        if not self.exists():
            self._commit(df, 0, {})

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self._read(self._latest()[1])

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction, version: int | None = None
    ) -> None:
        """Replace the partitions affected by `changes` with `merge_fn(existing_rows, changes)`.

        Streaming callers pass the batch ID as `version` to make the merge idempotent when a batch
        is replayed.
        """
        latest_version, month_versions = self._latest()
        version = latest_version + 1 if version is None else version
        with staged(changes, collect_set(_to_year_month(self.date_column))) as (
            changes,
            months,
        ):
            if months and version > latest_version:
                affected = {
                    month: month_versions[month]
                    for month in month_versions
                    if month in months
                }
                unchanged = {
                    month: month_versions[month]
                    for month in month_versions
                    if month not in months
                }
                self._commit(
                    merge_fn(self._read(affected), changes), version, unchanged
                )

    def superseded_folders(self) -> list[str]:
        """List partition folders superseded by later versions, for use by a retention policy."""
        latest_version, month_versions = self._latest()
        return [
            self._month_folder(version, month)
            for version in self._versions.numbers()
            if version < latest_version
            for month in self._months(version)
            if month_versions.get(month) != version
        ]

    @property
    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, self.folder)

    def _latest(self) -> tuple[int, dict[int, int]]:
        """Return the latest version and its mapping from month to data version."""
        version, metadata = self._versions.latest()
        return version, dict(metadata.get("holders", []))

    def _read(self, month_versions: dict[int, int]) -> DataFrame:
        folders = [
            self._month_folder(version, month)
            for month, version in month_versions.items()
        ]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _commit(self, df: DataFrame, version: int, unchanged: dict[int, int]) -> None:
        folder = self._versions.folder(version)
        write_by_month(df.select(*self.schema.names), folder, self.date_column)
        month_versions = unchanged | dict.fromkeys(self._months(version), version)
        self._versions.commit(version, holders=list(month_versions.items()))

    def _months(self, version: int) -> list[int]:
        return files.list_numeric_suffixes(
            self.spark, self._versions.folder(version), _MONTH_PREFIX
        )

    def _month_folder(self, version: int, month: int) -> str:
        return f"{self._versions.folder(version)}/{_MONTH_PREFIX}{month}"
