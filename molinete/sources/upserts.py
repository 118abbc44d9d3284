"""A keyed Parquet table for streaming upserts whose cost scales with the batch size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from molinete.schemas import LONG, struct
from molinete.sources import files
from molinete.sources.versions import VersionStore

MAX_DELTAS = 16


@dataclass(frozen=True)
class UpsertTable:
    """Merge-on-read table: each batch appends a deduplicated delta, and reads merge the deltas.

    Each key resolves to the row with the highest `precedence` values, with ties going to the latest
    batch. When the delta count exceeds `max_deltas`, the newest are compacted. An older delta is
    included only once later ones total at least half its size, so a row is rewritten O(log n) times.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    max_deltas: int = MAX_DELTAS

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._winners(self._scan(self._state()[1])).select(*self.schema.names)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, skipping it if it has already been committed."""
        last_batch_id, deltas = self._state()
        if batch_id <= last_batch_id:
            # A stateful query commits its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with_batch_id = batch_df.withColumn("_batch", lit(batch_id).cast(LONG))
        deltas.append(self._write(with_batch_id, batch_id, "delta"))
        if len(deltas) > self.max_deltas:
            start = _find_compaction_start([n_rows for *_, n_rows in deltas])
            deltas[start:] = [
                self._write(self._scan(deltas[start:]), batch_id, "compacted")
            ]
        self._versions.commit(batch_id, deltas=deltas)

    def superseded_folders(self) -> list[str]:
        """List the delta folders superseded by compaction, for use by a retention policy."""
        last_batch_id, deltas = self._state()
        active_paths = self._paths(deltas)
        candidate_paths = (
            f"{self._versions.folder(version)}/{name}"
            for version in self._versions.numbers()
            if version <= last_batch_id
            for name in ("delta", "compacted")
        )
        return [
            path
            for path in candidate_paths
            if path not in active_paths and files.exists(self.spark, path)
        ]

    @property
    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, self.folder)

    def _state(self) -> tuple[int, list]:
        """Return the last committed batch ID and each delta's (version, name, rows), oldest first."""
        last_batch_id, manifest = self._versions.latest()
        return last_batch_id, manifest.get("deltas", [])

    def _paths(self, deltas: list) -> list[str]:
        return [
            f"{self._versions.folder(version)}/{name}" for version, name, _ in deltas
        ]

    def _scan(self, deltas: list) -> DataFrame:
        reader = self.spark.read.schema(struct(self.schema, _batch=LONG))
        return reader.parquet(*self._paths(deltas))

    def _winners(self, df: DataFrame) -> DataFrame:
        order_cols = [*self.precedence, "_batch"]
        value_cols = [
            name for name in self.schema.names if name not in (*self.keys, *order_cols)
        ]
        top_record = F.max(F.struct(*order_cols, *value_cols)).alias("_best")
        return df.groupBy(*self.keys).agg(top_record).select(*self.keys, "_best.*")

    def _write(self, df: DataFrame, version: int, name: str) -> tuple[int, str, int]:
        observation = Observation()
        deduplicated = self._winners(df).observe(observation, count("*").alias("rows"))
        deduplicated.write.mode("overwrite").parquet(
            f"{self._versions.folder(version)}/{name}"
        )
        return version, name, observation.get["rows"]


def _find_compaction_start(sizes: list[int]) -> int:
    start = len(sizes) - 2
    while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
        start -= 1
    return start
