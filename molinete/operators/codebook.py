"""Dictionary encoding of long, repeated names to reduce shuffle size.

Route and place names take ten times the bytes of a daily count and repeat every day. Encoded rows
carry only a numeric code, so each combination of names is shuffled once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64, zeroifnull

from molinete.sources.scratch import materialize_with_metric

CODE = "_code"
# A hot key holds at least this fraction of all rows, so there are at most 100 hot keys.
HOT_KEY_THRESHOLD = 0.01


@dataclass(frozen=True)
class Codebook:
    """A dictionary encoding of the columns in `names`.

    `entries` holds each distinct combination of values with its `CODE` and `n_rows`. Codes are
    hashes, so encoding needs no join, and they are unique across entries.
    """

    names: Sequence[str]
    code: Column
    entries: DataFrame
    n_rows: int
    hot_codes: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame, names: Sequence[str]) -> Self:
        """Build a codebook in a single scan. `rows` must be deterministic across reads."""
        # Every task shuffles each distinct key it reads, so cap the task count at the core count.
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        key_counts = (
            rows.coalesce(parallelism).groupBy(*names).agg(F.count("*").alias("n_rows"))
        )
        distinct_keys, n_rows = materialize_with_metric(
            key_counts, zeroifnull(F.sum("n_rows"))
        )
        for seed in count():
            code = _hash(names, seed)
            entries = distinct_keys.withColumn(CODE, code)
            if entries.groupBy(CODE).count().filter(col("count") > 1).isEmpty():
                break
        hot_codes_df = entries.filter(
            col("n_rows") >= HOT_KEY_THRESHOLD * n_rows
        ).select(CODE)
        return cls(
            names,
            code,
            entries,
            n_rows,
            [hot_code for (hot_code,) in hot_codes_df.collect()],
        )

    @property
    def is_hot(self) -> Column:
        """Whether the code of an encoded row or entry is in `hot_codes`."""
        return col(CODE).isin(list(self.hot_codes))

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the `names` columns with a single `CODE` column."""
        return rows.withColumn(CODE, self.code).drop(*self.names)

    def decode(self, coded: DataFrame) -> DataFrame:
        """Restore the `names` columns. The join clusters equal values, so they compress well."""
        return coded.join(self.entries.drop("n_rows").hint("merge"), CODE, "left").drop(
            CODE
        )


def _hash(names: Sequence[str], seed: int) -> Column:
    # Spark's hash skips nulls, so include null indicators to distinguish their positions.
    return xxhash64(lit(seed), *names, *map(isnull, names))
