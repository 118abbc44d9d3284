"""A Bloom filter over join keys, used to drop non-matching rows before a shuffle.

Each key sets a few bits of one 64-bit word. The words are stored in a table of blocks, which grows
with the number of keys up to a size that can still be broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, xxhash64

from molinete.sources.scratch import materialize

# Each block is 128 bytes, which caps the bit array at 32 MiB.
MAX_BLOCKS = 1 << 18

_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 96
# The block index, word index and bit mask come from different parts of the hash. A shift uses only
# the low six bits of the shift amount.
_WORD_INDEX_EXPR = f"int(shiftrightunsigned(_hash, 32) & {_WORDS_PER_BLOCK - 1})"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(_hash, {n})))" for n in (40, 46, 52, 58)
)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter that splits rows into possible matches and definite non-matches.

    Key types must match on both sides, and nulls compare equal. A saturated filter gives more false
    positives but never false negatives, so a subsequent exact join loses no matches.
    """

    keys: Sequence[str]
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], max_blocks: int = MAX_BLOCKS
    ) -> Self:
        """Build a Bloom filter from the `keys` of `df`, which is scanned twice."""
        n_blocks = min(1 << (df.count() // _KEYS_PER_BLOCK).bit_length(), max_blocks)
        words = (
            F.expr(f"bit_or(if(_word = {n}, _bits, 0L))")
            for n in range(_WORDS_PER_BLOCK)
        )
        grouped_by_block = _with_bit_positions(df, keys, n_blocks).groupBy("_block")
        return cls(
            keys,
            materialize(grouped_by_block.agg(array(*words).alias("_words"))),
            n_blocks,
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._probed(df).filter("_passes").select(*df.columns)

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return the rows that the filter rules out, the exact complement of `candidates`."""
        return self._probed(df).filter(~col("_passes")).select(*df.columns)

    def _probed(self, df: DataFrame) -> DataFrame:
        probes_df = _with_bit_positions(df, self.keys, self.n_blocks)
        joined_df = probes_df.join(broadcast(self.blocks), "_block", "left")
        return joined_df.withColumn(
            "_passes", F.expr("(get(_words, _word) & _bits) <=> _bits")
        )


def _with_bit_positions(df: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    position_exprs = {
        "_block": f"_hash & {n_blocks - 1}",
        "_word": _WORD_INDEX_EXPR,
        "_bits": _BIT_MASK_EXPR,
    }
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    return hashed_df.withColumns(
        {name: F.expr(expr) for name, expr in position_exprs.items()}
    )
