"""A Bloom filter stored as a table, to prefilter the large side of a join before the shuffle.

Each key sets a few bits in one 64-bit cell (Putze, Sanders and Singler, 2007), so a probe is a
single join on the cell index. The table has at most `n_cells` rows, regardless of the key count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from molinete.llm.storage import store

# Gives a false positive rate of about 5% with ten million keys.
N_CELLS = 1 << 20

_BITS_PER_KEY = 4
_BIT_NUMBER_WIDTH = 6


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, key: str, exempt: Column, n_cells: int = N_CELLS
) -> DataFrame:
    """Keep the rows that are `exempt` or whose `key` is in `keys_df`, plus some false positives.

    The key must have the same type on both sides. Null is treated as a regular key, and duplicate
    rows are preserved. A saturated filter gives more false positives, but never false negatives.
    """
    key_hash = xxhash64(key)
    cell = pmod(key_hash, lit(n_cells)).alias("cell")
    mask = _bit_mask(key_hash)
    bloom_table = store(keys_df.groupBy(cell).agg(bit_or(mask).alias("filled")))
    probes = df.select(cell, mask, exempt, struct("*")).toDF(
        "cell", "bits", "exempt", "row"
    )
    might_contain = col("filled").bitwiseAND(col("bits")) == col("bits")
    joined = probes.join(broadcast(bloom_table), "cell", "left")
    return joined.filter(col("exempt") | might_contain).select("row.*")


def _bit_mask(key_hash: Column) -> Column:
    """Build a key's mask from its high hash bits. Shifts use only the low six bits of the count."""
    positions = (
        shiftrightunsigned(key_hash, 64 - _BIT_NUMBER_WIDTH * n).cast("int")
        for n in range(1, _BITS_PER_KEY + 1)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)
