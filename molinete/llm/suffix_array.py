"""Build a generalized suffix array over symbol sequences and use it to find repeated substrings.

The input has one row per sequence: a unique numeric `sequence` ID and its `symbols`, which are
non-negative integers. A suffix is identified by `sequence` and `offset`, and extends to the end of
its sequence.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    zeroifnull,
    zip_with,
)

from molinete.llm.batches import map_groups
from molinete.llm.storage import store, materialize_with_aggregate, with_index

BLOCK_ROWS = 1 << 16

_LEVELS_PER_STEP = 4
_BLOCKS_PER_MERGE = 1 << 10
_ENTRY_SCHEMA = "index long, sequence long, offset int, lcp int, is_copy boolean"


def find_longest_previous_matches(
    sequences: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the `sequence`, `offset` and `length` of the longest previous match at each position.

    Suffixes that share a prefix form an interval of the suffix array. All but the earliest suffix
    in an interval are duplicates of that prefix. Each block of the array closes the intervals it
    fully contains. Intervals that cross block boundaries carry over to successively larger blocks.
    """
    n_suffixes = sequences.agg(F.sum(size("symbols"))).first()[0] or 0
    entries = build_suffix_array(sequences)
    matches = []
    while True:
        is_whole = block_rows >= n_suffixes
        blocks = entries.withColumn("block", floor(col("index") / block_rows))
        merged = store(
            map_groups(
                blocks,
                "block",
                partial(_close_lcp_intervals, is_whole=is_whole),
                _ENTRY_SCHEMA,
            )
        )
        matches.append(merged.filter("is_copy").select("sequence", "offset", "lcp"))
        if is_whole:
            return reduce(DataFrame.union, matches).withColumnRenamed("lcp", "length")
        entries = merged.filter("not is_copy")
        block_rows *= _BLOCKS_PER_MERGE


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return each suffix with its sorted `index` and `lcp`.

    `lcp` is the length of the longest common prefix with the previous suffix.
    """
    ranked, max_level = _rank_by_doubling(sequences)
    suffixes = with_index(ranked, "ranks", "sequence", "offset")
    previous = suffixes.select(col("index") + 1, "sequence", "offset")
    previous = previous.toDF("index", "previous_sequence", "previous_offset")
    pairs = (
        suffixes.drop("ranks").join(previous, "index", "left").withColumn("lcp", lit(0))
    )
    for level in reversed(range(0, max(max_level, 1), _LEVELS_PER_STEP)):
        pairs = _extend_prefixes(pairs, ranked, level)
    return pairs.select("index", "sequence", "offset", "lcp")


def _rank_by_doubling(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Return each suffix with its `length` and `ranks`, plus the highest prefix doubling level.

    `ranks[k]` orders suffixes by their first 2**k symbols. A sequence is finished once none of its
    suffixes is both tied and longer than that, so the arrays vary in length. Comparing them
    lexicographically still sorts the suffixes correctly.
    """
    exploded = sequences.select("sequence", size("symbols"), posexplode("symbols"))
    suffixes = exploded.toDF("sequence", "size", "offset", "rank").select(
        "sequence",
        "offset",
        (col("size") - col("offset")).alias("length"),
        array().cast("array<long>").alias("ranks"),
        col("rank").cast("long"),
        lit(True).alias("tied"),
    )
    finished = []
    while True:
        level = len(finished)
        paired, n_active = materialize_with_aggregate(
            _build_rank_pairs(suffixes, 2**level), count_if("live")
        )
        finished.append(
            paired.filter("not live").select("sequence", "offset", "length", "ranks")
        )
        if not n_active:
            return reduce(DataFrame.union, finished), level
        suffixes = _rank_pairs(paired.filter("live"))


def _build_rank_pairs(suffixes: DataFrame, width: int) -> DataFrame:
    """Encode each suffix's first `2 * width` symbols as the rank pair (`head`, `tail`)."""
    sequence_window = Window.partitionBy("sequence")
    return suffixes.select(
        "sequence",
        "offset",
        "length",
        array_append("ranks", col("rank")).alias("ranks"),
        col("rank").alias("head"),
        lead("rank", width, -1).over(sequence_window.orderBy("offset")).alias("tail"),
        F.max(col("tied") & (col("length") > width))
        .over(sequence_window)
        .alias("live"),
    )


def _rank_pairs(paired: DataFrame) -> DataFrame:
    """Add a `rank` ordered by (`head`, `tail`). Only distinct pairs are sorted, to avoid skew."""
    distinct_pairs = paired.groupBy("head", "tail").agg((count("*") > 1).alias("tied"))
    ranks = distinct_pairs.orderBy("head", "tail").withColumn(
        "rank", monotonically_increasing_id()
    )
    return paired.join(ranks, ["head", "tail"])


def _extend_prefixes(pairs: DataFrame, ranked: DataFrame, level: int) -> DataFrame:
    """Extend each pair's `lcp` by the next segments of 2**level symbols whose ranks match."""
    width = 2**level
    strided_window = Window.partitionBy("sequence", col("offset") % width).orderBy(
        "offset"
    )
    lookahead_window = strided_window.rowsBetween(0, 2**_LEVELS_PER_STEP - 1)
    segments = ranked.filter(size("ranks") > level).select(
        "sequence", "offset", collect_list(col("ranks")[level]).over(lookahead_window)
    )
    columns = pairs.columns
    for side in ("", "previous_"):
        join_condition = [
            col("at_sequence") == col(f"{side}sequence"),
            col("at_offset") == col(f"{side}offset") + col("lcp"),
        ]
        lookup = segments.toDF("at_sequence", "at_offset", f"{side}ahead")
        pairs = pairs.join(lookup, join_condition, "left").drop(
            "at_sequence", "at_offset"
        )
    increment = width * _common_prefix_length(col("ahead"), col("previous_ahead"))
    return pairs.withColumn("lcp", least(col("lcp") + increment, "length")).select(
        columns
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    matches = array_append(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False)
    return zeroifnull(array_position(matches, False) - 1).cast("int")


def _close_lcp_intervals(block: list[dict], is_whole: bool) -> Iterator[dict]:
    """Close a block's LCP intervals bottom-up, yielding duplicates and any entries still open.

    Each stack entry represents a closed interval and holds its earliest suffix. Two adjacent
    entries merge once their LCP is at least as long as their LCPs with the entries on either side.
    """
    entries = sorted(
        (row["index"], row["lcp"], (row["sequence"], row["offset"])) for row in block
    )
    if is_whole:
        entries.append((None, 0, None))
    stack = []
    for entry in entries:
        while len(stack) > 1 and stack[-2][1] <= stack[-1][1] >= entry[1]:
            _, match_length, right_suffix = stack.pop()
            index, lcp, left_suffix = stack.pop()
            stack.append((index, lcp, min(right_suffix, left_suffix)))
            if match_length:
                yield _make_entry(
                    index, match_length, max(right_suffix, left_suffix), is_copy=True
                )
        stack.append(entry)
    if not is_whole:
        yield from (_make_entry(*open_entry, is_copy=False) for open_entry in stack)


def _make_entry(index: int, lcp: int, suffix: tuple[int, int], is_copy: bool) -> dict:
    sequence, offset = suffix
    return {
        "index": index,
        "sequence": sequence,
        "offset": offset,
        "lcp": lcp,
        "is_copy": is_copy,
    }
