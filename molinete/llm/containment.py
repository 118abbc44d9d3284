"""A prefix-filtered set containment join that finds items in windows of much longer documents.

Shingles are ordered by ascending corpus frequency. A window that contains enough of an item's
shingles must contain one of its rarest few, so only that prefix is joined (Xiao et al., 2008).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from molinete.llm.bloom import bloom_filter_rows
from molinete.llm.storage import (
    materialize_for_join,
    store,
    materialize_and_check_size,
    materialize_with_aggregate,
)

SHINGLE_WORDS = 4


class ContainmentResult(NamedTuple):
    """Document lengths and matches, computed in a single pass over the documents.

    `lengths` has `doc` and `n_words` for each input row. `matches` has `doc`, `item`, the window's
    zero-based `start`, `n_words` and `containment`, and `verbatim` (whether it equals the item).
    """

    lengths: DataFrame
    matches: DataFrame


def sliding_windows(words: Column, width: int) -> Column:
    """Return all windows of `width` words, or a single window if there are fewer words."""
    starts = sequence(lit(1), greatest(F.size(words) - width + 1, lit(1)))
    return transform(starts, lambda start: F.slice(words, start, width))


def find_containment_matches(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
) -> ContainmentResult:
    """Find item-length windows that contain at least a `threshold` fraction of the item's shingles.

    `docs` has a `doc` key and `words`; `items` has a unique `item` key and non-empty `words`. An
    item shorter than a shingle counts as one shingle. Windows start at one of the item's shingles.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    shingles = posexplode(sliding_windows(col("words"), shingle_words)).alias(
        "place", "run"
    )
    item_shingles = items.select("item", F.size("words").alias("n_words"), shingles)
    item_shingles = item_shingles.withColumn(
        "shingle", concat_ws(" ", "run")
    ).withColumn("run", F.size("run"))
    shingle_stats = struct(collect_set("run"), F.max("place"))
    item_shingles, (widths, max_offset) = materialize_with_aggregate(
        item_shingles, shingle_stats
    )
    token = monotonically_increasing_id().alias("token")
    vocabulary, can_broadcast = materialize_and_check_size(
        item_shingles.select("shingle").distinct().select("*", token)
    )

    doc_shingles = _explode_shingles(docs, widths or [shingle_words])
    if can_broadcast:
        vocabulary = broadcast(vocabulary)
    else:
        # Without this prefilter, the join would shuffle a shingle for every word in the corpus.
        doc_shingles = bloom_filter_rows(
            doc_shingles, vocabulary, "shingle", exempt=col("is_first")
        )
    joined = doc_shingles.join(vocabulary, "shingle", "left").drop("shingle")
    filtered = store(joined.filter(col("is_first") | col("token").isNotNull()))
    hits = filtered.filter(col("token").isNotNull()).select("doc", "position", "token")
    counts = materialize_for_join(
        hits.groupBy("token").agg(count("*").alias("frequency"))
    )
    tokens = item_shingles.join(vocabulary, "shingle").join(counts, "token", "left")
    prefixes = materialize_for_join(
        _build_prefix_index(tokens.fillna({"frequency": 0}), threshold)
    )
    anchors = _with_neighbouring_hits(hits.join(counts, "token"), max_offset or 0)
    matches = _verify_candidates(_prune_candidates(anchors.join(prefixes, "token")))
    return ContainmentResult(
        filtered.filter("is_first").select("doc", "n_words"), matches
    )


def _shingle_sort_key() -> Column:
    """Return the global sort key for shingles: frequency, then token id."""
    return struct("frequency", "token").alias("rarity")


def _explode_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Emit a `shingle` per `position` and width, flagging one row per document as `is_first`."""
    exploded = docs.select(
        "doc", "words", posexplode_outer("words").alias("position", "word")
    )
    return exploded.withColumn("width", explode(lit(widths))).select(
        "doc",
        "position",
        F.size("words").alias("n_words"),
        ((zeroifnull("position") == 0) & (col("width") == widths[0])).alias("is_first"),
        concat_ws(" ", F.slice("words", col("position") + 1, col("width"))).alias(
            "shingle"
        ),
    )


def _build_prefix_index(tokens: DataFrame, threshold: float) -> DataFrame:
    """Index each item by its rarest tokens. A matching window must contain at least one of them."""
    items = tokens.groupBy("item", "n_words").agg(
        sort_array(collect_list(struct("place", "token")))["token"].alias("sequence"),
        sort_array(collect_set(_shingle_sort_key())).alias("rarest"),
    )
    size = F.size("rarest")
    min_overlap = ceil(F.round(size * threshold, 9)).cast("int")
    prefix = inline(F.slice("rarest", 1, size - min_overlap + 1))
    prefix_index = items.select(
        "item",
        "n_words",
        "sequence",
        size.alias("size"),
        min_overlap.alias("required"),
        prefix,
    )
    return prefix_index.filter("frequency > 0").drop("frequency")


def _with_neighbouring_hits(hits: DataFrame, max_offset: int) -> DataFrame:
    """Add to each hit the `nearby` hits that could share a window sized for the longest item."""
    neighbour_window = (
        Window.partitionBy("doc")
        .orderBy("position")
        .rangeBetween(-max_offset, max_offset)
    )
    unique_hits = hits.select(
        "doc", "position", "token", _shingle_sort_key()
    ).distinct()
    return unique_hits.withColumn(
        "nearby", collect_list(struct("position", "rarity")).over(neighbour_window)
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Prune candidates using hit counts alone.

    Length filter: enough hits must lie within the item's length. Positional filter: a match is
    found through its rarest shared shingle, so enough of those hits must sort at or after the
    candidate's shingle in the global order.
    """
    hits_in_range = F.filter(
        "nearby",
        lambda hit: F.abs(hit["position"] - col("position")) < F.size("sequence"),
    )
    suffix_hits = F.filter("nearby", lambda hit: hit["rarity"] >= col("rarity"))
    length_filtered = candidates.withColumn("nearby", hits_in_range).filter(
        F.size("nearby") >= col("required")
    )
    return length_filtered.filter(F.size(suffix_hits) >= col("required"))


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the windows around each candidate that contain enough of the item's shingles."""
    item_hits = F.filter(
        "nearby", lambda hit: array_contains("sequence", hit["rarity"]["token"])
    )
    windows = candidates.withColumn("own", item_hits).withColumn(
        "start", explode("own.position")
    )
    window_end = col("start") + F.size("sequence") - 1
    window_hits = F.filter(
        "own", lambda hit: hit["position"].between(col("start"), window_end)
    )
    candidate_windows = windows.filter(col("start") <= col("position"))
    candidate_windows = candidate_windows.withColumn(
        "tokens", transform(window_hits, lambda hit: hit["rarity"]["token"])
    )
    overlap = F.size(array_distinct("tokens"))
    matches = candidate_windows.filter(overlap >= col("required")).select(
        "doc",
        "item",
        "start",
        "n_words",
        (overlap / col("size")).alias("containment"),
        (col("tokens") == col("sequence")).alias("verbatim"),
    )
    return matches.distinct()
