"""A similarity join for names within edit distance two that avoids comparing all pairs.

Each name is split into eight segments. Two edits affect at most two of them, so a similar name
contains the other six unchanged at known offsets. One side is indexed by a hash of each combination
of six segments and the other probes with every offset, so only names that share three quarters of
their text are compared. No pair is missed, and the signature count is independent of name length.
"""

import json
from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    from_json,
    inline,
    length,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from molinete.operators.components import connected_components
from molinete.operators.joins import join_summary
from molinete.operators.sieve import BloomFilter
from molinete.partitioning import repartition_for_parallelism
from molinete.schemas import PLACE
from molinete.sources.scratch import materialize

MAX_EDITS = 2

_NUM_SEGMENTS = 8
_EDIT_PATTERN_FIELDS = ["first", "second", "first_growth", "second_growth"]
_EDIT_PATTERN_TYPE = (
    f"array<struct<{', '.join(f'{name}: int' for name in _EDIT_PATTERN_FIELDS)}>>"
)


def _generate_edit_patterns(max_length_delta: int) -> list[tuple[int, int, int, int]]:
    """List every pair of edited segments with the possible length changes of each."""
    length_deltas = range(-max_length_delta, max_length_delta + 1)
    # Adjacent segments form one span, which also covers both edits falling in the same segment.
    adjacent_deltas = [(delta, 0) for delta in length_deltas]
    nonadjacent_deltas = list(
        product([delta for delta in length_deltas if abs(delta) <= 1], repeat=2)
    )
    return [
        (first, second, *delta)
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for delta in (adjacent_deltas if second == first + 1 else nonadjacent_deltas)
    ]


def _with_signatures(
    names: DataFrame,
    column: str,
    within: Sequence[str],
    edit_patterns: Sequence[tuple[int, ...]],
) -> DataFrame:
    """Return one row per name and edit pattern, with a `signature` hash of the unedited text."""
    patterns_json = json.dumps(
        [dict(zip(_EDIT_PATTERN_FIELDS, pattern)) for pattern in edit_patterns]
    )
    first, second, first_delta, second_delta = map(col, _EDIT_PATTERN_FIELDS)
    name = col(column)
    total_delta = first_delta + second_delta
    indexed_length = length(name) - total_delta

    def slice_segments(
        start: Column | int, stop: Column | int, offset: Column | int
    ) -> Column:
        begin, end = (
            floor(indexed_length * boundary / _NUM_SEGMENTS)
            for boundary in (start, stop)
        )
        return name.substr((begin + offset + 1).cast("int"), (end - begin).cast("int"))

    unedited_spans = [
        slice_segments(0, first, 0),
        slice_segments(first + 1, second, first_delta),
        slice_segments(second + 1, _NUM_SEGMENTS, total_delta),
    ]
    signature = xxhash64(*within, indexed_length, first, second, *unedited_spans)
    exploded_df = repartition_for_parallelism(names).select(
        "*", inline(from_json(lit(patterns_json), _EDIT_PATTERN_TYPE))
    )
    return exploded_df.select(*within, column, signature.alias("signature"))


def find_similar_names(
    names: DataFrame,
    reference_names: DataFrame | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the (`municipio`, `other`) pairs at most two edits apart, with their `distance`.

    Both inputs must contain distinct names, which are paired only if their `within` columns match.
    Without `reference_names`, `names` is self-joined and each unordered pair is returned once.
    """
    probe_patterns = _generate_edit_patterns(MAX_EDITS)
    if reference_names is None:
        probe_patterns = [
            pattern for pattern in probe_patterns if sum(pattern[2:]) >= 0
        ]
    reference_df = (
        names if reference_names is None else reference_names
    ).withColumnRenamed("municipio", "other")
    index_df = _with_signatures(
        reference_df, "other", within, _generate_edit_patterns(0)
    )
    # Pre-filter the probes: each name generates hundreds, and almost none of them match.
    bloom_filter = BloomFilter.of(index_df, ["signature"])
    probes_df = bloom_filter.candidates(
        _with_signatures(names, "municipio", within, probe_patterns)
    )
    # Force a sort-merge join. Spark estimates both sides' sizes from the names alone and would
    # otherwise broadcast the much larger set of signatures.
    pairs_df = probes_df.join(index_df.hint("merge"), ["signature", *within])
    if reference_names is None:
        # The probe name is never the shorter one, and equal-length names match in both directions.
        is_longer = length("municipio") > length("other")
        pairs_df = pairs_df.filter(is_longer | (col("municipio") > col("other")))
    distance = levenshtein("municipio", "other", MAX_EDITS)
    distances_df = pairs_df.select(
        *within, "municipio", "other", distance.alias("distance")
    )
    return distances_df.filter(col("distance") >= 0).distinct()


def suggest_matches(places: DataFrame, official_places: DataFrame) -> DataFrame:
    """Return each unmatched place with the closest official name in its province, if any.

    Both inputs must contain distinct normalized places. Ties go to the name that sorts first.
    """
    unmatched_df = materialize(places.join(official_places, PLACE, "left_anti"))
    best_matches_df = (
        find_similar_names(unmatched_df, official_places, within=["provincia"])
        .groupBy(*PLACE)
        .agg(F.min(struct("distance", "other")).alias("best"))
    )
    return unmatched_df.join(best_matches_df, PLACE, "left").select(
        *PLACE, col("best.other").alias("suggestion"), "best.distance"
    )


def group_similar_spellings(places: DataFrame) -> DataFrame:
    """Cluster each province's distinct normalized places by transitive name similarity."""

    def build_node(column: str) -> Column:
        return struct("provincia", col(column).alias("municipio"))

    places = materialize(places)
    edges_df = find_similar_names(places, within=["provincia"]).select(
        build_node("municipio").alias("node"), build_node("other").alias("other")
    )
    nodes_df = places.select(build_node("municipio").alias("node"))
    components_df = materialize(connected_components(nodes_df, edges_df))
    groups_df = components_df.groupBy("component").agg(
        F.min("node.municipio").alias("group_name"), count("*").alias("group_size")
    )
    return join_summary(components_df, groups_df, ["component"]).select(
        "node.*", "group_name", "group_size"
    )
