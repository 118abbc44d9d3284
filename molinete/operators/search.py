"""Fuzzy place search: the best gazetteer match for a partial, abbreviated or misspelt name."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    flatten,
    isnull,
    least,
    left,
    lit,
    map_from_arrays,
    md5,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    unhex,
    when,
)

from molinete.operators.joins import join_null_safe
from molinete.operators.lookups import OFFICIAL_COLUMNS
from molinete.operators.places import distinct_raw_places, with_place_keys
from molinete.operators.sieve import BloomFilter
from molinete.operators.spelling import find_similar_names
from molinete.schemas import PLACE, PLACE_KEY
from molinete.sources.scratch import materialize

# Common contractions in place names. Abbreviations that are simply word prefixes need no entry.
ABBREVIATIONS = {
    "almte": "almirante",
    "bs": "buenos",
    "cdad": "ciudad",
    "cnel": "coronel",
    "cnia": "colonia",
    "dr": "doctor",
    "gdor": "gobernador",
    "gral": "general",
    "pte": "presidente",
    "pto": "puerto",
    "sgo": "santiago",
    "sta": "santa",
    "sto": "santo",
    "tte": "teniente",
    "va": "villa",
}
# Match types in priority order, each with the score that a match must exceed.
MATCH_MIN_SCORES = {"exact": 0.0, "reordered": 0.0, "misspelt": 0.7, "partial": 0.0}

# Words are indexed by prefixes up to this length; candidates are verified against the full name.
_INDEX_PREFIX_LENGTH = 12
# The scope of a search that is not restricted to one province.
_WILDCARD_SCOPE = "*"


def search_places(
    searches: DataFrame, official_places: DataFrame, key: str = "lookup_id"
) -> DataFrame:
    """Return each search's `key` and place with its best match in `get_official_places`, or nulls.

    `match` is the match type: identical words ('exact'), the same words in a different order
    ('reordered'), within two edits ('misspelt') or in-order prefixes of some words ('partial').
    `score` is the fraction of the official name covered by the query, and ranks matches of the same
    type. Initials do not add to the score, so `J. C. Paz` matches and `S/D` does not.

    The query's province is matched in the same way. Matches within that province take priority,
    and `in_province` is false for a match found elsewhere.
    """
    reference_df = materialize(_with_search_terms(official_places))
    queries_df = materialize(
        _with_search_terms(with_place_keys(distinct_raw_places(searches)))
    )
    provinces_df = find_best_matches(
        _to_wildcard_scope(queries_df, "province"),
        _to_wildcard_scope(reference_df, "province"),
    )
    scopes_df = provinces_df.select("name", "other").toDF("province", "scope")
    queries_df = materialize(queries_df.join(scopes_df, "province", "left"))

    # Most names match exactly in their own province. Search all provinces only for the rest.
    scoped_reference_df = reference_df.withColumnRenamed("province", "scope")
    unmatched_df = queries_df.join(scoped_reference_df, ["scope", "name"], "left_anti")
    expanded_queries_df = queries_df.unionByName(
        unmatched_df.withColumn("scope", lit(_WILDCARD_SCOPE))
    )
    lookup_df = scoped_reference_df.unionByName(
        scoped_reference_df.withColumn("scope", lit(_WILDCARD_SCOPE))
    )
    matches_df = find_best_matches(
        expanded_queries_df.select("scope", "name"), lookup_df.select("scope", "name")
    )

    fields = [*OFFICIAL_COLUMNS, "provincia_nombre"]
    record = struct(isnull("municipio_id").alias("no_id"), *fields)
    grouped_by_name = lookup_df.groupBy("scope", col("name").alias("other"))
    fallback_records_df = grouped_by_name.agg(F.min(record).alias("any"))
    exact_records_df = reference_df.select(*PLACE_KEY, record.alias("as_typed"))
    results_df = expanded_queries_df.join(
        matches_df.join(fallback_records_df, ["scope", "other"]), ["scope", "name"]
    )
    sort_key = struct(
        (col("scope") != _WILDCARD_SCOPE).alias("in_province"),
        coalesce("as_typed", "any").alias("record"),
        "match",
        "score",
    )
    best_matches_df = (
        results_df.join(exact_records_df, PLACE_KEY, "left")
        .groupBy(*PLACE)
        .agg(F.max(sort_key).alias("hit"))
    )
    return join_null_safe(searches, materialize(best_matches_df), PLACE, "left").select(
        key,
        *PLACE,
        *(f"hit.record.{name}" for name in fields),
        *(f"hit.{name}" for name in ["match", "score", "in_province"]),
    )


def find_best_matches(queries_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the best in-scope reference name, as `other`, per distinct `scope` and `name`."""
    names = materialize(queries_df.dropna().distinct())
    reference_names = materialize(reference_df.dropna().distinct()).toDF(
        "scope", "other"
    )
    same_words_df = _match_same_words(names, reference_names)
    unmatched_df = materialize(
        names.join(same_words_df, ["scope", "name"], "left_anti")
    )
    matches_df = same_words_df.unionByName(
        _match_misspelt(unmatched_df, reference_names)
    ).unionByName(_match_partial(unmatched_df, reference_names))
    priority = array_position(lit(list(MATCH_MIN_SCORES)), col("match")).cast("int")
    above_threshold_df = matches_df.filter(
        col("score") > element_at(lit(list(MATCH_MIN_SCORES.values())), priority)
    )
    best_match = F.min(
        struct(priority, -col("score"), "other", "match", "score")
    ).alias("best")
    best_matches_df = above_threshold_df.groupBy("scope", "name").agg(best_match)
    return best_matches_df.select(
        "scope", "name", "best.other", "best.match", "best.score"
    )


def find_partial_candidates(names: DataFrame, reference_names: DataFrame) -> DataFrame:
    """Pair each `name` with the `other` names in its `scope` that share its rarest word prefix."""

    def explode_prefixes(
        df: DataFrame, column: str, prefix_fn: Callable[[Column], Column]
    ) -> DataFrame:
        # Use a hash as the ID, since copying the name per prefix would be quadratic in its length.
        words = array_distinct(split(column, " "))
        prefix = explode(array_distinct(flatten(transform(words, prefix_fn))))
        return df.select("scope", f"{column}_id", prefix.alias("stem"))

    def get_prefixes(word: Column) -> Column:
        lengths = sequence(lit(1), least(F.length(word), lit(_INDEX_PREFIX_LENGTH)))
        return transform(lengths, lambda length: left(word, length))

    names = names.withColumn("name_id", unhex(md5("name")))
    reference_names = reference_names.withColumn("other_id", unhex(md5("other")))
    query_prefixes_df = explode_prefixes(
        names, "name", lambda word: array(left(word, lit(_INDEX_PREFIX_LENGTH)))
    )
    # Pre-filter the index: a reference name has dozens of prefixes, and most appear in no query.
    bloom_filter = BloomFilter.of(query_prefixes_df, ["scope", "stem"])
    postings_df = materialize(
        bloom_filter.candidates(
            explode_prefixes(reference_names, "other", get_prefixes)
        )
    )
    rarest_prefixes_df = (
        query_prefixes_df.join(
            postings_df.groupBy("scope", "stem").count(), ["scope", "stem"], "left"
        )
        .groupBy("scope", "name_id")
        .agg(F.min(struct("count", "stem"))["stem"].alias("stem"))
    )
    # Pairs far outnumber names, so join the text onto both sides first to avoid shuffling pairs.
    queries_df = materialize(
        rarest_prefixes_df.join(names, ["scope", "name_id"]).select(
            "scope", "stem", "name"
        )
    )
    matched_postings_df = postings_df.join(
        queries_df.select("scope", "stem").distinct(), ["scope", "stem"], "left_semi"
    )
    candidates_df = matched_postings_df.join(reference_names, ["scope", "other_id"])
    return queries_df.join(candidates_df, ["scope", "stem"]).select(
        "scope", "name", "other"
    )


def _normalize_words(normalized_name: Column) -> Column:
    """Strip punctuation from a normalized name, expand abbreviations and single-space the words."""
    abbreviation_map = map_from_arrays(
        lit(list(ABBREVIATIONS)), lit(list(ABBREVIATIONS.values()))
    )
    words = regexp_extract_all(normalized_name, lit(r"[\p{L}\p{N}]+"), 0)
    expanded_words = transform(
        words, lambda word: coalesce(try_element_at(abbreviation_map, word), word)
    )
    return when(size(words) > 0, array_join(expanded_words, " "))


def _with_search_terms(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.withColumns(
        {
            "province": _normalize_words(col("prov_key")),
            "name": _normalize_words(col("muni_key")),
        }
    )


def _to_wildcard_scope(df: DataFrame, name: str) -> DataFrame:
    return df.select(lit(_WILDCARD_SCOPE).alias("scope"), col(name).alias("name"))


def _to_matches(pairs_df: DataFrame, match_type: Column, score: Column) -> DataFrame:
    return pairs_df.select(
        "scope", "name", "other", match_type.alias("match"), score.alias("score")
    )


def _match_same_words(names: DataFrame, reference_names: DataFrame) -> DataFrame:
    def with_sorted_words(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("words", sort_array(split(column, " ")))

    pairs_df = with_sorted_words(names, "name").join(
        with_sorted_words(reference_names, "other"), ["scope", "words"]
    )
    match_type = when(col("name") == col("other"), "exact").otherwise("reordered")
    return _to_matches(pairs_df, match_type, lit(1.0))


def _match_misspelt(names: DataFrame, reference_names: DataFrame) -> DataFrame:
    input_dfs = (df.toDF("scope", "municipio") for df in (names, reference_names))
    pairs_df = find_similar_names(*input_dfs, within=["scope"]).withColumnRenamed(
        "municipio", "name"
    )
    # Count a transposition as one typo, although its Levenshtein distance is two.
    is_transposition = sort_array(split("name", "")) == sort_array(split("other", ""))
    n_typos = when(is_transposition, 1).otherwise(col("distance"))
    return _to_matches(pairs_df, lit("misspelt"), 1 - n_typos / F.length("other"))


def _match_partial(names: DataFrame, reference_names: DataFrame) -> DataFrame:
    n_query_chars, n_reference_chars = (
        regexp_count(name, lit(r"(?<=\S)\S")) for name in ("name", "other")
    )
    pairs_df = find_partial_candidates(names.filter(n_query_chars > 0), reference_names)
    prefix_matches_df = pairs_df.filter(
        _matches_word_prefixes(col("name"), col("other"))
    )
    return _to_matches(
        prefix_matches_df, lit("partial"), try_divide(n_query_chars, n_reference_chars)
    )


def _matches_word_prefixes(query: Column, reference: Column) -> Column:
    """Check that each query word is a prefix of a word in the reference name, in the same order."""
    pattern = regexp_replace(query, r" ?(\S+)", "(?>.*? $1)")
    is_match = regexp_like(concat(lit(" "), reference), concat(lit("^"), pattern))
    # A longer query cannot match, and oversized junk input must never be compiled as a regex.
    return when(F.length(query) <= F.length(reference), is_match).otherwise(False)
