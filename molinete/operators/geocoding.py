"""Geocode places by matching their names against the gazetteer.

`places` is a table of distinct (provincia, municipio). `gazetteer` has provincia, municipio, lat
and lon. It may use any spelling and may contain duplicate places or null coordinates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from molinete.functions.text import NameRule, fold, fold_then_strip
from molinete.operators.joins import join_null_safe
from molinete.operators.places import with_place_keys
from molinete.schemas import PLACE, PLACE_KEY, POINT


def _centroids(gazetteer: DataFrame, rule: NameRule) -> DataFrame:
    return with_place_keys(gazetteer.dropna(subset=POINT), rule).select(
        *PLACE_KEY, *POINT
    )


def geocode(
    places: DataFrame, gazetteer: DataFrame, rule: NameRule = fold
) -> DataFrame:
    """Inner-join places to their distinct centroids, preserving the input spelling."""
    matched = with_place_keys(places, rule).join(
        _centroids(gazetteer, rule).distinct(), PLACE_KEY
    )
    return matched.select(*places.columns, *POINT)


def geocode_normalized(
    places: DataFrame, gazetteer: DataFrame, rule: NameRule = fold_then_strip
) -> DataFrame:
    """Like `geocode`, but uses a null-safe join and returns normalized names."""
    centroids = _centroids(gazetteer, rule).distinct()
    matched = join_null_safe(with_place_keys(places, rule), centroids, PLACE_KEY)
    return matched.select(*PLACE_KEY, *POINT).toDF(*PLACE, *POINT)


def find_unmatched_places(
    places: DataFrame, gazetteer: DataFrame, rule: NameRule = fold
) -> DataFrame:
    """Return the rows of `places` with no centroid in the gazetteer. Matching is null-safe."""
    keyed = with_place_keys(places, rule)
    unmatched = join_null_safe(
        keyed, _centroids(gazetteer, rule), PLACE_KEY, "left_anti"
    )
    return unmatched.select(*places.columns)


def _min_centroid_per_place(gazetteer: DataFrame, rule: NameRule) -> DataFrame:
    min_centroid = F.min(struct(*POINT)).alias("point")
    return (
        _centroids(gazetteer.dropna(subset=PLACE), rule)
        .groupBy(*PLACE_KEY)
        .agg(min_centroid)
    )


def get_normalized_centroids(gazetteer: DataFrame) -> DataFrame:
    """Return the minimum centroid for each normalized gazetteer place that has one."""
    return (
        _min_centroid_per_place(gazetteer, fold)
        .select(*PLACE_KEY, "point.*")
        .toDF(*PLACE, *POINT)
    )


def locate(places: DataFrame, gazetteer: DataFrame, rule: NameRule = fold) -> DataFrame:
    """Return one row per place with its minimum centroid by (lat, lon), or nulls if it has none."""
    located = with_place_keys(places, rule).join(
        _min_centroid_per_place(gazetteer, rule), PLACE_KEY, "left"
    )
    return located.select(*places.columns, "point.*")


def locate_with_fallback(
    places: DataFrame,
    gazetteer: DataFrame,
    located_capitals: DataFrame,
    names: DataFrame | None = None,
    rule: NameRule = fold,
) -> DataFrame:
    """Like `locate`, but falls back to the coordinates of the provincial capital.

    If `names`, a table of `municipio`, is given, the listed places fall back even if they have their
    own centroid. Otherwise all places without a centroid fall back. `coord_source` is 'municipio'
    or 'provincia' accordingly, and null if the selected source has no coordinates.
    """
    capitals = (
        _centroids(located_capitals, rule)
        .groupBy("prov_key")
        .agg(F.min(struct(*POINT)).alias("capital"))
    )
    located = with_place_keys(locate(places, gazetteer, rule), rule)
    located = located.join(capitals, "prov_key", "left")
    if names is None:
        use_fallback = isnull("lat")
    else:
        fallback_names = names.select(rule(col("municipio")).alias("listed")).distinct()
        located = located.join(fallback_names, col("muni_key") == col("listed"), "left")
        use_fallback = isnotnull("listed")
    point = when(use_fallback, col("capital")).otherwise(struct(*POINT))
    source = when(use_fallback, "provincia").otherwise("municipio")
    return located.select(
        *places.columns,
        *(point[axis].alias(axis) for axis in POINT),
        when(point["lat"].isNotNull(), source).alias("coord_source"),
    )
