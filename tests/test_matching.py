"""Tests for fuzzy matching, connected components, nearest neighbours and lookups, using brute-force references where available."""

import math
import random
import re
import unicodedata
from itertools import combinations, product

import pytest

from molinete.operators.components import connected_components
from molinete.operators.lookups import UnresolvedLookupError, get_official_places
from molinete.operators.nearest import find_nearest_points
from molinete.operators.search import (
    ABBREVIATIONS,
    find_partial_candidates,
    search_places,
)
from molinete.operators.spelling import find_similar_names
from molinete.plans.inputs import Inputs
from molinete.queries.places import (
    lookup_place,
    lookup_place_ranked,
    resolve_place_searches,
)
from molinete.queries.weather import point_weather
from tests.helpers import to_multiset

LOOKUPS_SCHEMA = "lookup_id long, provincia string, municipio string"
POINTS_SCHEMA = "lat double, lon double"


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous[j] + (left_char != right_char)
            current.append(min(substitution_cost, previous[j + 1] + 1, current[j] + 1))
        previous = current
    return previous[-1]


def misspell(rng: random.Random, name: str, n_edits: int, alphabet: str) -> str:
    """Apply random single-character deletions, insertions or substitutions to a name."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(name))
        n_deleted, n_inserted = rng.choice([(1, 0), (0, 1), (1, 1)])
        name = name[:pos] + rng.choice(alphabet) * n_inserted + name[pos + n_deleted :]
    return name


@pytest.fixture(scope="module")
def names():
    rng, alphabet = random.Random(5), "abø\N{BUS}"
    stems = [
        "".join(rng.choices(alphabet, k=n)) for n in (0, 2, 5, 7, 8, 9, 15, 16, 23, 40)
    ]
    return sorted(
        {misspell(rng, stem, n % 4, alphabet) for stem in stems for n in range(40)}
    )


def find_close_pairs(pairs):
    candidates = (
        (left, right) for left, right in pairs if abs(len(left) - len(right)) <= 2
    )
    scored_pairs = (
        (left, right, edit_distance(left, right)) for left, right in candidates
    )
    return sorted(pair for pair in scored_pairs if pair[2] <= 2)


def make_names_df(spark, names):
    return spark.createDataFrame([(name,) for name in names], "municipio string")


def test_similar_names_across_tables_match_brute_force(spark, names):
    left, right = names[::2], names[::3]
    pairs_df = find_similar_names(
        make_names_df(spark, left), make_names_df(spark, right)
    )
    assert sorted(pairs_df.collect()) == find_close_pairs(product(left, right))


def test_similar_names_self_join_returns_each_pair_once(spark, names):
    pairs = find_similar_names(make_names_df(spark, names)).collect()
    actual = sorted(
        (*sorted([left, right]), distance) for left, right, distance in pairs
    )
    assert actual == find_close_pairs(combinations(names, 2))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(node, node + 1) for node in range(199)]
    star = [(200, node) for node in range(200, 300)]
    edges_df = spark.createDataFrame(chain + star + chain, "node long, other long")
    components = {}
    for node, component in connected_components(
        spark.range(302).toDF("node"), edges_df
    ).collect():
        components.setdefault(component, []).append(node)
    expected = [list(range(200)), list(range(200, 300)), [300], [301]]
    assert sorted(map(sorted, components.values())) == expected


def great_circle_km(point_a, point_b):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(1, math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
        )
    )


@pytest.mark.parametrize("points_per_cell", [4, 1000])
def test_nearest_point_is_exact_near_clusters_poles_and_antimeridian(
    spark, points_per_cell
):
    rng = random.Random(7)

    def sample_points(lat, lon, spread, count):
        offsets = ([rng.uniform(-1, 1) * spread for _ in "ne"] for _ in range(count))
        return [
            (min(lat + dlat, 90.0), (lon + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    centres = [(-34.0, -58.0), (89.5, 0.0), (10.0, 180.0)]
    points = [point for centre in centres for point in sample_points(*centre, 2, 25)]
    points += sample_points(-34.0, -58.0, 0.01, 150)
    places = [
        place for centre in centres for place in sample_points(*centre, 3.5, 40)
    ] + points[:3]
    invalid_points = [(91.0, 0.0), (float("nan"), -58.0), (None, None)]
    actual = find_nearest_points(
        spark.createDataFrame(places, POINTS_SCHEMA),
        spark.createDataFrame(points * 2 + invalid_points, POINTS_SCHEMA),
        100,
        points_per_cell,
    ).collect()

    assert len(actual) == len(places)
    assert {row.distance_km is None for row in actual} == {True, False}
    for lat, lon, *nearest in actual:
        distance, point = min(
            (great_circle_km((lat, lon), point), point) for point in points
        )
        if distance > 100:
            assert nearest == [None] * 3
        else:
            assert nearest[2] == pytest.approx(distance, abs=1e-6)
            assert great_circle_km(nearest[:2], point) < 1e-6


def test_nearest_point_breaks_ties_by_coordinates(spark):
    places_df = spark.createDataFrame([(0.0, 0.0)], POINTS_SCHEMA)
    points_df = spark.createDataFrame([(0.0, 0.5), (0.0, -0.5)], POINTS_SCHEMA)
    assert (
        find_nearest_points(places_df, points_df, 100, points_per_cell=1)
        .first()
        .near_lon
        == -0.5
    )


def test_search_resolves_partial_abbreviated_and_misspelt_names(spark):
    records = [
        ("1", "Río Alto", "General San Román", -1.0, -1.0),
        ("2", "Río Alto", "San Román de los Andes", -2.0, -2.0),
        ("3", "Llanura", "General San Román", -3.0, -3.0),
        ("4", "Llanura", "Puerto Gemelo-Norte", -4.0, -4.0),
        ("5", "Llanura", "Sud", -5.0, -5.0),
        ("6", "Llanura", "San Miguel de Tucumán", -6.0, -6.0),
        ("7", "Llanura", "José C. Paz", -7.0, -7.0),
        ("8", "Llanura", "Río Cuarto", -8.0, -8.0),
        ("9", "Llanura", "Mar del Plata", -9.0, -9.0),
        ("10", "Llanura", "Tigre", -10.0, -10.0),
    ]
    # All search terms, including the invalid ones, are synthetic.
    cases = [
        ("RIO ALTO", " general san roman", "1", "exact", True),
        ("Llanura", "Gral. San Román", "3", "exact", True),
        ("Llan.", "Genral San Roman", "3", "misspelt", True),
        ("Rio Alta", "Román Andes", "2", "partial", True),
        ("Llanura", "Pto Gem.", "4", "partial", True),
        ("Río Alto", "Puerto Gemelo Norte", "4", "exact", False),
        (None, "General San Román", "1", "exact", False),
        ("bla " * 20_000, "General San Román", "1", "exact", False),
        ("Llanura", "general " * 20_000, None, None, None),
        ("Llanura", " ".join(f"general{n}" for n in range(20_000)), None, None, None),
        ("Llanura", "San Mig. de Tuc.", "6", "partial", True),
        ("Llanura", "J. C. Paz", "7", "partial", True),
        ("Llanura", "Rio Cua", "8", "partial", True),
        ("Llanura", "Mar del", "9", "partial", True),
        ("Llanura", "Tirge", "10", "misspelt", True),
        ("Río Alto", "Tirge", "10", "misspelt", False),
        ("Llanura", "Cuarto, Río", "8", "reordered", True),
        ("Llanura", "S/D", None, None, None),
        ("Llanura", "Andes Román", None, None, None),
        ("Llanura", "(*)", None, None, None),
        ("Llanura", None, None, None, None),
    ]
    schema = f"municipio_id string, provincia string, municipio string, {POINTS_SCHEMA}"
    official_df = get_official_places(spark.createDataFrame(records, schema))
    lookups_df = spark.createDataFrame(
        [(n, *case[:2]) for n, case in enumerate(cases)], LOOKUPS_SCHEMA
    )
    matches_df = search_places(lookups_df, official_df).orderBy("lookup_id")
    assert matches_df.select("municipio_id", "match", "in_province").collect() == [
        c[2:] for c in cases
    ]


@pytest.mark.parametrize("n_places", [1000, 4000])
def test_common_token_does_not_cause_quadratic_candidate_pairs(spark, n_places):
    tokens_df = spark.range(n_places).selectExpr(
        "'*' AS scope", "md5(string(id)) AS word"
    )
    places_df = tokens_df.selectExpr("scope", "concat('villa ', word) AS other")
    searches_df = tokens_df.selectExpr(
        "scope", "explode(array('villa', concat('villa ', left(word, 6))))"
    )
    pairs_df = find_partial_candidates(
        searches_df.toDF("scope", "name").distinct(), places_df
    )
    assert 2 * n_places <= pairs_df.count() < 2.1 * n_places


def test_search_resolves_all_abbreviated_official_names(spark, medium_dir):
    def tokenize(name):
        base_chars = (
            c
            for c in unicodedata.normalize("NFKD", name)
            if not unicodedata.combining(c)
        )
        tokens = re.findall(r"\w+", "".join(base_chars).lower())
        return [ABBREVIATIONS.get(token, token) for token in tokens]

    def is_abbreviation(search_tokens, name_tokens):
        remaining = iter(name_tokens)
        return all(
            any(token.startswith(prefix) for token in remaining)
            for prefix in search_tokens
        )

    inputs = Inputs(spark, medium_dir)
    official_tokens = [
        tokenize(place.nombre)
        for place in get_official_places(inputs.gazetteer()).collect()
    ]
    results = resolve_place_searches(spark, medium_dir).collect()
    assert len(results) == inputs.table("place_searches").count()
    for result in results:
        search_tokens = tokenize(result.municipio or "")
        if all(len(token) == 1 for token in search_tokens):
            assert result.nombre is None
        elif any(
            is_abbreviation(search_tokens, name_tokens)
            for name_tokens in official_tokens
        ):
            assert result.nombre is not None
        if result.match == "partial":
            assert is_abbreviation(search_tokens, tokenize(result.nombre))


def test_search_resolves_nearly_all_names_with_two_typos(spark, medium_dir):
    official_df = get_official_places(Inputs(spark, medium_dir).gazetteer())
    rng = random.Random(11)
    places = official_df.collect()
    lookups = [
        (n, place.provincia_nombre, misspell(rng, place.nombre, 2, "aeiourstx"))
        for n, place in enumerate(places)
    ]
    matches = search_places(
        spark.createDataFrame(lookups, LOOKUPS_SCHEMA), official_df
    ).collect()
    assert sum(
        row.nombre == places[row.lookup_id].nombre for row in matches
    ) >= 0.97 * len(places)


def test_ranked_matches_are_strict_superset_of_exact_matches(spark, medium_dir):
    exact_df = lookup_place(spark, medium_dir).drop("error").dropna(subset="nombre")
    ranked_df = lookup_place_ranked(spark, medium_dir)
    assert (
        ranked_df.count() == Inputs(spark, medium_dir).table("weather_lookups").count()
    )
    assert to_multiset(exact_df) < to_multiset(
        ranked_df.select(*exact_df.columns).dropna(subset="nombre")
    )


@pytest.mark.parametrize("query", [lookup_place, point_weather])
def test_strict_lookup_error_includes_unresolved_place(spark, odd_dir, query):
    with pytest.raises(UnresolvedLookupError, match="CAÑADA VERDES?' in 'RÍO ALTO'"):
        query(spark, odd_dir, strict=True)
