"""Name normalization and join keys for places, which are (provincia, municipio) pairs.

Normalizing a name costs far more than grouping by it, and each place appears in many rows. Large
tables are therefore aggregated by raw spelling first, and only the result is normalized.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode

from molinete.functions.text import NameRule, fold
from molinete.operators.joins import join_null_safe
from molinete.schemas import PLACE, PLACE_KEY
from molinete.sources.scratch import materialize


def with_place_keys(rows: DataFrame, rule: NameRule = fold) -> DataFrame:
    """Add the normalized names as the join keys `prov_key` and `muni_key`."""
    return rows.withColumns(
        {key: rule(col(name)) for key, name in zip(PLACE_KEY, PLACE)}
    )


def normalize_places(rows: DataFrame, rule: NameRule = fold) -> DataFrame:
    """Replace the `provincia` and `municipio` columns, where present, with normalized values."""
    return rows.withColumns(
        {name: rule(col(name)) for name in PLACE if name in rows.columns}
    )


def distinct_raw_places(*dfs: DataFrame) -> DataFrame:
    """Return the distinct raw places across the DataFrames, including nulls."""
    return reduce(DataFrame.union, (df.select(*PLACE) for df in dfs)).distinct()


def distinct_normalized_places(*dfs: DataFrame) -> DataFrame:
    """Return the distinct normalized places across the DataFrames, excluding any with a null name."""
    return normalize_places(distinct_raw_places(*dfs).dropna()).distinct()


def count_by_place(rows: DataFrame) -> DataFrame:
    """Count rows per raw place as `n_rows`, including places with null names."""
    return rows.groupBy(*PLACE).agg(count("*").alias("n_rows"))


def count_spellings(rows: DataFrame, rule: NameRule = fold) -> DataFrame:
    """Return each raw place with its keys, row count and number of spellings sharing those keys."""
    place_counts = materialize(with_place_keys(count_by_place(rows), rule))
    spelling_counts = place_counts.groupBy(*PLACE_KEY).agg(
        count("*").alias("spellings")
    )
    joined = join_null_safe(place_counts, spelling_counts, PLACE_KEY)
    return joined.select(*PLACE, *PLACE_KEY, "n_rows", "spellings")


def compare_name_rules(places: DataFrame, **rules: NameRule) -> DataFrame:
    """Return each distinct province or municipality `name`, with one result column per rule."""
    names = places.select(explode(array(*PLACE)).alias("name")).dropna().distinct()
    return names.withColumns(
        {label: rule(col("name")) for label, rule in rules.items()}
    )
