"""Per-group linear regressions, fitted from aggregated moments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    covar_pop,
    forall,
    lit,
    transform,
    when,
    zip_with,
)

# A term is collinear if earlier terms leave less than this fraction of its variance unexplained.
_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame, group_cols: Sequence[str], target: str, terms: Sequence[str]
) -> DataFrame:
    """Regress `target` on an intercept and `terms` within each group. Values must be non-null.

    Returns `n`, `intercept` and one `b_<term>` per term. A term that is constant or collinear
    with earlier terms gets coefficient 0, and `independent` is then false.
    Only aggregated moments are shuffled, so a group may have any number of rows.
    """

    def covariance(left: str, right: str) -> Column:
        return covar_pop(*sorted([left, right]))

    def pivot_threshold(term: str) -> Column:
        # The squared-mean component absorbs floating-point error in a constant term's variance.
        return _TOLERANCE * (covariance(term, term) + _TOLERANCE * avg(term) ** 2)

    columns = [*terms, target]
    equations = [
        array(*(covariance(term, other) for other in columns)) for term in terms
    ]
    moments = df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        array(*equations).cast("array<array<double>>").alias("equations"),
        array(*map(pivot_threshold, terms)).alias("noise"),
        *(avg(name).alias(f"mean_{name}") for name in columns),
    )
    indexes = list(range(len(terms)))
    fits = moments.withColumn(
        "solved", aggregate(lit(indexes), "equations", _gauss_jordan_step)
    )

    solved = col("solved")
    slopes = {term: solved[index][len(terms)] for index, term in enumerate(terms)}
    mean_contribution = sum(
        slope * col(f"mean_{term}") for term, slope in slopes.items()
    )
    return fits.select(
        *group_cols,
        "n",
        forall(lit(indexes), lambda index: solved[index][index] != 0).alias(
            "independent"
        ),
        (col(f"mean_{target}") - mean_contribution).alias("intercept"),
        *(slope.alias(f"b_{term}") for term, slope in slopes.items()),
    )


def _gauss_jordan_step(equations: Column, index: Column) -> Column:
    """Apply one Gauss-Jordan step to the normal equations. A collinear term's row is zeroed."""
    pivot_row = equations[index]
    scale = when(
        pivot_row[index] > col("noise")[index], 1 / pivot_row[index]
    ).otherwise(0.0)

    def reduce_row(row: Column, row_index: Column) -> Column:
        def reduce_entry(entry: Column, pivot_entry: Column) -> Column:
            normalized = pivot_entry * scale
            return when(row_index == index, normalized).otherwise(
                entry - row[index] * normalized
            )

        return zip_with(row, pivot_row, reduce_entry)

    return transform(equations, reduce_row)
