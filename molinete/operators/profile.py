"""Data profiling: column metadata, row previews, date audits and summary statistics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    substring,
    when,
)

from molinete.functions.dates import (
    format_iso_date,
    parse_date,
    parse_date_or_fail,
    parse_exact_date,
)
from molinete.functions.numbers import nan_to_null, safe_ratio, sum_or_zero
from molinete.operators.joins import join_null_safe
from molinete.operators.places import distinct_raw_places
from molinete.operators.ranking import rank_values
from molinete.operators.totals import sum_by_normalized_keys
from molinete.schemas import PLACE
from molinete.sources.scratch import materialize

PREVIEW_ROWS = 5
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
STATISTICS = ["n", "mean", "std", "minimum", *QUARTILES, "maximum"]


def union_with_label(label: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, adding each table's key as a first column named `label`."""
    labelled_dfs = [
        df.select(lit(name).alias(label), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, row count and null or NaN count."""

    def build_column_profile(position: int, name: str, data_type: str) -> Column:
        value = (
            nan_to_null(col(name)) if data_type in ("double", "float") else col(name)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            count_if(value.isNull()).alias("n_missing"),
        )

    profiles = [
        build_column_profile(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*profiles).alias("entries")).select(inline("entries"))


def get_head_or_tail(
    df: DataFrame, n: int = PREVIEW_ROWS, last: bool = False
) -> DataFrame:
    """Return the first or last `n` rows, sorted by all columns, with an ascending `position`."""
    limited_df = df.orderBy(df.columns, ascending=not last).limit(n)
    sorted_df = limited_df.agg(
        array_sort(collect_list(struct(*df.columns))).alias("rows")
    )
    indexed_df = sorted_df.select(posexplode("rows").alias("index", "row"))
    return indexed_df.select((col("index") + 1).alias("position"), "row.*")


def get_first_places(df: DataFrame, n: int = 10) -> DataFrame:
    """Return the first `n` distinct raw places in ascending order, nulls last."""
    return distinct_raw_places(df).orderBy(*map(asc_nulls_last, PLACE)).limit(n)


def audit_dates(
    df: DataFrame, column: str, raise_on_invalid: bool = False
) -> DataFrame:
    """Return each distinct date string with its row count and strict and lenient parse results.

    With `raise_on_invalid`, a non-null string that cannot be parsed fails the query.
    """
    date_text = col("date_text")
    lenient_parser = parse_date_or_fail if raise_on_invalid else parse_date
    return (
        df.groupBy(col(column).alias("date_text"))
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "strict_date": parse_exact_date(date_text),
                "lenient_date": lenient_parser(date_text),
            }
        )
        .withColumn("iso_text", format_iso_date(col("lenient_date")))
        .withColumn("year_text", substring("iso_text", 1, 4))
    )


def describe(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute `total_rows` and `STATISTICS` per group and measure, with place names normalized.

    The statistics ignore nulls and NaNs. `std` is the sample standard deviation, and quartiles are
    exact, with linear interpolation. `weight` names an optional column of frequency weights.
    """
    group_keys = [*by, "measure"]
    value, frequency = col("value"), col("weight")
    counts_df = materialize(_value_counts(df, measures, by, weight))
    n = sum_or_zero(when(value.isNotNull(), frequency))
    totals_df = counts_df.groupBy(*group_keys).agg(
        F.sum(frequency).alias("total_rows"),
        n.alias("n"),
        safe_ratio(F.sum(value * frequency), n).alias("mean"),
    )

    def compute_quantile(probability: float) -> Column:
        position = probability * (col("n") - 1)
        lower = F.max(when(col("below") <= floor(position), value))
        upper = F.max(when(col("below") <= ceil(position), value))
        interpolated = lower + (upper - lower) * (position - floor(position))
        return when(lower == upper, lower).otherwise(interpolated)

    sum_of_squares = F.sum(frequency * F.pow(value - col("mean"), 2))
    ranked_df = rank_values(counts_df.filter(value.isNotNull()), group_keys)
    # Include the null counts so that groups with only null values are preserved.
    values_df = ranked_df.unionByName(
        counts_df.filter(value.isNull()), allowMissingColumns=True
    )
    return (
        join_null_safe(values_df, totals_df, group_keys, "left")
        .groupBy(*totals_df.columns)
        .agg(
            sqrt(safe_ratio(sum_of_squares, col("n") - 1)).alias("std"),
            F.min(value).alias("minimum"),
            *(
                compute_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("maximum"),
        )
    )


def _value_counts(
    df: DataFrame, measures: Sequence[str], by: Sequence[str], weight: str | None
) -> DataFrame:
    weighted_df = df.select(
        *by,
        (col(weight) if weight else lit(1)).alias("weight"),
        *(
            nan_to_null(col(measure).cast("double")).alias(measure)
            for measure in measures
        ),
    )
    if not by:
        # Add a zero-weight row so that every measure appears in the summary of an empty table.
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("weight")
        )
        weighted_df = weighted_df.unionByName(placeholder_df, allowMissingColumns=True)
    unpivoted_df = weighted_df.unpivot(
        [*by, "weight"], list(measures), "measure", "value"
    )
    return sum_by_normalized_keys(
        unpivoted_df, [*by, "measure", "value"], weight=F.sum("weight")
    )


def summarize(df: DataFrame, measures: Sequence[str]) -> dict[str, object]:
    """Return a table's row count, column names, first five rows and per-measure statistics."""
    stats_rows = describe(df, measures).collect()
    return {
        "row_count": stats_rows[0].total_rows,
        "columns": df.columns,
        "first_rows": [row.asDict() for row in df.head(PREVIEW_ROWS)],
        "statistics": {
            row.measure: {name: row[name] for name in STATISTICS} for row in stats_rows
        },
    }
