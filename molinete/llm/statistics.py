"""Document-level text statistics as column expressions. Null text is treated as empty."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from molinete.llm.text import bind, split_nonblank_lines, text_or_empty, split_words

REPEAT_WINDOW = 8


def count_repeated_words(words: Column, window_size: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by any `window_size`-word n-gram that occurs more than once."""

    def count(words: Column) -> Column:
        n_windows = size(words) - window_size + 1
        starts = sequence(lit(1), n_windows)
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, window_size))
        )
        windows = transform(
            starts,
            lambda start: struct(
                concat_ws(" ", F.slice(words, start, window_size)).alias("words"),
                start.alias("start"),
            ),
        )
        duplicate_starts = bind(sort_array(windows), _duplicate_window_starts)
        # If all hashes are distinct there are no duplicates, so most texts skip the sort.
        return (
            when(n_windows < 2, 0)
            .when(size(array_distinct(hashes)) == n_windows, 0)
            .otherwise(
                _count_covered_positions(sort_array(duplicate_starts), window_size)
            )
        )

    return bind(words, count)


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return window["words"].isin(
            get(windows, i - 1)["words"], get(windows, i + 1)["words"]
        )

    return F.filter(windows, is_duplicate)["start"]


def _count_covered_positions(sorted_starts: Column, window_size: int) -> Column:
    """Count the distinct positions covered by the windows starting at `sorted_starts`."""

    def sum_coverage(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(window_size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return bind(sorted_starts, sum_coverage)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _make_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: regexp_count(text, lit(pattern))


def _length_without(pattern: str) -> Callable[[Column], Column]:
    return lambda text: length(regexp_replace(text, pattern, ""))


STATISTICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: size(split_words(text)),
    "n_distinct_words": lambda text: size(array_distinct(split_words(text))),
    "n_repeat_words": lambda text: count_repeated_words(split_words(text)),
    "n_doubled_words": _make_match_counter(r"(?<!\S)(\S++)(?=\s++\1(?!\S))"),
    "n_lines": lambda text: size(split_nonblank_lines(text)),
    "n_dup_lines": lambda text: bind(split_nonblank_lines(text), _count_duplicates),
    "word_chars": _length_without(r"\s+"),
    "n_letters": _length_without(r"[^\p{L}\p{M}]+"),
    "n_capitals": _make_match_counter(r"\p{Lu}"),
    "n_digits": _make_match_counter(r"\d"),
    "n_symbols": _make_match_counter(r"[#*$%&|<>]"),
    "n_stops": _make_match_counter(r"[.!?]"),
}


def compute_statistic(name: str) -> Column:
    """Compute the named statistic from `STATISTICS` on the `text` column."""
    return STATISTICS[name](text_or_empty()).cast("long")


def with_statistics(docs: DataFrame, names: Iterable[str] = STATISTICS) -> DataFrame:
    """Add the named statistics as columns, replacing any columns of the same names."""
    return docs.withColumns({name: compute_statistic(name) for name in names})
