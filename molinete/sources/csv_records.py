"""Parallel record splitting for large CSV files whose fields may contain line breaks.

Spark's reader can split a file or handle quoted line breaks, but not both. Here each task first
computes how its split changes the quote state (inside or outside a quoted field). Composing these
transitions gives each split's initial state, which determines whether each line is a continuation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from molinete.sources.scratch import materialize

# Matches a line whose last field has an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)
_SPLIT_KEYS = ["file", "split"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each `record` after the header, without its line terminator."""
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("text"),
    )
    records = _reassemble_records(
        lines.withColumn("place", monotonically_increasing_id())
    )
    record = regexp_replace("text", r"\r\z", "").alias("record")
    return records.filter(~col("is_header")).select(record).filter(col("record") != "")


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted field in the CSV contains a line break."""
    return not spark.read.text(path).filter(_has_unclosed_quote(col("value"))).isEmpty()


def _has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def _ends_inside_quotes(window: WindowSpec, initial_state: Column) -> Column:
    """Compute the quote state after each row from the `from_outside` and `from_inside` transitions.

    A row preserves, toggles or resets the state, so only the last reset and later toggles matter.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    outside = col("from_outside")
    inside = col("from_inside")
    toggles = count_if(outside & ~inside).over(running_window)
    last_reset = last(
        when(outside == inside, outside.cast("int") + toggles), True
    ).over(running_window)
    return (coalesce(last_reset, initial_state.cast("int")) + toggles) % 2 == 1


def _reassemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into records, each with its `text` and an `is_header` flag."""
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    file_window = Window.partitionBy("file").orderBy("split", "place")
    lines = lines.withColumns(
        {
            "from_outside": _has_unclosed_quote(col("text")),
            "from_inside": _has_unclosed_quote(concat(lit('"'), "text")),
        }
    )
    transitions = {
        "from_outside": _ends_inside_quotes(split_window, lit(False)),
        "from_inside": _ends_inside_quotes(split_window, lit(True)),
    }
    last_line = F.max(struct("place", *transitions)).alias("last")
    splits = (
        lines.withColumns(transitions)
        .groupBy(*_SPLIT_KEYS)
        .agg(last_line)
        .select(*_SPLIT_KEYS, "last.*")
    )
    end_states = splits.withColumn("open", _ends_inside_quotes(file_window, lit(False)))
    start_states = end_states.select(
        *_SPLIT_KEYS, lag("open", 1, False).over(file_window).alias("inherited")
    )

    lines = lines.join(materialize(start_states), _SPLIT_KEYS)
    lines = lines.withColumn(
        "open", _ends_inside_quotes(split_window, col("inherited"))
    ).withColumns(
        {
            "continues": coalesce(lag("open").over(split_window), "inherited"),
            "is_header": (col("split") == 0) & (row_number().over(split_window) == 1),
        }
    )
    fragments = materialize(_merge_continuations(lines, split_window, _SPLIT_KEYS))
    # At most two fragments per split belong to records that cross a split boundary.
    is_partial = col("continues") | col("open")
    return fragments.filter(~is_partial).union(
        _merge_continuations(fragments.filter(is_partial), file_window, ["file"])
    )


def _merge_continuations(
    fragments: DataFrame, window: WindowSpec, keys: list[str]
) -> DataFrame:
    """Append each fragment flagged `continues` to the preceding fragment."""
    numbered = fragments.withColumn("number", count_if(~col("continues")).over(window))
    parts = collect_list(
        struct("split", "place", "continues", "is_header", "open", "text")
    )
    grouped = numbered.groupBy(*keys, "number").agg(sort_array(parts).alias("parts"))
    return grouped.select(
        "file",
        *(
            col("parts")[0][n].alias(n)
            for n in ("split", "place", "continues", "is_header")
        ),
        element_at("parts", -1)["open"].alias("open"),
        concat_ws("\n", "parts.text").alias("text"),
    )
