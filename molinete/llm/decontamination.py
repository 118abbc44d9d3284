"""Detect evaluation benchmark contamination in training documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from molinete.llm.containment import find_containment_matches, sliding_windows
from molinete.llm.storage import materialize_for_join, store
from molinete.llm.text import (
    ascii_lower,
    digest,
    document_key,
    text_or_empty,
    split_words,
)

WINDOW_WORDS = 10

# Applied after lowercasing. Matches all but ASCII punctuation, whitespace and control characters.
_WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `hit_spans` and the matched `item_ids` for each row.

    `benchmark` has `item_id` and `text`. A match is `window_words` consecutive words of an item, or
    the whole item if it is shorter, ignoring case and punctuation. `n_hit` counts the words covered
    by a match. Each span gives the zero-based index of its first word and its word count.

    Null texts have no words, and items without words match nothing. Items with a null id count
    towards hits but are omitted from `item_ids`. Duplicate rows each get the same result.
    """
    lengths, matches = _find_benchmark_matches(docs, benchmark, window_words)
    spans = coalesce("hit_spans", array())
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span["n_words"]
    )
    return lengths.join(matches, "doc", "left").select(
        "doc.doc_id",
        col("n_words").cast("long"),
        n_hit.alias("n_hit"),
        spans.alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    _, matches = _find_benchmark_matches(docs, benchmark, window_words)
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    return keyed_docs.join(
        materialize_for_join(matches.select("doc")), "doc", "anti"
    ).select("row.*")


def normalized_words() -> Column:
    """Split the `text` column into words normalized for matching."""
    return split_words(ascii_lower(text_or_empty()), _WORD_PATTERN).alias("words")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows, and `hit_spans` and `item_ids` for each matching `doc`."""
    nonempty_items = benchmark.select("item_id", normalized_words()).filter(
        size("words") > 0
    )
    windows = nonempty_items.withColumn(
        "words", explode(sliding_windows(col("words"), window_words))
    )
    windows = store(windows.withColumn("item", digest(concat_ws(" ", "words"))))
    containment = find_containment_matches(
        docs.select(document_key().alias("doc"), normalized_words()),
        windows.select("item", "words").distinct(),
    )
    exact_matches = store(containment.matches.filter("verbatim"))
    matched_items = exact_matches.select("doc", "item").distinct().join(windows, "item")
    item_ids = matched_items.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return containment.lengths, _merge_spans(exact_matches).join(
        item_ids, "doc", "left"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping match spans within each document."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    end = col("start") + col("n_words")
    prev_max_end = F.max(end).over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("opens", col("start") > prev_max_end)
    with_span_ids = flagged.withColumn("span", count_if("opens").over(doc_window))
    span = struct(
        F.min("start").alias("first_word"),
        (F.max(end) - F.min("start")).alias("n_words"),
    )
    spans = with_span_ids.groupBy("doc", "span").agg(span.alias("hit"))
    return spans.groupBy("doc").agg(sort_array(collect_list("hit")).alias("hit_spans"))
