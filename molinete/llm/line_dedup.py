"""Deduplicate runs of lines within and across documents, keeping the first occurrence."""

import string
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from molinete.llm.batches import make_udf
from molinete.llm.storage import materialize_for_join, store
from molinete.llm.suffix_array import BLOCK_ROWS, find_longest_previous_matches
from molinete.llm.text import digest, document_key, split_nonblank_lines, text_or_empty

MIN_LINES = 1
MIN_CHARS = 100

_SPANS_SCHEMA = "array<struct<first_line: int, n_lines: int>>"


def deduplicate_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Remove duplicate runs of lines from each row's `text` and record them in `removed_lines`.

    By default every later occurrence of a line is removed, however short, because headers and
    footers are often single lines. Raising `min_lines` keeps maximal runs that are below both
    `min_lines` and `min_chars`. Occurrences are ordered by id (nulls last), then line number.
    Blank lines are not compared, and are removed only when they fall inside a run.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Rows with the
    same id and text count as one document and get the same result. An existing `removed_lines`
    column is overwritten; other columns pass through. Spans use zero-based line numbers in the
    original text.
    """
    runs = _find_duplicate_runs(docs, block_rows).groupBy("doc")
    runs = materialize_for_join(
        runs.agg(collect_list(array("start", "length")).alias("runs"))
    )
    keyed_docs = docs.select(
        document_key().alias("doc"), "text", struct("*").alias("row")
    )
    remove_runs = partial(_remove_runs, min_lines=min_lines, min_chars=min_chars)
    remove_runs_udf = make_udf(
        docs.sparkSession, remove_runs, f"struct<text: string, spans: {_SPANS_SCHEMA}>"
    )
    affected_text = when(col("runs").isNotNull(), col("text"))
    deduplicated = keyed_docs.join(runs, "doc", "left").withColumn(
        "cut", remove_runs_udf(affected_text, "runs")
    )
    row = col("row").withField("text", coalesce("cut.text", "text"))
    row = row.withField("removed_lines", col("cut.spans"))
    return deduplicated.select(row.alias("row")).select("row.*")


def deduplicate_lines_and_drop_emptied(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Apply `deduplicate_lines` and drop the rows it makes blank, preserving the input columns."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("original"))
    deduplicated = deduplicate_lines(wrapped, min_lines, min_chars)
    filtered = deduplicated.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    row = col("original").withField("text", col("text"))
    return filtered.select(row.alias("row")).select("row.*")


def _find_duplicate_runs(docs: DataFrame, block_rows: int) -> DataFrame:
    """Return `doc`, `start` and `length` (in non-blank lines) of runs that also occur earlier.

    Only the first occurrence of each candidate sequence is added to the suffix array. Later
    occurrences are reported as full duplicates.
    """
    candidates = store(_find_candidate_sequences(docs))
    position = struct("doc", "start")
    first_occurrences = (
        candidates.groupBy("symbols")
        .agg(F.min(position).alias("first"))
        .orderBy("first")
    )
    sequences = store(
        first_occurrences.withColumn("sequence", monotonically_increasing_id())
    )
    full_duplicates = candidates.join(sequences, "symbols").filter(
        position != col("first")
    )
    partial_duplicates = find_longest_previous_matches(sequences, block_rows).join(
        sequences, "sequence"
    )
    return full_duplicates.select(
        "doc", "start", size("symbols").alias("length")
    ).union(
        partial_duplicates.select(
            "first.doc", col("first.start") + col("offset"), "length"
        )
    )


def _find_candidate_sequences(docs: DataFrame) -> DataFrame:
    """Return `doc`, `start` and `symbols` (line ids) of each contiguous sequence of repeated lines.

    A line that occurs only once cannot be part of a duplicate run, so it only separates sequences.
    """
    digests = transform(
        split_nonblank_lines(text_or_empty()), lambda line: digest(line)
    )
    hashed = store(docs.select(document_key().alias("doc"), digests.alias("lines")))
    lines = hashed.select("doc", posexplode("lines").alias("number", "line"))
    duplicate_lines = lines.groupBy("line").count().filter("count > 1")
    symbols = materialize_for_join(
        duplicate_lines.select("line", monotonically_increasing_id().alias("symbol"))
    )
    sequence_key = col("number") - dense_rank().over(
        Window.partitionBy("doc").orderBy("number")
    )
    sequences = (
        lines.join(symbols, "line")
        .withColumn("stretch", sequence_key)
        .groupBy("doc", "stretch")
        .agg(sort_array(collect_set(struct("number", "symbol"))).alias("lines"))
    )
    start = col("lines")[0]["number"]
    return sequences.select(
        "doc", start.alias("start"), col("lines.symbol").alias("symbols")
    )


def _remove_runs(
    text: str | None, runs: list | None, min_lines: int, min_chars: int
) -> dict:
    """Remove runs that meet either minimum. Return the `text` (None if unchanged) and `spans`."""
    lines = text.split("\n") if runs else []
    nonblank_indices = [
        index for index, line in enumerate(lines) if line.strip(string.whitespace)
    ]
    char_offsets = [0, *accumulate(len(lines[index]) for index in nonblank_indices)]
    spans = []
    for start, length in sorted(runs or []):
        if (
            length < min_lines
            and char_offsets[start + length] - char_offsets[start] < min_chars
        ):
            continue
        first, end = nonblank_indices[start], nonblank_indices[start + length - 1] + 1
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([first, end])
    removed = {index for first, end in spans for index in range(first, end)}
    cleaned_text = "\n".join(
        line for index, line in enumerate(lines) if index not in removed
    )
    return {
        "text": cleaned_text if spans else None,
        "spans": [(first, end - first) for first, end in spans],
    }
