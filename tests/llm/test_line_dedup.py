"""Tests for suffix arrays and line deduplication against naive sorting and brute-force matching."""

import random
import string
from collections import Counter
from os.path import commonprefix

from molinete.llm.line_dedup import (
    deduplicate_lines_and_drop_emptied,
    deduplicate_lines,
)
from molinete.llm.suffix_array import build_suffix_array
from tests.helpers import session_settings
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    table,
)


def brute_force_line_dedup(rows, min_lines, min_chars):
    """Return the expected multiset of (doc_id, text) rows after line deduplication."""
    seen_suffixes, deduped_by_row = [], {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (row[1] or "").split("\n")
        nonblank_indices = [
            n for n, line in enumerate(lines) if line.strip(string.whitespace)
        ]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            suffix = [lines[n] for n in nonblank_indices[start:]]
            longest_match = max(
                (commonprefix([suffix, other]) for other in seen_suffixes),
                key=len,
                default=[],
            )
            if longest_match and (
                len(longest_match) >= min_lines
                or sum(map(len, longest_match)) >= min_chars
            ):
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + len(longest_match) - 1] + 1,
                    )
                )
            seen_suffixes.append(suffix)
        remaining_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        deduped_by_row[row] = (row[0], row[1] and remaining_text)
    return Counter(deduped_by_row[row] for row in rows)


def test_suffix_array_is_sorted_with_correct_lcp(spark):
    rng = random.Random(0)
    shared = rng.choices(range(3), k=40)
    sequences = [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(30)]
    sequences += [[1] * 35, shared, shared, shared[:16], shared[:32], [2, *shared, 0]]
    sequences_df = table(
        spark, list(enumerate(sequences)), "sequence long, symbols array<long>"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = sorted(map(tuple, build_suffix_array(sequences_df).collect()))
    expected = sorted(
        symbols[start:] for symbols in sequences for start in range(len(symbols))
    )
    assert [index for index, *_ in actual] == list(range(len(expected)))
    assert [
        sequences[sequence_id][start:] for _, sequence_id, start, _ in actual
    ] == expected
    expected_lcps = [len(commonprefix(pair)) for pair in zip([[], *expected], expected)]
    assert [lcp for *_, lcp in actual] == expected_lcps


def test_line_dedup_matches_brute_force_across_small_blocks(spark):
    rng = random.Random(1)
    candidate_lines = ["a", "b", "c", "d\r", "a line long enough", "", " \t"]

    def make_line():
        return (
            make_random_text(rng, 3)
            if rng.random() < 0.1
            else rng.choice(candidate_lines)
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(0, 14))) for _ in range(60)
    ]
    texts += [texts[3], texts[3], "loop\n" * 7]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, texts[0]), *make_edge_case_rows()]
    actual = deduplicate_lines(make_corpus(spark, rows), 4, 18, block_rows=5).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == brute_force_line_dedup(
        rows, 4, 18
    )
    assert_extra_columns_preserved(actual)


def test_keeps_first_occurrence_and_min_lines_exempts_short_single_lines(spark):
    passage = make_random_text(random.Random(2), 60)
    rows = [
        (2, f"Thanks\nown\nHome\n\nAbout\nmore\n{passage}"),
        (1, f"{passage}\nHome\nAbout\nThanks"),
        (3, f"{passage}\n"),
        (4, " "),
        (5, None),
    ]
    docs_df = make_corpus(spark, rows)
    spans = {
        row.doc_id: row.removed_lines for row in deduplicate_lines(docs_df).collect()
    }
    assert spans == {1: [], 2: [(0, 1), (2, 3), (6, 1)], 3: [(0, 1)], 4: [], 5: []}
    deduped_df = deduplicate_lines_and_drop_emptied(docs_df)
    assert deduped_df.columns == docs_df.columns
    texts = {row.doc_id: row.text for row in deduped_df.collect()}
    assert texts == {1: rows[1][1], 2: "own\nmore", 4: " ", 5: None}

    min_lines_results = deduplicate_lines(docs_df, min_lines=2).collect()
    spans = {row.doc_id: row.removed_lines for row in min_lines_results}
    assert spans == {1: [], 2: [(2, 3), (6, 1)], 3: [(0, 1)], 4: [], 5: []}
    texts = {
        row.doc_id: row.text
        for row in deduplicate_lines_and_drop_emptied(docs_df, min_lines=2).collect()
    }
    assert texts == {1: rows[1][1], 2: "Thanks\nown\nmore", 4: " ", 5: None}


def test_deduplicates_short_footers_and_short_documents(spark):
    # All text, including the footer, is synthetic.
    footer = "All rights reserved."
    unique_texts = {n: f"story number {n}" for n in range(3000)}
    rows = [(n, f"{text}\n{footer}") for n, text in unique_texts.items()]
    rows += [(3000, "Hello."), (3001, "Hello."), (3002, "echo\nbetween\necho")]
    deduped_rows = deduplicate_lines_and_drop_emptied(
        make_corpus(spark, rows)
    ).collect()
    expected = unique_texts | {0: rows[0][1], 3000: "Hello.", 3002: "echo\nbetween"}
    assert sorted((row.doc_id, row.text) for row in deduped_rows) == sorted(
        expected.items()
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines_and_drop_emptied(make_corpus(spark, [])).count() == 0
