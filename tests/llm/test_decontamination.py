"""Tests for n-gram contamination and partial containment against a brute-force window scan."""

import random
import re
from collections import Counter

import pytest

from molinete.llm.containment import find_containment_matches
from molinete.llm.decontamination import drop_contaminated, find_contamination
from molinete.operators.joins import BROADCAST_SETTING
from tests.helpers import session_settings
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def get_ngrams(words, ngram_size):
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def brute_force_contamination(row, items):
    words = tokenize(row[1])
    hit_positions = set()
    matched_item_ids = set()
    for item_id, text in items:
        ngram_size = min(len(tokenize(text)), 10)
        item_ngrams = (
            set(get_ngrams(tokenize(text), ngram_size)) if ngram_size else set()
        )
        for start, ngram in enumerate(get_ngrams(words, ngram_size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        row[0],
        len(words),
        len(hit_positions),
        frozenset(hit_positions),
        tuple(sorted(matched_item_ids - {None})),
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_contamination_matches_brute_force(spark, settings):
    rng = random.Random(0)
    question = make_random_text(rng, 30)
    null_id_text = make_random_text(rng, 12)
    items = [(1, question), (10, question), (2, "x y"), (3, "É"), (4, "a b a b b a a")]
    items += [
        (5, "a " * 12),
        (6, " ".join(rng.choices("ab", k=25))),
        (None, null_id_text),
    ]
    items += [(7, None), (8, "?!"), (1, question), (2, "y y x x y")]
    words = question.split()
    texts = [
        " ".join(rng.choices("aaabbxy" if n % 2 else "ab", k=n)) for n in range(80)
    ]
    texts += [
        question.upper().replace(" ", ",\n"),
        " ".join(words[:9]),
        " ".join(words[5:15]),
    ]
    texts += [" ".join(words[5:10] + words[:5]), f"{null_id_text} é", "É", "a " * 500]
    rows = [
        *enumerate(texts),
        (None, question),
        (500, question),
        (500, question),
        *make_edge_case_rows(),
    ]
    rows.append((501, f"{make_random_text(rng, 20_000)} {question}"))
    with session_settings(spark, settings):
        results = find_contamination(
            make_corpus(spark, rows), table(spark, items, ITEMS_SCHEMA)
        ).collect()

    def expand_spans(spans):
        return frozenset(
            position
            for start, length in spans
            for position in range(start, start + length)
        )

    actual = Counter(
        (*row[:3], expand_spans(row.hit_spans), tuple(row.item_ids)) for row in results
    )
    assert actual == Counter(brute_force_contamination(row, items) for row in rows)


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_candidate_filtering_preserves_all_containment_matches(spark, threshold):
    rng = random.Random(1)
    docs = [(n, rng.choices("abc", k=rng.randint(0, 40))) for n in range(60)]
    items = [
        (n, rng.choices("abcd", [4, 4, 4, 1], k=rng.randint(2, 12))) for n in range(25)
    ]
    expected = {}
    for doc_id, words in docs:
        for item_id, item_words in items:
            item_ngrams, window_size = set(get_ngrams(item_words, 2)), len(item_words)
            windows = (
                set(get_ngrams(words[start : start + window_size], 2))
                for start in range(len(words))
            )
            max_containment = max(
                (len(item_ngrams & window) / len(item_ngrams) for window in windows),
                default=0,
            )
            if max_containment >= threshold:
                expected[doc_id, item_id] = max_containment
    matches_df = find_containment_matches(
        table(spark, docs, "doc long, words array<string>"),
        table(spark, items, "item long, words array<string>"),
        threshold,
        shingle_words=2,
    ).matches
    actual = matches_df.groupBy("doc", "item").max("containment").collect()
    assert {row[:2]: row[2] for row in actual} == expected


def test_drops_only_contaminated_rows(spark):
    question = make_random_text(random.Random(2), 15)
    docs_df = make_corpus(
        spark, [(1, f"Q: {question}"), (1, "clean"), (None, question), (2, None)]
    )
    clean_rows = drop_contaminated(
        docs_df, table(spark, [(1, question)], ITEMS_SCHEMA)
    ).collect()
    assert {row[:2] for row in clean_rows} == {(1, "clean"), (2, None)}
    assert_extra_columns_preserved(clean_rows)


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(
        make_corpus(spark, [(1, "two words")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert list(map(tuple, result_df.collect())) == [(1, 2, 0, [], [])]
    assert (
        find_contamination(
            make_corpus(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
