"""Tests for SetSketch properties and for near-duplicate groups against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from molinete.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from molinete.llm.setsketch import SetSketch
from molinete.llm.tiles import SimilarityConfig
from tests.helpers import to_multiset
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    make_edge_case_rows,
    make_random_text,
)

SKETCH = SetSketch(240)


def brute_force_near_duplicates(rows, width):
    """Compute the expected `find_near_duplicates` output from exact pairwise Jaccard similarity."""
    shingles = {}
    for row in rows:
        words = (row[1] or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1)) if words else []
        shingles[row] = {tuple(words[start : start + width]) for start in starts}
    groups = {row: {row} for row in shingles}
    for left, right in combinations(filter(shingles.get, shingles), 2):
        n_shared = len(shingles[left] & shingles[right])
        if 100 * n_shared >= 80 * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    representatives = {
        row: min(group, key=lambda r: (r[0] is None, r[0]))
        for row, group in groups.items()
    }
    return Counter(
        (
            row[0],
            len(shingles[row]),
            representatives[row][0],
            representatives[row] == row,
        )
        for row in rows
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = make_random_text(rng, 1)
    return " ".join(words)


def make_random_hashes(seed, size):
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


def test_registers_are_mergeable_and_independent_of_batch():
    small_hashes = make_random_hashes(0, 3)
    large_hashes = make_random_hashes(1, 50_000)
    registers = SKETCH.registers([small_hashes, large_hashes, make_random_hashes(2, 0)])
    assert (
        SKETCH.merge(registers[0], registers[1])
        == SKETCH.registers([np.r_[small_hashes, large_hashes]])
    ).all()
    assert (registers[0] == SKETCH.registers([small_hashes])).all()
    assert registers[0].all() and not registers[2].any()


@pytest.mark.parametrize(
    ("n_shared", "n_own"), [(800, 100), (8, 1), (500, 250), (0, 300)]
)
def test_jaccard_estimate_is_accurate_and_rejects_only_dissimilar_pairs(
    n_shared, n_own
):
    true_jaccard = n_shared / (n_shared + 2 * n_own)
    set_size = n_shared + n_own
    results = []
    for seed in range(100):
        hashes = make_random_hashes(seed, set_size + n_own)
        left, right = SKETCH.registers([hashes[:set_size], hashes[n_own:]])
        results.append(
            SKETCH.compare(left, set_size, right[None], np.array([set_size]), 0.8)
        )
    estimates, rejection_scores = np.hstack(results)
    assert (
        estimates.mean() == pytest.approx(true_jaccard, abs=0.015)
        and estimates.std() < 0.04
    )
    assert (
        rejection_scores.max() < 12
        if true_jaccard >= 0.8
        else rejection_scores.min() > 12
    )


@pytest.mark.parametrize(("width", "tile_texts"), [(5, 512), (4, 3)])
def test_groups_match_brute_force_regardless_of_tile_size(spark, width, tile_texts):
    rng = random.Random(width)
    base_text = make_random_text(rng, 200)
    passage = make_random_text(rng, 150)
    edit_chain = [make_random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    borderline_texts = [
        apply_random_edits(rng, base_text, rng.randint(2, 5)) for _ in range(80)
    ]
    overlapping_texts = [f"{passage} {make_random_text(rng, 40)}" for _ in range(30)]
    overlapping_variants = [
        apply_random_edits(rng, text, 3) for text in overlapping_texts[:10]
    ]
    words = make_random_text(rng, 99 + width).split()
    threshold_texts = [
        " ".join(words[:end]) for end in (99 + width, 79 + width, 62 + width)
    ]
    texts = [
        *edit_chain,
        *borderline_texts,
        *overlapping_texts,
        *overlapping_variants,
        *threshold_texts,
        *[passage] * 50,
    ]
    texts += ["Two  words", "two\tWORDS", "two words more", "É", "é"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, passage), *make_edge_case_rows()]
    result_df = find_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(width), tile_texts
    )
    assert to_multiset(result_df) == brute_force_near_duplicates(rows, width)


def test_keeps_one_row_per_group_with_all_columns(spark):
    rng = random.Random(0)
    text = make_random_text(rng, 100)
    other_text = make_random_text(rng, 100)
    rows = [
        (3, text),
        (2, apply_random_edits(rng, text, 1)),
        (4, other_text),
        (4, other_text),
        (5, None),
        (6, None),
    ]
    docs_df = make_corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 4, 5, 6]
    assert_extra_columns_preserved(deduped_df.collect())


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0
