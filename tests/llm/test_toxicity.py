"""Tests for block-max search against brute force and for toxicity scoring of unlabelled texts."""

import math
import random

import numpy as np
import pytest

from molinete.llm.block_max import BlockMaxIndex
from molinete.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity, tf_idf
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    table,
)

LABELS_SCHEMA = "doc_id long, label int"
# Nonsense stems used as placeholders for insults.
INSULTS = ["zorxq", "wuxhy", "quyxz"]


def make_sparse_vector(rng, n_terms):
    terms = np.sort(rng.choice(n_terms, rng.integers(0, 5), replace=False))
    return terms, rng.integers(1, 4, len(terms)) / 4


def to_dense(vector, n_terms):
    return np.bincount(*vector, minlength=n_terms)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_search_matches_brute_force_including_ties(block_size):
    rng = np.random.default_rng(block_size)
    vectors = [make_sparse_vector(rng, 20) for _ in range(300)]
    index = BlockMaxIndex(vectors, 20, block_size)
    matrix = np.array([to_dense(v, 20) for v in vectors])
    for _ in range(200):
        query = make_sparse_vector(rng, 20)
        scores = matrix @ to_dense(query, 20)
        expected = [i for i in np.argsort(-scores, kind="stable")[:5] if scores[i] > 0]
        top_ids, top_scores = index.nearest(query, 5)
        assert (
            top_ids.tolist() == expected
            and top_scores.tolist() == scores[expected].tolist()
        )


def test_search_prunes_blocks_below_top_k_threshold(monkeypatch):
    vectors = [(np.array([0]), np.array([1 + i / 1000])) for i in range(1000)]
    index = BlockMaxIndex(vectors, 1, block_size=10)
    visited = []
    score_block = index._score_block
    monkeypatch.setattr(
        index, "_score_block", lambda q, b: visited.append(b) or score_block(q, b)
    )
    assert index.nearest(vectors[0], 3)[0].tolist() == [999, 998, 997]
    assert visited == [99]


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(0)

    def make_text(is_toxic):
        insults = [
            rng.choice(INSULTS) + rng.choice(["", "s", "ing"])
            for _ in range(3 * is_toxic)
        ]
        return " ".join([make_random_text(rng, rng.randint(20, 400)), *insults])

    docs = make_corpus(
        spark,
        [*((i, make_text(i % 5 == 0)) for i in range(400)), *make_edge_case_rows()],
    )
    labels = table(spark, [(i, int(i % 5 == 0)) for i in range(300)], LABELS_SCHEMA)
    return docs, fit_toxicity_model(docs, labels)


def test_detects_insults_at_end_of_unlabelled_texts(fitted):
    docs, model = fitted
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == docs.count()
    assert [row.doc_id for row in rows if row.score >= 0.7] == list(range(0, 400, 5))
    assert all(row.score < 0.05 and not row.evidence for row in rows if not row.text)
    assert_extra_columns_preserved(rows)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 80


def test_evidence_lists_top_cosine_similarities_using_corpus_idf(fitted):
    docs, model = fitted
    texts = [row.text for row in docs.collect()]
    term_id = model.vocabulary.numbers[f"{INSULTS[0]}-"]
    doc_freq = sum(INSULTS[0] in (text or "") for text in texts)
    assert model.idf[term_id] == pytest.approx(
        1 + math.log((1 + len(texts)) / (1 + doc_freq))
    )

    term_counts = map(model.vocabulary.count, texts)
    vectors = np.array(
        [to_dense(tf_idf(counts, model.idf), len(model.idf)) for counts in term_counts]
    )
    for query_id in range(300, 400):
        cosines = vectors[:300] @ vectors[query_id]
        doc_ids, labels, similarities = zip(*model.assess(texts[query_id])["evidence"])
        assert similarities == pytest.approx(
            np.sort(cosines)[::-1][: model.n_neighbours]
        )
        assert similarities == pytest.approx(cosines[list(doc_ids)])
        assert list(labels) == [doc_id % 5 == 0 for doc_id in doc_ids]


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (None, None)]])
def test_score_defaults_to_half_without_labels(spark, rows):
    docs = make_corpus(spark, rows)
    model = fit_toxicity_model(docs, table(spark, [], LABELS_SCHEMA))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0.5] * len(
        rows
    )
