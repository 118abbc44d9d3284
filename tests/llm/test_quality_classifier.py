"""Tests for rule ensemble sparsity, held-out accuracy and parity between Spark and NumPy."""

import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from molinete.llm.labels import sample_labelled_docs
from molinete.llm.logistic import fit_logistic, sigmoid
from molinete.llm.quality_classifier import fit_quality_model, score_quality
from molinete.llm.rule_ensemble import fit_rule_ensemble
from tests.helpers import to_multiset, get_executed_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    make_edge_case_rows,
    make_random_text,
    table,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_logistic_fit_recovers_weights_and_lasso_drops_noise_features():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 5))
    labels = rng.random(8000) < sigmoid(0.5 + features[:, :2] @ [2.0, -1.0])
    intercept, weights = fit_logistic(features, labels)
    assert [intercept, *weights] == pytest.approx([0.5, 2, -1, 0, 0, 0], abs=0.12)
    assert np.flatnonzero(fit_logistic(features, labels, lasso=0.02)[1]).tolist() == [
        0,
        1,
    ]


def test_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = pd.DataFrame(
        np.random.default_rng(1).random((3000, 4)), columns=list("abcd")
    )
    labels = ((features.a > 0.6) & (features.b <= 0.5)).to_numpy().astype(int)
    model = fit_rule_ensemble(features[:2000], labels[:2000])
    assert len(model.weights) < 40
    assert re.fullmatch(
        r"\+\S+ if a > 0.[56]\d* and b <= 0.[45]\d*", model.describe()[0]
    )

    held_out = features[2000:]
    held_out_df = spark.createDataFrame(pa.Table.from_pandas(held_out))
    scores = np.array(
        held_out_df.select(model.probability(struct("*"))).collect()
    ).ravel()
    margins = model.intercept + sum(
        weight * np.all([condition.holds(held_out) for condition in rule], axis=0)
        for rule, weight in model.weights.items()
    )
    assert scores == pytest.approx(sigmoid(margins))
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.99


def test_scores_unlabelled_and_edge_case_rows_without_udfs_or_shuffles(spark):
    rng = random.Random(2)
    # Every third text is corrupted on purpose.
    texts = [
        make_random_text(rng, 50).upper() if i % 3 == 0 else make_random_text(rng, 50)
        for i in range(150)
    ]
    docs_df = make_corpus(spark, [*enumerate(texts), *make_edge_case_rows()])
    labels_df = table(spark, [(i, int(i % 3 > 0)) for i in range(100)], LABELS_SCHEMA)
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, labels_df))
    rows = scored_df.collect()
    assert len(rows) == docs_df.count() and all(0 < row.score < 1 for row in rows)
    assert [row.score >= 0.5 for row in rows[100:150]] == [
        i % 3 > 0 for i in range(100, 150)
    ]
    assert len({row.score for row in rows if not row.text}) == 1
    assert_extra_columns_preserved(rows)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scored_df))


def test_labelled_sample_is_bounded_deduplicated_and_non_null(spark):
    docs_df = make_corpus(
        spark,
        [(1, "a"), (2, "a"), (3, None), (4, "b"), (4, "b"), (5, "c"), (None, "d")],
    )
    label_rows = [(1, 0), (2, 1), (3, 0), (4, 1), (4, 1), (5, None), (6, 1), (None, 1)]
    labels_df = table(spark, label_rows, LABELS_SCHEMA)
    assert to_multiset(sample_labelled_docs(docs_df, labels_df, 10)) == {
        (1, "a", 1): 1,
        (3, "", 0): 1,
        (4, "b", 1): 1,
    }
    assert sample_labelled_docs(docs_df, labels_df, 1).count() == 1


@pytest.mark.parametrize(
    ("known", "low", "high"), [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.7, 0.8)]
)
def test_too_few_labels_give_a_constant_score(spark, known, low, high):
    docs_df = make_corpus(spark, [(1, "some words"), (2, None)])
    model = fit_quality_model(docs_df, table(spark, known, LABELS_SCHEMA))
    assert all(
        low <= row.score <= high for row in score_quality(docs_df, model).collect()
    )
    assert score_quality(make_corpus(spark, []), model).count() == 0
