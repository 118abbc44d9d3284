"""Tests that the Bloom filter has no false negatives and few false positives."""

import pytest
from pyspark.sql.functions import col, lit

from molinete.llm.bloom import bloom_filter_rows
from tests.helpers import to_multiset
from tests.llm.corpora import assert_extra_columns_preserved, make_corpus


@pytest.mark.parametrize(
    ("n_cells", "most_strangers"), [(1, 1.0), (1024, 0.07), (16_384, 0.001)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, n_cells, most_strangers
):
    filtered_df = bloom_filter_rows(
        spark.range(110_000), spark.range(10_000), "id", lit(False), n_cells
    )
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert n_true_positives == 10_000
    assert n_false_positives <= most_strangers * 100_000


def test_keeps_exempt_null_and_duplicate_rows(spark):
    docs_df = make_corpus(
        spark, [(1, "a"), (1, "a"), (None, None), (3, "b"), (4, "c"), (None, "d")]
    )
    keys_df = make_corpus(spark, [(1, "a"), (2, "a"), (3, None)])
    is_exempt = col("doc_id") == 3
    filtered_df = bloom_filter_rows(docs_df, keys_df, "text", is_exempt)
    assert to_multiset(filtered_df.select("doc_id", "text")) == {
        (1, "a"): 2,
        (None, None): 1,
        (3, "b"): 1,
    }
    assert_extra_columns_preserved(filtered_df.collect())
    assert to_multiset(
        bloom_filter_rows(docs_df, make_corpus(spark, []), "text", is_exempt).select(
            "doc_id"
        )
    ) == {(3,): 1}
