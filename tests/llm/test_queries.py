"""Tests for the built-in corpus queries on Parquet tables against SQL, Python or held-out labels."""

import base64
import hashlib
import os
import struct
from collections import Counter

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

from molinete.llm import queries
from tests.comparison import assert_same_table
from tests.helpers import to_multiset
from tests.llm import test_line_dedup, test_near_dedup, test_sharding


def read_input_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    input_pdf = pd.read_parquet(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(input_pdf.itertuples(index=False, name=None))


def compute_expected_result(data_dir, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(queries.get_duckdb_sql(name)).to_arrow_table()


def with_labels(result_df, data_dir):
    return result_df.toPandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


def test_quality_counts_match_sql_and_good_documents_are_kept(spark, small_dir):
    quality_df = queries.compute_quality_results(spark, small_dir)
    assert_same_table(
        quality_df.drop("kept"), compute_expected_result(small_dir, "text_counts")
    )
    assert quality_df.where("kept and base_failed").isEmpty()
    labelled_pdf = with_labels(quality_df, small_dir).query("not base_failed")
    assert (labelled_pdf.kept == labelled_pdf.quality).mean() > 0.97


def test_benchmark_overlap_matches_sql(spark, small_dir):
    overlap_df = queries.benchmark_overlap(spark, small_dir)
    assert_same_table(
        overlap_df, compute_expected_result(small_dir, "benchmark_overlap")
    )
    assert not overlap_df.where("contaminated").isEmpty()


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_scores_are_accurate_and_calibrated(spark, medium_dir, query, label):
    held_out_pdf = with_labels(query(spark, medium_dir), medium_dir).query("held_out")
    true_labels = held_out_pdf[label]
    assert (held_out_pdf.predicted == true_labels).mean() > 0.93
    assert ((held_out_pdf.score - true_labels) ** 2).mean() < 0.4 * true_labels.var()
    assert held_out_pdf.score.mean() == pytest.approx(true_labels.mean(), abs=0.04)


def test_near_duplicate_groups_match_brute_force(spark, small_dir):
    groups_df = queries.find_near_duplicate_groups(spark, small_dir)
    assert to_multiset(groups_df) == test_near_dedup.brute_force_near_duplicates(
        read_input_rows(small_dir), width=4
    )


def test_deduplicated_lines_match_brute_force(spark, small_dir):
    deduped_df = queries.deduplicate_document_lines(spark, small_dir).select(
        "doc_id", "text"
    )
    assert to_multiset(deduped_df) == test_line_dedup.brute_force_line_dedup(
        read_input_rows(small_dir), min_lines=1, min_chars=0
    )


def test_shard_assignments_are_valid_and_optimal(spark, small_dir):
    assignments = queries.assign_document_shards(spark, small_dir).collect()
    rows = read_input_rows(small_dir)
    assert max(
        test_sharding.validate_and_get_shard_sizes(assignments, rows)
    ) == test_sharding.compute_optimal_capacity(rows, 16)


def test_token_digests_match_tokenizers_library(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = Counter(
        (doc_id, *compute_digests(text)) for doc_id, text in read_input_rows(small_dir)
    )
    assert to_multiset(queries.compute_token_digests(spark, small_dir)) == expected


def test_warc_round_trip_reports_payload_digests_and_revisits(
    spark, small_dir, tmp_path
):
    pages_pdf = pd.read_parquet(f"{small_dir}/pages.parquet")
    duplicates_pdf = pages_pdf[:5].assign(page_id=range(-2, -7, -1))
    pd.concat([pages_pdf, duplicates_pdf]).to_parquet(
        tmp_path / "pages.parquet", index=False
    )
    expected, first_id_by_html = Counter(), {}
    for page_id, html in sorted(
        read_input_rows(tmp_path, "pages", ("page_id", "html"))
    ):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record_type = "revisit" if html in first_id_by_html else "response"
        expected[
            page_id, len(html.encode()), digest, record_type, first_id_by_html.get(html)
        ] += 1
        first_id_by_html.setdefault(html, page_id)
    assert to_multiset(queries.round_trip_pages(spark, str(tmp_path))) == expected
