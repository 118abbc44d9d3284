"""Tests for BPE encoding and decoding against the tokenizers library run on unsplit texts."""

import os
import random
import struct
import sys
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from molinete.llm import batches
from molinete.llm.bpe import decode, encode, load_tokenizer
from molinete.llm.queries import TOKENIZER_FILE
from tests.helpers import get_executed_plan, session_settings
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    make_edge_case_rows,
    table,
    with_clashing_columns,
)

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def assert_encodes_like(tokenizer, encoded_df, rows):
    texts = [text or "" for _, text in rows]
    expected = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    actual = encoded_df.toArrow().to_pylist()
    assert Counter((row["doc_id"], *row["ids"]) for row in actual) == Counter(
        (doc_id, *encoding.ids) for (doc_id, _), encoding in zip(rows, expected)
    )
    assert all(
        r["packed_ids"] == struct.pack(f"<{len(r['ids'])}I", *r["ids"]) for r in actual
    )


def test_encodes_edge_case_texts_across_small_blocks(spark, tokenizer):
    rng = random.Random(0)
    fragments = [*" \n\n\t\r\x1c\x85\xa0᠎ 　'sta7é!<|😀中", "  ", "'ll", "the", "́"]
    fragments += ["<|endoftext|>", "<|endoftext", "\U00011f04", "\U0001e4f0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 12)))) for n in range(4000)
    ]
    rows += make_edge_case_rows()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        encoded_df = encode(make_corpus(spark, rows), tokenizer, block_bytes=10_000)
        assert_encodes_like(tokenizer, encoded_df, rows)


def test_token_boundaries_match_library_across_unicode(spark, tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 997),
    ]
    samples = [f"a{chr(code_point)}'s" for code_point in code_points]
    rows = [
        (start, " ".join(samples[start : start + 2000]))
        for start in range(0, len(samples), 2000)
    ]
    assert_encodes_like(tokenizer, encode(make_corpus(spark, rows), tokenizer), rows)


def test_round_trip_does_not_shuffle_text(spark, tokenizer):
    decoded_df = decode(
        encode(make_corpus(spark, make_edge_case_rows()), tokenizer).drop("packed_ids"),
        tokenizer,
    )
    assert Counter(map(tuple, decoded_df.collect())) == Counter(
        (i, t or "") for i, t in make_edge_case_rows()
    )
    assert get_executed_plan(decoded_df).count("Exchange hashpartitioning") == 1


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer):
    rng = random.Random(1)
    candidate_ids = [*range(256), *range(50_200, 50_300), *range(8000, 8100)]
    rows = [(n, rng.choices(candidate_ids, k=n % 30)) for n in range(300)] + [
        (None, None)
    ]
    input_df = with_clashing_columns(
        table(spark, rows, "doc_id long, given array<int>")
    )
    with session_settings(spark, SMALL_BATCH_CONF):
        decoded_rows = decode(
            input_df.withColumn("ids", input_df["given"]), tokenizer
        ).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert row.text == tokenizer.decode(row.given or [], skip_special_tokens=False)
    assert_extra_columns_preserved(
        [row.asDict() | {"ids": "ids"} for row in decoded_rows]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, tokenizer, rows):
    decoded_df = decode(encode(make_corpus(spark, rows), tokenizer), tokenizer)
    assert sorted(map(tuple, decoded_df.collect())) == [
        (doc_id, b"", "") for doc_id, _ in rows
    ]


def test_buffer_batches_preserves_output_and_limits_buffer_size(monkeypatch):
    monkeypatch.setattr(batches, "_HELD_BYTES", 1000)
    input_batches = [pa.record_batch({"text": [str(n) * 50]}) for n in range(40)]
    assert list(batches.buffer_batches(iter(input_batches))) == input_batches
    batch_iter = iter(input_batches)
    next(batches.buffer_batches(batch_iter))
    assert 30 < len(list(batch_iter)) < 39


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
