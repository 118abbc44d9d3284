"""Tests that each corpus pipeline stage removes its injected bad data. All text is synthetic."""

import hashlib
import random

import corpus_pipeline
from tests.llm.corpora import make_corpus, make_random_text, table


def test_removes_injected_bad_data_and_keeps_clean_documents(spark, tmp_path, capsys):
    rng = random.Random(0)
    question = make_random_text(rng, 20)
    passage = make_random_text(rng, 60)
    texts = {n: make_random_text(rng, 80) for n in range(100)}
    expected = {
        **texts,
        301: f"{passage}\n{texts[0][::-1]}",
        302: "own words",
        304: "",
        None: "x",
    }
    # Use a nonsense word as a placeholder for toxic language.
    texts |= {n: f"{make_random_text(rng, 80)} zorxq zorxq" for n in range(200, 240)}
    texts |= {300: texts[1], 301: expected[301], 302: f"own words\n{passage}"}
    texts |= {
        303: f"{texts[2]} more",
        304: None,
        305: f"{make_random_text(rng, 50)} {question}",
        None: "x",
    }
    labels = [(n, int(n >= 200)) for n in [*range(100), *range(200, 230)]]
    tables = {
        "documents": make_corpus(spark, [*texts.items(), (3, texts[3])]),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, question)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    output_dir = tmp_path / "output"
    result = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(output_dir)
    ).collect()
    assert len(result) == len(expected)
    expected_digests = {
        n: hashlib.sha256(text.encode()).hexdigest() for n, text in expected.items()
    }
    assert {row.doc_id: row.decoded_sha256 for row in result} == expected_digests

    (output_dir / "bpe" / "attempt=1" / "_SUCCESS").unlink()
    corpus_pipeline.main(["--input", str(tmp_path), "--output", str(output_dir)])
    assert list(output_dir.glob("*/attempt=2")) == [output_dir / "bpe" / "attempt=2"]
    assert f"{sum(row.n_tokens for row in result)}|" in capsys.readouterr().out


def test_line_dedup_updates_n_chars(spark):
    rows = [(1, "a\nb", 3), (2, "a\nb\nc", 5)]
    docs_df = table(spark, rows, "doc_id long, text string, n_chars long")
    deduped_df = corpus_pipeline.remove_repeated_runs(spark, docs_df, "")
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(map(tuple, deduped_df.collect())) == [rows[0], (2, "c", 1)]
