"""Tests for text statistics and for rule ordering and short-circuiting in the quality cascade."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from molinete.llm.quality_rules import (
    DEFAULT_RULES,
    QualityRule,
    check_quality,
    plan_cascade,
)
from molinete.llm.statistics import with_statistics
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    make_edge_case_rows,
    make_random_text,
)


def compute_expected_counts(text):
    words = re.findall(r"\S+", text or "", re.ASCII)
    lines = [
        line for line in (text or "").split("\n") if re.search(r"\S", line, re.ASCII)
    ]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_statistics_match_plain_python(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a\n", "b# ", "\n"]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(120)]
    rows += [
        (200, "same " * 8),
        (201, "same " * 9),
        (202, "same\n" * 20_000),
        *make_edge_case_rows(),
    ]
    stats_rows = with_statistics(
        make_corpus(spark, rows), compute_expected_counts("")
    ).collect()
    assert len(stats_rows) == len(rows)
    for row in stats_rows:
        assert {
            name: row[name] for name in compute_expected_counts("")
        } == compute_expected_counts(row.text)


def test_each_rule_rejects_matching_text_and_valid_text_passes(spark):
    rng = random.Random(2)
    # Synthetic texts corrupted to trigger each rule, plus a valid one keyed by None.
    text_by_rule = {
        "too_short": make_random_text(rng, 19),
        "repeated_passages": f"{make_random_text(rng, 12)} " * 3,
        "repeated_lines": "read more\n" * 4 + make_random_text(rng, 60),
        "doubled_words": " ".join(
            f"{word} {word}" for word in make_random_text(rng, 20).split()
        ),
        "many_symbols": make_random_text(rng, 40).replace(" ", "## "),
        "many_capitals": make_random_text(rng, 40).upper(),
        "few_letters": " ".join(map(str, range(100, 140))),
        "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
        "long_words": " ".join(word * 5 for word in make_random_text(rng, 40).split()),
        None: f"Heading\n{make_random_text(rng, 18)}\nHeading",
    }
    result_df = check_quality(
        make_corpus(spark, list(enumerate(text_by_rule.values())))
    )
    rows = result_df.collect()
    assert {row.rejected_by: row.text for row in rows} == text_by_rule
    assert [row.text for row in rows if row.kept] == [text_by_rule[None]]
    assert_extra_columns_preserved(rows)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))


def test_orders_rules_by_rejection_rate_per_unit_cost(spark):
    rng = random.Random(3)
    docs_df = make_corpus(
        spark, [(i, f"{i % 2} {make_random_text(rng, 3000)}") for i in range(60)]
    )
    rules = [
        QualityRule("never", lambda get_stat: col("text").startswith("?")),
        QualityRule(
            "slow",
            lambda get_stat: (get_stat("n_repeat_words") == 0)
            & col("text").startswith("0"),
        ),
        QualityRule("fast", lambda get_stat: col("text").startswith("1")),
    ]
    plan = plan_cascade(docs_df, rules)
    assert [(step.rule.name, step.rejection) for step in plan] == [
        ("fast", 0.5),
        ("slow", 0.5),
        ("never", 0.0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        QualityRule("empty", lambda get_stat: get_stat("n_words") == 0),
        QualityRule(
            "divides", lambda get_stat: get_stat("word_chars") / get_stat("n_words") > 5
        ),
    ]
    result_df = check_quality(
        make_corpus(spark, [(1, ""), (2, "lengthy")]), rules, sample_rows=0
    )
    assert [row.rejected_by for row in result_df.collect()] == ["empty", "divides"]


def test_kept_flag_is_independent_of_rule_order_and_requested_statistics(spark):
    docs_df = make_corpus(spark, make_edge_case_rows())
    baseline_df = check_quality(docs_df, sample_rows=0)
    reordered_df = check_quality(
        docs_df, DEFAULT_RULES[::-1], measured=["n_words", "word_chars"]
    )
    assert [row.kept for row in baseline_df.collect()] == [
        row.kept for row in reordered_df.collect()
    ]
    assert baseline_df.filter("kept").count() == 5


def test_handles_empty_input_and_empty_rule_list(spark):
    assert check_quality(make_corpus(spark, [])).count() == 0
    assert check_quality(make_corpus(spark, [(1, None)]), rules=[]).first().kept
