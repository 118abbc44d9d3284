"""Quality classifier: interpretable rules over text statistics, scored without Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, struct

from molinete.llm.labels import sample_labelled_docs
from molinete.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from molinete.llm.statistics import compute_statistic

MAX_EXAMPLES = 20_000

# Maps each feature name to its (numerator, denominator) statistics.
RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Fit rules on at most `max_examples` labelled documents (see `sample_labelled_docs`).

    Features are collected to the driver; texts stay on the executors. With no labels, every text
    scores 0.5.
    """
    sample = _with_features(
        sample_labelled_docs(docs, labels, max_examples), "features"
    )
    train_pdf = (
        sample.select("doc_id", "label", "features.*")
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    return fit_rule_ensemble(
        train_pdf.drop(columns=["doc_id", "label"]), train_pdf["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a `score` from 0 to 1: the probability of label 1, given the row's full text.

    Null text is treated as empty. An existing `score` column is replaced; all others pass through.
    """
    return _with_features(docs, "score").withColumn(
        "score", model.probability(col("score"))
    )


def _with_features(docs: DataFrame, name: str) -> DataFrame:
    """Add the features as a struct column, in two steps so each statistic is computed once."""
    stat_names = sorted({stat for ratio in RATIO_FEATURES.values() for stat in ratio})
    counts = struct(*(compute_statistic(stat).alias(stat) for stat in stat_names))
    return docs.withColumn(name, counts).withColumn(name, _build_features(col(name)))


def _build_features(counts: Column) -> Column:
    ratios = [
        (counts[numerator] / greatest(counts[denominator], lit(1))).alias(name)
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    ]
    return struct(counts["n_words"].alias("n_words"), *ratios)
