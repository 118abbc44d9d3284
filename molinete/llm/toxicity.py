"""Toxicity classification using k-nearest neighbours with exact TF-IDF cosine similarity.

A few words can make a long text toxic, so with a full vocabulary the nearest neighbours would only
share its language and topic. The vocabulary is therefore limited to words and prefixes that are
significantly associated with toxic labels (Yang and Pedersen, 1997). All other words map to a
single out-of-vocabulary term.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, lit, log, when

from molinete.llm.batches import chunked, make_udf, map_rows
from molinete.llm.block_max import BlockMaxIndex, Vector
from molinete.llm.labels import sample_labelled_docs
from molinete.llm.logistic import fit_logistic, sigmoid

MAX_EXAMPLES = 20_000
MAX_TERMS = 4096
N_NEIGHBOURS = 9
THRESHOLD = 0.7

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_TERM_LENGTH = 40
_MIN_G_STATISTIC = 15.0
_MIN_ODDS_RATIO = 10.0
_SMOOTHING_DISTANCE = 0.1
_CALIBRATION_EXAMPLES = 4000
_EXAMPLE_SCHEMA = "struct<doc_id: long, label: int, cosine: double>"
_PREDICTION_SCHEMA = f"struct<score: double, evidence: array<{_EXAMPLE_SCHEMA}>>"


def extract_terms(word: str) -> list[str]:
    """Return a word's prefixes, each ending in a hyphen, plus the word itself unless too long."""
    stems = [f"{word[:length]}-" for length in _STEM_LENGTHS if len(word) >= length]
    return stems if len(word) > _MAX_TERM_LENGTH else [word, *stems]


class Vocabulary:
    """Maps the selected terms to IDs starting at 1. ID 0 is for out-of-vocabulary words."""

    def __init__(self, terms: Sequence[str]):
        self.numbers = {term: term_id for term_id, term in enumerate(terms, 1)}
        self._beginnings = {term[: _STEM_LENGTHS[0]] for term in terms}

    def __len__(self) -> int:
        return len(self.numbers) + 1

    def count(self, text: str | None) -> list[tuple[int, int]]:
        """Return (term ID, frequency) pairs for the full text, sorted by term ID."""
        words = _WORD_PATTERN.findall((text or "").lower())
        prefixes = self._beginnings
        prefix_length = _STEM_LENGTHS[0]
        counts = Counter({0: len(words)})
        for word in [word for word in words if word[:prefix_length] in prefixes]:
            if term_ids := [
                self.numbers[term]
                for term in extract_terms(word)
                if term in self.numbers
            ]:
                counts.update(term_ids)
                counts[0] -= 1
        return sorted((+counts).items())


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with logistic calibration from votes to probabilities."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    def assess(self, text: str | None) -> dict:
        """Return the text's toxicity `score` and its neighbours as `evidence`, nearest first."""
        vector = tf_idf(self.vocabulary.count(text), self.idf)
        neighbours, similarities = self.index.nearest(vector, self.n_neighbours)
        score = sigmoid(
            self.intercept + self.slope * self.vote(neighbours, similarities)
        )
        columns = (
            self.doc_ids[neighbours].tolist(),
            self.labels[neighbours].tolist(),
            similarities.tolist(),
        )
        return {"score": float(score), "evidence": list(zip(*columns))}

    def vote(self, neighbours: np.ndarray, similarities: np.ndarray) -> float:
        """Return the fraction of toxic neighbours, weighted by inverse squared distance.

        The result is 0 if there are no neighbours.
        """
        weights = (1 - similarities + _SMOOTHING_DISTANCE) ** -2
        return (
            float(weights @ self.labels[neighbours] / weights.sum())
            if len(neighbours)
            else 0.0
        )


def tf_idf(counts: Sequence[Sequence[int]], idf: np.ndarray) -> Vector:
    """Build an L2-normalized TF-IDF vector from (term, frequency) pairs, using sublinear TF."""
    terms, frequencies = np.array(counts, int).reshape(-1, 2).T
    weights = (1 + np.log(frequencies)) * idf[terms]
    return terms, weights / (np.sqrt(weights @ weights) or 1.0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    n_neighbours: int = N_NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on a sample of labelled documents (see `sample_labelled_docs`).

    `max_examples` and `max_terms` bound the model's size. Document frequencies are computed over
    all of `docs`. If there are no labels, every text scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, max_examples)
    vocabulary = Vocabulary(_select_discriminative_terms(sample, max_terms))
    counts = make_udf(docs.sparkSession, vocabulary.count, "array<array<int>>")("text")
    idf = _compute_idf(docs.select(counts.alias("counts")), len(vocabulary))
    rows = sample.select("doc_id", "label", counts).collect()
    examples = [
        (doc_id, label, tf_idf(term_counts, idf)) for doc_id, label, term_counts in rows
    ]
    # Place examples with the same top-weighted terms in the same blocks to keep block bounds tight.
    examples.sort(key=lambda example: (_top_weighted_terms(example[2]), example[0]))
    doc_ids, example_labels, vectors = zip(*examples) if examples else ((), (), ())
    index = BlockMaxIndex(vectors, len(vocabulary))
    columns = np.array(doc_ids, int), np.array(example_labels, int)
    return _calibrate_model(
        ToxicityModel(vocabulary, idf, index, *columns, n_neighbours), vectors
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and its `evidence`, based on each row's full text.

    Text that is null or has no words gets no evidence and is scored as if all votes were clean.
    Existing `score` and `evidence` columns are replaced; all others pass through.
    """
    scored = docs.withColumn("evidence", _predict_toxicity(docs, model))
    return scored.withColumns(
        {name: col("evidence")[name] for name in ("score", "evidence")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    return docs.filter(_predict_toxicity(docs, model)["score"] < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_udf(docs.sparkSession, model.assess, _PREDICTION_SCHEMA)("text")


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select terms strongly associated with toxic examples, ordered by descending G-statistic."""
    label_counts = dict(sample.groupBy("label").count().collect())
    n_toxic = label_counts.get(1, 0)
    n_clean = label_counts.get(0, 0)
    partial_counts = map_rows(
        sample, _count_terms_by_label, "term string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("term").sum().toDF("term", "toxic", "clean")
    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * (
        _entropy(lit(n_toxic), lit(n_clean))
        - _entropy(toxic, clean)
        - _entropy(n_toxic - toxic, n_clean - clean)
    )
    meets_odds_ratio = toxic * (n_clean - clean) >= _MIN_ODDS_RATIO * clean * (
        n_toxic - toxic
    )
    significant_terms = counts.filter(
        meets_odds_ratio & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_terms = significant_terms.orderBy(g_statistic.desc(), "term").limit(max_terms)
    return [row.term for row in top_terms.collect()]


def _count_terms_by_label(examples: Iterator[dict]) -> Iterator[dict]:
    """Yield each term's document frequency in toxic and clean examples, aggregated per chunk."""
    for chunk in chunked(examples, 512):
        clean, toxic = Counter(), Counter()
        for example in chunk:
            words = set(_WORD_PATTERN.findall(example["text"].lower()))
            terms = {term for word in words for term in extract_terms(word)}
            (toxic if example["label"] else clean).update(terms)
        for term in clean.keys() | toxic.keys():
            yield {
                "term": term,
                "toxic": toxic.get(term, 0),
                "clean": clean.get(term, 0),
            }


def _entropy(count_a: Column, count_b: Column) -> Column:
    """Compute the total label entropy, in nats, from two class counts."""
    x_log_x = [
        when(n > 0, n * log(n)).otherwise(0.0)
        for n in (count_a + count_b, count_a, count_b)
    ]
    return x_log_x[0] - x_log_x[1] - x_log_x[2]


def _compute_idf(term_counts: DataFrame, n_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(n_terms)
    occurrences = term_counts.select(explode_outer("counts").alias("pair"))
    for term, frequency in occurrences.groupBy(col("pair")[0]).count().collect():
        if term is not None:
            doc_frequencies[term] = frequency
    return 1 + np.log((1 + term_counts.count()) / (1 + doc_frequencies))


def _top_weighted_terms(vector: Vector) -> list[int]:
    terms, weights = vector
    return terms[np.argsort(-weights, kind="stable")[:2]].tolist()


def _calibrate_model(model: ToxicityModel, vectors: Sequence[Vector]) -> ToxicityModel:
    """Fit the logistic calibration on leave-one-out votes for a sample of the examples."""
    sample_indices = np.random.default_rng(0).permutation(len(vectors))[
        :_CALIBRATION_EXAMPLES
    ]
    votes = np.zeros((len(sample_indices), 1))
    for row, example_index in enumerate(sample_indices):
        neighbours, similarities = model.index.nearest(
            vectors[example_index], model.n_neighbours + 1
        )
        other_indices = np.flatnonzero(neighbours != example_index)[
            : model.n_neighbours
        ]
        votes[row] = model.vote(neighbours[other_indices], similarities[other_indices])
    intercept, (slope,) = fit_logistic(votes, model.labels[sample_indices])
    return replace(model, intercept=intercept, slope=float(slope))
