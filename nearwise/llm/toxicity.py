"""Lexicon-based toxicity scoring of deobfuscated document text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwise.kernels.arrays import (
    to_contiguous_array,
    rows_to_lists,
    to_matrix,
    to_numpy,
)
from nearwise.llm.character_model import fit_character_model
from nearwise.llm.deobfuscation import Decoder, find_suspicious_spans
from nearwise.llm.documents import map_chunks, repartition_if_small, apply_text_udf
from nearwise.llm.examples import sample_labelled_examples
from nearwise.llm.text import (
    Characters,
    Words,
    distinct_per_run,
    fold_alphanumeric,
    lengths_to_offsets,
    lengths_to_run_ids,
    to_python_strings,
)
from nearwise.llm.trees import sigmoid
from nearwise.storage.scratch import Workspace

MAX_EXAMPLES = 30_000
MAX_TERMS = 8192
# A term is either a whole word or a word prefix of one of these lengths.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Sliding window size for the most toxic passage. Whole-text scores are normalised to this length.
PASSAGE_WORDS = 200

# Prior log-odds against a term being toxic.
_SMOOTHING = 8.0
# Prefix sums use fixed-point arithmetic so that rounding errors do not carry over between texts.
_FIXED_POINT_SCALE = 1 << 16
_FILTER_SIZE = 1 << 20
_MEASURES, _RIDGE, _NEWTON_STEPS = 4, 0.03, 40


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of predictive ``terms``, with their toxic and total document frequencies."""

    terms: np.ndarray
    toxic: np.ndarray
    total: np.ndarray
    toxic_share: float

    def measure(
        self, texts: list[str], training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute features per text: intercept, max term weight, max passage score, overall score.

        Scores are log-scaled sums of term weights. Long texts almost always match some term by
        chance, so both maxima discount low-confidence terms. For training examples, pass
        ``training_labels`` to exclude each text from the term counts (leave-one-out).
        """
        words = Words(Characters(texts), fold_alphanumeric)
        text_ids = lengths_to_run_ids(words.per_text)
        word_scores = np.zeros(len(words.hashes), np.int64)
        max_weights, max_passage_scores, overall_scores = np.zeros((3, len(texts)))
        for word_indices, term_indices in self._matches(words):
            toxic = self.toxic[term_indices]
            total = self.total[term_indices]
            if training_labels is not None:
                toxic = toxic - training_labels[text_ids[word_indices]]
                total = total - 1
            weights = self._weights(toxic, total)
            overall_scores += np.bincount(text_ids[word_indices], weights, len(texts))
            weights *= self._certainty(toxic, total)
            np.maximum.at(max_weights, text_ids[word_indices], weights)
            word_scores[word_indices] += (weights * _FIXED_POINT_SCALE).astype(np.int64)

        hits = np.flatnonzero(word_scores)
        positions = hits + text_ids[hits] * PASSAGE_WORDS
        prefix_sums = lengths_to_offsets(word_scores[hits])
        passage_scores = (
            prefix_sums[np.searchsorted(positions, positions + PASSAGE_WORDS)]
            - prefix_sums[:-1]
        )
        np.maximum.at(
            max_passage_scores, text_ids[hits], passage_scores / _FIXED_POINT_SCALE
        )
        overall_scores *= PASSAGE_WORDS / (words.per_text + 20)
        log_scores = np.log(max_passage_scores + 0.05), np.log(overall_scores + 0.05)
        return np.column_stack([np.ones(len(texts)), max_weights, *log_scores])

    def _weights(self, toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Weight each term from 0 to 1 by how far its smoothed toxic rate exceeds the base rate.

        Cubing prevents many weak terms from adding up to a strong one.
        """
        excess_rate = (toxic - total * self.toxic_share) / (
            (total + 2) * (1 - self.toxic_share)
        )
        return np.maximum(excess_rate, 0) ** 3

    def _certainty(self, toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Estimate the probability that a term's toxic rate differs from the base rate."""
        counts_and_rates = (toxic, self.toxic_share), (
            total - toxic,
            1 - self.toxic_share,
        )
        log_likelihood_ratio = sum(
            n * np.log(np.maximum(n, 1) / (total * rate))
            for n, rate in counts_and_rates
        )
        return sigmoid(log_likelihood_ratio - _SMOOTHING)

    def _matches(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching word and lexicon indices for whole words, then for each stem length."""
        bloom_filter = np.zeros(_FILTER_SIZE, bool)
        bloom_filter[self.terms & _FILTER_SIZE - 1] = True
        for word_indices, hashes in _iter_term_hashes(words):
            candidates = np.flatnonzero(
                bloom_filter.take((hashes & _FILTER_SIZE - 1).view(np.int64))
            )
            term_indices = np.minimum(
                np.searchsorted(self.terms, hashes[candidates]), len(self.terms) - 1
            )
            is_match = self.terms[term_indices] == hashes[candidates]
            yield word_indices[candidates[is_match]], term_indices[is_match]


@dataclass(frozen=True)
class ToxicityModel:
    """A character model, a lexicon, and logistic regression coefficients for its features."""

    character_costs: np.ndarray
    lexicon: Lexicon
    coefficients: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a toxicity classifier from ``labels`` (``doc_id`` and ``label``, where 1 is toxic).

    The character model is fitted on all of ``docs``. At most ``max_examples`` labelled documents
    are deduplicated and deobfuscated, and Spark selects the ``max_terms`` terms most associated
    with the toxic class. Features for each example are collected to the driver to fit a logistic
    regression. If the labels contain only one class, the model always predicts that class. If there
    are no labels, every text scores 0.5.
    """
    costs = fit_character_model(docs, find_suspicious_spans)
    examples = sample_labelled_examples(docs, labels, max_examples).groupBy("text")
    examples = deobfuscate_texts(examples.agg(F.max("label").alias("label")), costs)
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        counts = {"toxic": F.count_if("label"), "total": F.count("*")}
        examples, counts = workspace.store_with_totals(examples, **counts)
        lexicon = _fit_lexicon(examples, max_terms, **counts)

        def extract_features(chunk: pa.RecordBatch) -> dict:
            features = lexicon.measure(
                to_python_strings(chunk["text"]), to_numpy(chunk["label"])
            )
            return {"label": chunk["label"], "measures": rows_to_lists(features)}

        table = map_chunks(
            examples, "label boolean, measures array<double>", extract_features
        ).toArrow()
    features = to_matrix(table["measures"], _MEASURES)
    is_toxic = to_numpy(table["label"])
    return ToxicityModel(costs, lexicon, _fit_coefficients(features, is_toxic))


def deobfuscate_texts(docs: DataFrame, character_costs: np.ndarray) -> DataFrame:
    """Deobfuscate the ``text`` column of ``docs``. Null text becomes an empty string."""
    decoder = Decoder(character_costs)
    deobfuscated_col = apply_text_udf(
        lambda texts: pa.array(decoder.restore(texts)), "string"
    )
    return docs.withColumn("text", deobfuscated_col)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each full, deobfuscated text is toxic.

    Null text is treated as empty. Rows are scored independently, including those with null or
    duplicate ids. An existing ``score`` column is overwritten and all other columns are preserved.
    Empty input returns an empty DataFrame.
    """
    decoder = Decoder(model.character_costs)

    def score_texts(texts: list[str]) -> pa.Array:
        features = model.lexicon.measure(decoder.restore(texts))
        return pa.array(sigmoid((features * model.coefficients).sum(axis=1)))

    return repartition_if_small(docs).withColumn(
        "score", apply_text_udf(score_texts, "double")
    )


def _iter_term_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes for whole words, then for each stem length."""
    yield np.arange(len(words.hashes)), ~words.hashes
    yield from map(words.prefixes, STEM_LENGTHS)


def _count_terms(chunk: pa.RecordBatch) -> dict:
    """Compute each term's toxic and total document frequency within a chunk."""
    words = Words(Characters(to_python_strings(chunk["text"])), fold_alphanumeric)
    labels = to_numpy(chunk["label"])
    text_ids = lengths_to_run_ids(words.per_text)
    terms = []
    term_labels = []
    for word_indices, hashes in _iter_term_hashes(words):
        distinct, counts = distinct_per_run(
            hashes, np.bincount(text_ids[word_indices], None, len(labels))
        )
        terms.append(distinct.view(np.int64))
        term_labels.append(np.repeat(labels.astype(np.int64), counts))
    term_counts = pa.table(
        {"term": np.concatenate(terms), "n": np.concatenate(term_labels)}
    )
    term_counts = term_counts.group_by("term", use_threads=False).aggregate(
        [("n", "sum"), ("n", "count")]
    )
    return dict(
        zip(("term", "toxic", "total"), map(to_contiguous_array, term_counts.columns))
    )


def _fit_lexicon(
    examples: DataFrame, max_terms: int, toxic: int, total: int
) -> Lexicon:
    """Select the top terms by log-likelihood among those over twice as common in toxic examples."""

    def log_likelihood(toxic_freq: Column, doc_freq: Column) -> Column:
        parts = [
            n * F.log(F.greatest(n, F.lit(1)))
            for n in (toxic_freq, doc_freq - toxic_freq, doc_freq)
        ]
        return parts[0] + parts[1] - parts[2]

    counts_df = map_chunks(examples, "term long, toxic long, total long", _count_terms)
    counts_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "total"))
    )
    toxic_freq, doc_freq = F.col("toxic"), F.col("total")
    candidates_df = counts_df.filter(
        (toxic_freq >= 2)
        & (toxic_freq * (total - toxic) > 2 * (doc_freq - toxic_freq) * toxic)
    )
    score = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        toxic - toxic_freq, total - doc_freq
    )
    terms, toxic_freq, doc_freq = map(
        to_numpy,
        candidates_df.orderBy(-score, "term").limit(max_terms).toArrow().columns,
    )
    order = np.argsort(terms := terms.view(np.uint64))
    return Lexicon(
        terms[order], toxic_freq[order], doc_freq[order], (toxic + 0.5) / (total + 1)
    )


def _fit_coefficients(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a small L2 penalty using Newton's method."""
    coefficients = np.zeros(_MEASURES)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + _RIDGE * coefficients
        hessian = (features.T * probs * (1 - probs)) @ features + _RIDGE * np.eye(
            _MEASURES
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients
