"""Document quality scoring using gradient-boosted trees on document-level text statistics."""

from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from nearwise.kernels.arrays import rows_to_lists, to_matrix, to_numpy
from nearwise.llm.documents import repartition_if_small, apply_text_udf
from nearwise.llm.examples import sample_labelled_examples
from nearwise.llm.text import (
    Characters,
    Words,
    distinct_per_run,
    hash_runs,
    hash_integers,
    lengths_to_offsets,
)
from nearwise.llm.trees import BoostingParams, Forest, fit_forest

MAX_EXAMPLES = 50_000

_CHAR_CLASSES = ("lower", "upper", "digit", "space", "stop", "punctuation", "symbol")
_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PUNCTUATION, _SYMBOL = range(len(_CHAR_CLASSES))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a quality classifier from ``labels`` (``doc_id`` and ``label``, where 1 is good).

    Features for at most ``max_examples`` labelled documents are collected to the driver for
    training. If the labels contain only one class, the model always predicts that class. If there
    are no labels, every text scores 0.5.
    """
    features_col = apply_text_udf(
        lambda texts: rows_to_lists(_feature_matrix(texts)), "array<float>"
    )
    examples = sample_labelled_examples(docs, labels, max_examples)
    table = (
        examples.select("doc_id", "label", features_col.alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = to_matrix(table["row"], len(document_statistics([""])))
    return fit_forest(features, to_numpy(table["label"]), params)


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Add a ``score`` column with the probability that each document's full text is good quality.

    Null text is treated as empty. Rows are scored independently, including those with null or
    duplicate ids. An existing ``score`` column is overwritten and all other columns are preserved.
    Empty input returns an empty DataFrame.
    """
    return repartition_if_small(docs).withColumn("score", _score(model))


def keep_good(docs: DataFrame, model: Forest, threshold: float = 0.5) -> DataFrame:
    """Return the rows, unchanged, whose ``score_quality`` score is at least ``threshold``."""
    return repartition_if_small(docs).filter(_score(model) >= threshold)


def document_statistics(texts: list[str]) -> dict[str, np.ndarray]:
    """Compute length, character, word, line and repetition features per text, keyed by name."""
    characters = Characters(texts)
    char_classes = characters.translate(_classify_char)
    words = Words(characters, _fold_char)
    char_counts = np.diff(characters.offsets)
    word_counts = words.per_text
    word_offsets = lengths_to_offsets(word_counts)

    def mean_over_chars(mask: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(mask, characters.offsets[:-1], dtype=np.int32) / char_counts
        )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[word_offsets]) / np.maximum(
            word_counts, 1
        )

    class_bitmasks = np.bitwise_or.reduceat(np.uint8(1) << char_classes, words.starts)
    has_letter = (class_bitmasks & (1 << _LOWER | 1 << _UPPER)) != 0
    last_char_classes = char_classes[words.ends - 1]
    return {
        "characters": char_counts - 1,
        "words": word_counts,
        **{
            f"{name}_characters": mean_over_chars(char_classes == k)
            for k, name in enumerate(_CHAR_CLASSES)
        },
        "word_length": mean_over_words(words.lengths),
        "short_words": mean_over_words(has_letter & (words.lengths <= 3)),
        "long_words": mean_over_words(words.lengths > 15),
        "lettered_words": mean_over_words(has_letter),
        "capital_words": mean_over_words(
            has_letter & ((class_bitmasks & 1 << _LOWER) == 0)
        ),
        "symbol_words": mean_over_words((class_bitmasks & 1 << _SYMBOL) != 0),
        "sentence_ends": mean_over_words(last_char_classes == _STOP),
        **_repetition_features(words),
        **_lines(characters, words, last_char_classes),
    }


def _repetition_features(words: Words) -> dict[str, np.ndarray]:
    """Compute the fraction of each text's word n-grams (n = 1, 2, 3) that repeat an earlier one."""
    features = {}
    ngram_hashes = words.hashes
    counts = words.per_text
    for n in (1, 2, 3):
        duplicate_counts = counts - distinct_per_run(ngram_hashes, counts)[1]
        features[f"repeated_runs_of_{n}"] = duplicate_counts / np.maximum(counts, 1)
        extended_hashes = hash_integers(ngram_hashes) + np.roll(ngram_hashes, -1)
        ngram_hashes = np.delete(
            extended_hashes, lengths_to_offsets(counts)[1:][counts > 0] - 1
        )
        counts = np.maximum(counts - 1, 0)
    return features


def _lines(
    characters: Characters, words: Words, last_char_classes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute line features for each text, ignoring lines with no words."""
    offsets = characters.line_offsets()
    word_counts = words.counts_between(offsets)
    text_ids = characters.text_of(offsets[:-1][word_counts > 0])
    word_counts = word_counts[word_counts > 0]
    line_counts = np.bincount(text_ids, minlength=len(words.per_text))
    denominator = np.maximum(line_counts, 1)
    ends_sentence = last_char_classes[lengths_to_offsets(word_counts)[1:] - 1] == _STOP
    distinct_counts = distinct_per_run(
        hash_runs(words.hashes, word_counts), line_counts
    )[1]
    return {
        "lines": line_counts,
        "line_length": words.per_text / denominator,
        "short_lines": np.bincount(text_ids, word_counts <= 3, len(line_counts))
        / denominator,
        "stopped_lines": np.bincount(text_ids, ends_sentence, len(line_counts))
        / denominator,
        "repeated_lines": (line_counts - distinct_counts) / denominator,
    }


def _feature_matrix(texts: list[str]) -> np.ndarray:
    return np.column_stack(list(document_statistics(texts).values())).astype(np.float32)


def _score(model: Forest) -> Column:
    return apply_text_udf(
        lambda texts: pa.array(model.predict(_feature_matrix(texts))), "double"
    )


def _fold_char(character: str) -> int:
    return 0 if character.isspace() else 1 + ord(character.lower()[0])


def _classify_char(character: str) -> int:
    if category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    if character.isnumeric():
        return _DIGIT
    if character.isspace():
        return _SPACE
    if character in ".!?…。！？":
        return _STOP
    return _PUNCTUATION if character in ",;:'\"()-–—‘’“”«»¿¡、，" else _SYMBOL
