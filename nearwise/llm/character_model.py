"""A corpus-level character 4-gram model: the probability of a letter given the previous three."""

from collections.abc import Callable, Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearwise.llm.documents import repartition_if_small, select_texts
from nearwise.llm.text import (
    Characters,
    iter_chunks,
    positions_within_runs,
    to_python_strings,
)
from nearwise.operators.tasks import reduce_summaries

# The alphabet consists of a word separator, the 26 Latin letters, and one symbol for other letters.
GAP, OTHER_LETTER, SYMBOLS = 0, 27, 28
NGRAM_ORDER = 4
NUM_CONTEXTS = SYMBOLS ** (NGRAM_ORDER - 1)

# Minimum probability of any symbol, regardless of the observed counts.
_PROBABILITY_FLOOR = 1e-6

SpanFinder = Callable[[Characters], tuple[np.ndarray, np.ndarray]]
"""Returns the start and end offsets of spans in the given characters."""


def char_to_symbol(character: str) -> int:
    """Map a character to its symbol, ignoring case and accents."""
    if not character.isalpha():
        return GAP
    base = normalize("NFKD", character).lower()[0]
    return ord(base) - ord("a") + 1 if "a" <= base <= "z" else OTHER_LETTER


def fit_character_model(docs: DataFrame, find_noise: SpanFinder) -> np.ndarray:
    """Fit the model and return negative log-probabilities indexed by ``context * SYMBOLS + symbol``.

    The context encodes the word's previous three symbols in base ``SYMBOLS``, and is 0 at the start
    of a word. Texts are counted in full except for spans from ``find_noise``, which the model would
    otherwise learn as language. Each task emits one table of counts, which Spark sums.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        counts = np.zeros(SYMBOLS**NGRAM_ORDER, np.int64)
        for chunk in iter_chunks(batches):
            np.add.at(
                counts,
                encode_text_ngrams(to_python_strings(chunk["text"]), find_noise),
                1,
            )
        yield counts

    texts = repartition_if_small(select_texts(docs).select("text"))
    return smoothed_costs(
        reduce_summaries(texts, count_ngrams, (SYMBOLS**NGRAM_ORDER,))
    )


def encode_text_ngrams(
    texts: list[str], find_noise: SpanFinder | None = None
) -> np.ndarray:
    """Encode each character as ``context * SYMBOLS + symbol``, treating noise as word separators."""
    characters = Characters(texts)
    symbols = characters.translate(char_to_symbol)
    if find_noise:
        starts, ends = find_noise(characters)
        symbols[
            np.repeat(starts, ends - starts) + positions_within_runs(ends - starts)
        ] = GAP
    return encode_symbol_ngrams(symbols)


def encode_symbol_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol as ``context * SYMBOLS + symbol``. The last symbol must be ``GAP``."""
    ngrams = symbols.astype(np.int32)
    within_word = np.ones(len(symbols), bool)
    for lag in range(1, NGRAM_ORDER):
        lagged = np.roll(symbols, lag)
        within_word &= lagged != GAP
        ngrams += (lagged * within_word).astype(np.int32) * SYMBOLS**lag
    return ngrams


def smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Convert ``encode_text_ngrams`` counts to costs by Witten-Bell interpolation of all orders.

    The scored texts are also the training data, so each n-gram count is reduced by one
    (leave-one-out) to stop an obfuscated word from inflating its own probability.
    """
    counts = (
        np.maximum(counts - 1, 0).reshape((SYMBOLS,) * NGRAM_ORDER).astype(np.float64)
    )
    counts[(GAP,) * NGRAM_ORDER] = 0
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for backoff in range(NGRAM_ORDER - 1, -1, -1):
        marginals = counts.sum(axis=tuple(range(backoff)))
        escape = 1 + (marginals > 0).sum(axis=-1, keepdims=True)
        probs = (marginals + escape * probs) / (
            marginals.sum(axis=-1, keepdims=True) + escape
        )
    return -np.log(np.maximum(probs, _PROBABILITY_FLOOR)).astype(np.float32).ravel()
