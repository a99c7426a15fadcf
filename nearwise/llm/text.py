"""Vectorised character, word and hash operations on small text batches stored as flat arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearwise.kernels.arrays import ArrowColumn, to_numpy

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def chunk_slices(texts: ArrowColumn, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield evenly sized row slices, each at most ``size`` bytes excluding its last text."""
    # Allocating and freeing a large block makes glibc malloc reuse array memory across chunks.
    # Otherwise it returns the memory to the OS, which triples the time per chunk.
    np.empty(30 << 20, np.uint8)
    if len(texts):
        row_bytes = to_numpy(pc.binary_length(texts).fill_null(0)).astype(np.int64) + 64
        offsets = lengths_to_offsets(row_bytes)
        chunk_ids = offsets[:-1] * -(-offsets[-1] // size) // offsets[-1]
        bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
        yield from (slice(start, stop) for start, stop in pairwise(bounds))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text``, so memory use is independent of row count."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in chunk_slices(batch["text"], size))


def to_python_strings(texts: ArrowColumn) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(
        len(lengths) + 1, np.uint64 if lengths.dtype == np.uint64 else np.int64
    )
    np.cumsum(lengths, dtype=offsets.dtype, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(offsets[-1])
    positions -= np.repeat(offsets[:-1], lengths)
    return positions


def hash_integers(values: np.ndarray, seed: int | np.ndarray = 0) -> np.ndarray:
    """Compute a seeded 64-bit SplitMix64 hash of each integer."""
    increments = (np.atleast_1d(seed).astype(np.uint64) + 1) * _STEP
    hashes = values.astype(np.uint64, copy=False) + increments
    hashes ^= hashes >> 30
    hashes *= _FIRST
    hashes ^= hashes >> 27
    hashes *= _SECOND
    hashes ^= hashes >> 31
    return hashes


def hash_runs(values: np.ndarray, lengths: np.ndarray, seed: int = 0) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each consecutive run of values."""
    return np.diff(
        _running_hashes(hash_integers(values, seed), lengths, seed)[
            lengths_to_offsets(lengths)
        ]
    )


def hash_windows(
    values: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """Compute a polynomial rolling hash of the ``width`` values at each start offset.

    Uses prefix sums, so overlapping values are not rehashed.
    """
    powers, inverses = (
        np.cumprod(np.full(len(values), base, np.uint64))
        for base in (_STEP, pow(_STEP, -1, 2**64))
    )
    prefix_sums = lengths_to_offsets(hash_integers(values, seed) * powers)
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]


def _running_hashes(
    hashes: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return prefix sums of ``hashes``, weighted by a random odd factor per position in the run."""
    factors = hash_integers(~np.arange(lengths.max(initial=0)), seed) | 1
    hashes *= factors.take(positions_within_runs(lengths))
    return lengths_to_offsets(hashes)


def distinct_per_run(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run, returning the values and the distinct count per run."""
    hashes = hashes.copy()
    offsets = lengths_to_offsets(lengths)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][lengths > 0]] = True
    return hashes[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


class Characters:
    """Texts concatenated into one array of code points, each terminated by a newline."""

    def __init__(self, texts: list[str]):
        joined = "".join([text + "\n" for text in texts])
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        self.offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self._present = np.flatnonzero(np.bincount(self.codes, minlength=1))

    def translate(
        self, map_fn: Callable[[str], int], dtype: type = np.uint8
    ) -> np.ndarray:
        """Map every character through ``map_fn``, calling it once per distinct character."""
        lookup = np.zeros(self._present.max(initial=0) + 1, dtype)
        lookup[self._present] = [map_fn(chr(code)) for code in self._present.tolist()]
        return lookup.take(self.codes)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each character position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def line_offsets(self) -> np.ndarray:
        """Return the start offset of each line, followed by the end offset of the last line."""
        return np.concatenate([[0], np.flatnonzero(self.codes == ord("\n")) + 1])


class Words:
    """Words, defined as maximal runs of characters that ``fold_fn`` maps to nonzero codes.

    Words with the same folded codes have the same hash. ``fold_fn`` must map a newline to 0.
    """

    def __init__(self, characters: Characters, fold_fn: Callable[[str], int]):
        folded = characters.translate(fold_fn, np.uint32)
        is_word_char = folded != 0
        bounds = np.flatnonzero(np.diff(is_word_char, prepend=False))
        self.starts = bounds[::2].copy()
        self.ends = bounds[1::2].copy()
        self.lengths = self.ends - self.starts
        self.per_text = self.counts_between(characters.offsets)
        self._offsets = lengths_to_offsets(self.lengths)
        char_codes = np.compress(is_word_char, folded)
        char_hashes = hash_integers(np.arange(char_codes.max(initial=0) + 1)).take(
            char_codes
        )
        self._running = _running_hashes(char_hashes, self.lengths)
        self.hashes = np.diff(self._running[self._offsets])

    def counts_between(self, offsets: np.ndarray) -> np.ndarray:
        """Count the words that start between each pair of adjacent character offsets."""
        return np.diff(np.searchsorted(self.starts, offsets))

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``length``-character prefix hashes of words at least that long."""
        word_indices = np.flatnonzero(self.lengths >= length)
        starts = self._offsets[word_indices]
        return word_indices, self._running[starts + length] - self._running[starts]


def fold_alphanumeric(character: str) -> int:
    """Return the lowercase code point of a letter, combining mark or number, and 0 otherwise."""
    return ord(character.lower()[0]) if category(character)[0] in "LMN" else 0
