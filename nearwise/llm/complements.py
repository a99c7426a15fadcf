"""Sequence packing plans built from a length histogram by looking up exact complements.

A plan contains lengths and repeat counts rather than individual pieces, so its size and the
planning time depend on the sequence capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from math import comb
from typing import NamedTuple

import numpy as np

# Maximum number of lengths in an indexed sum.
MAX_TERMS = 3


class PackingPattern(NamedTuple):
    """A group of ``copies`` sequences, each holding one piece per entry of ``lengths``."""

    lengths: tuple[int, ...]
    copies: int


class SumIndex:
    """Subset-sum index over combinations of up to three of the remaining lengths.

    ``ways[n][total]`` counts the ordered choices of ``n`` lengths with that total. It tracks only
    which lengths are available; their remaining counts are checked on lookup.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.stock = +Counter(counts)
        self.ways = np.zeros((MAX_TERMS + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length in self.stock:
            self._shift(length, +1)

    def take(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Consume as many copies of this combination as the remaining counts allow."""
        required = Counter(lengths)
        copies = min(self.stock[length] // count for length, count in required.items())
        for length, count in required.items():
            self.stock[length] -= copies * count
            if not self.stock[length]:
                del self.stock[length]
                self._shift(length, -1)
        return PackingPattern(lengths, copies)

    def complete(self, chosen: tuple[int, ...], gap: int) -> tuple[int, ...] | None:
        """Extend ``chosen`` with the fewest lengths that sum to ``gap``, or return None."""
        searches = (
            self._completions(chosen, gap, terms, gap) for terms in range(MAX_TERMS + 1)
        )
        return next((completion for search in searches for completion in search), None)

    def longest_fitting(self, chosen: tuple[int, ...], gap: int) -> int | None:
        """Return the largest length that fits in ``gap`` and is still available after ``chosen``."""
        candidates = np.flatnonzero(self.ways[1, : gap + 1])[::-1].tolist()
        return next((n for n in candidates if self.stock[n] > chosen.count(n)), None)

    def _completions(
        self, chosen: tuple[int, ...], gap: int, terms: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield exact completions, most balanced first, to save short pieces for smaller gaps."""
        if not self.ways[terms, gap]:
            return
        if not terms:
            yield chosen
            return
        lengths = np.arange(-(-gap // terms), min(gap, max_length) + 1)
        feasible = (self.ways[1, lengths] > 0) & (
            self.ways[terms - 1, gap - lengths] > 0
        )
        for length in lengths[feasible].tolist():
            if self.stock[length] > chosen.count(length):
                yield from self._completions(
                    (*chosen, length), gap - length, terms - 1, length
                )

    def _shift(self, length: int, sign: int) -> None:
        """Add or remove a length by binomial expansion of each power of the generating function."""
        size = self.ways.shape[1]
        for terms in range(MAX_TERMS, 0, -1):
            for count in range(1, min(terms, (size - 1) // length) + 1):
                rest = self.ways[terms - count, : size - count * length]
                self.ways[terms, count * length :] += (
                    comb(terms, count) * sign**count * rest
                )


def plan_sequences(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use each length exactly ``counts[length]`` times.

    Each sequence starts with the longest remaining piece and is filled exactly using the index.
    While no exact completion exists, the longest piece that fits is added. Pieces whose sequences
    cannot be filled exactly are packed last, using best-fit decreasing.
    """
    if not all(1 <= length <= capacity for length in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")
    index = SumIndex(counts, capacity)
    full_patterns = []
    residual = {}
    for longest in sorted(counts, reverse=True):
        while index.stock[longest]:
            if lengths := _fill_gap(index, (longest,), capacity - longest):
                full_patterns.append(index.take(lengths))
            else:
                residual[longest] = index.take((longest,)).copies
    return full_patterns + best_fit_decreasing(residual, capacity)


def _fill_gap(
    index: SumIndex, chosen: tuple[int, ...], gap: int
) -> tuple[int, ...] | None:
    while not (completed := index.complete(chosen, gap)):
        if not (length := index.longest_fitting(chosen, gap)):
            return None
        chosen, gap = (*chosen, length), gap - length
    return completed


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Pack each piece, longest first, into the fullest sequence that has room for it."""
    bins: list[tuple[int, tuple[int, ...], int]] = []
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            position = bisect_left(bins, (length,))
            gap, packed, copies = (
                bins.pop(position) if bins[position:] else (capacity, (), remaining)
            )
            per_bin = min(gap // length, remaining)
            bins_used = min(copies, remaining // per_bin)
            insort(
                bins, (gap - per_bin * length, packed + (length,) * per_bin, bins_used)
            )
            if packed and copies > bins_used:
                insort(bins, (gap, packed, copies - bins_used))
            remaining -= bins_used * per_bin
    return [PackingPattern(packed, copies) for _, packed, copies in bins]
