"""Blocking keys for lines within a given edit distance, built from unedited substrings.

The longer line of a pair determines how both are keyed. Each line therefore has *index* keys for
its own length, plus *probe* keys that match the index keys of longer lines.

- A short line that allows k edits is split into k + 1 segments, at least one of which must remain
  intact (Li et al., "Pass-Join", 2011). There are no false negatives.
- In a longer line, edits leave many intact runs far longer than such a segment, unless they are
  almost evenly spaced. Its keys are minimizers: the substrings with the lowest hash in some window.
  One shared key is enough, so the window grows with line length as far as ``miss_chance`` allows.
- In a repetitive line, the runs resemble each other and are not independent chances to match. Its
  window is narrow enough that the longest run alone yields a key.
"""

from bisect import bisect_right
from fractions import Fraction
from functools import cache, partial
from itertools import pairwise
from math import comb
from typing import NamedTuple

import numpy as np

from nearwise.llm.text import (
    hash_runs,
    hash_integers,
    lengths_to_offsets,
    positions_within_runs,
)

SHORT_LINE_LENGTH = 48
# Length class boundaries. Lines in the same (lower, upper] interval use the same q-gram width.
_LENGTH_CLASSES = (*(SHORT_LINE_LENGTH << exponent for exponent in range(6)), 2**31 - 1)
_WINDOWS_PER_CLASS = 4
# A line is repetitive if more than this fraction of its 8-grams recur within a fixed-size block.
_REPEATED_SHARE, _STRETCH = 1 / 12, 256
_SENTINEL_RANK = np.uint32(2**32 - 1)

Keys = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
"""Parallel arrays of each key's line index, hash, substring end position and index-key flag."""


class Cut(NamedTuple):
    """Key settings of length class ``above`` for lines of ``least`` to ``most`` characters.

    Short lines have ``above == 0`` and do not use a width or window.
    """

    above: int
    least: int
    most: int
    width: int = 0
    window: int = 1
    narrow_window: int = 1


class CircularLines:
    """Lines encoded as one byte per character, each followed by its own first ``tail`` bytes."""

    def __init__(self, lines: list[str], tail: int):
        self.sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        self.offsets = lengths_to_offsets(self.sizes + tail)
        self.codes = to_byte_codes(
            "".join([line + line[:tail].ljust(tail) for line in lines])
        )


def allowed_edits(length: int | np.ndarray, slack: Fraction) -> int | np.ndarray:
    """Return the maximum edit distance of a similar pair whose longer line has this ``length``."""
    return length * slack.numerator // slack.denominator


@cache
def surviving_run_length(length: int, edits: int, miss_chance: float) -> int:
    """Return the longest run length surviving random edits with probability >= 1 - miss_chance."""

    def count_failures(run: int) -> int:
        gaps = range(min(edits + 1, (length - edits) // run) + 1)
        return sum(
            (-1) ** n * comb(edits + 1, n) * comb(length - n * run, edits) for n in gaps
        )

    run, max_failures = max(1, length // (edits + 1)), Fraction(miss_chance) * comb(
        length, edits
    )
    while count_failures(run + 1) <= max_failures:
        run += 1
    return run


def key_miss_probability(length: int, edits: int, width: int, window: int) -> float:
    """Return the probability that randomly placed edits leave two lines with no shared key."""
    runs = np.arange(length - edits + 1)
    n_qgrams = np.clip(runs - width + 1, 0, window)
    # A run's lowest-ranked q-gram must also be the minimum of a full window in both lines.
    n_outside = window - n_qgrams
    span = 2 * window - n_qgrams
    hit_prob = (
        n_qgrams
        / span
        * (1 + 2 * n_outside / (span + 1) * (1 + n_outside / (span + 2)))
    )
    # Run lengths are geometric, conditioned on summing to the number of unedited characters.
    rate = (edits + 1) / (length + 1)
    pmf = rate * (1 - rate) ** runs
    fft_size = 1 << (3 * length // 2 + 256).bit_length()
    sums = np.fft.irfft(
        np.fft.rfft([pmf * (1 - hit_prob), pmf], fft_size) ** (edits + 1)
    )
    return (abs(sums[0, runs[-1]]) + np.finfo(float).eps) / sums[1, runs[-1]]


@cache
def plan_line_cuts(slack: Fraction, miss_chance: float) -> tuple[Cut, ...]:
    """Plan the cuts for an edit distance of at most ``slack`` times the longer line's length."""

    def get_worst_cases(above: int) -> list[tuple[int, int]]:
        """Return the shortest ``(length, edits)`` beyond ``above`` for the next few edit limits."""
        edits = allowed_edits(above + 1, slack)
        lengths = [
            above + 1,
            *(-(-(edits + extra) // slack) for extra in (1, 2) if slack),
        ]
        return [(length, allowed_edits(length, slack)) for length in lengths]

    def min_surviving_run(above: int) -> int:
        return min(
            surviving_run_length(*case, miss_chance) for case in get_worst_cases(above)
        )

    def max_miss_prob(above: int, width: int, window: int) -> float:
        return max(
            key_miss_probability(*case, width, window)
            for case in get_worst_cases(above)
        )

    cuts = [Cut(0, 1, SHORT_LINE_LENGTH)]
    for above, max_len in pairwise(_LENGTH_CLASSES):
        min_len = above + 1 - allowed_edits(above + 1, slack)
        run = min_surviving_run(above)
        # Wider q-grams match fewer unrelated lines, while narrower ones produce fewer keys.
        width = min(run, 5 + run // 2)
        min_window = run - width + 1
        for low, high in pairwise(
            [*range(above, 2 * above, above // _WINDOWS_PER_CLASS), max_len]
        ):
            growth = bisect_right(
                range(min_window + 1, low),
                miss_chance,
                key=partial(max_miss_prob, low, width),
            )
            cuts.append(
                Cut(
                    above,
                    max(min_len, width),
                    high,
                    width,
                    min_window + growth,
                    min_window,
                )
            )
            min_len = high + 1
    return tuple(cuts)


def estimate_key_count(cut: Cut, length: int, repeats: bool, slack: Fraction) -> float:
    """Estimate the number of keys that a cut generates for a line."""
    if not cut.least <= length <= cut.most:
        return 0
    if not cut.above:
        return _segment_positions(length, slack).shape[1]
    return 2 * length / ((cut.narrow_window if repeats else cut.window) + 1)


def is_repetitive(lines: list[str]) -> np.ndarray:
    """Return a mask of lines with a high fraction of repeated 8-grams. Lines must be non-empty."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    padded = "".join([line + "\0" * (-len(line) % _STRETCH) for line in lines])
    hashes = _ranks(pack_byte_windows(to_byte_codes(padded))).reshape(-1, _STRETCH)
    hashes.sort()
    n_repeats = np.count_nonzero(
        (hashes[:, 1:] == hashes[:, :-1]) & (hashes[:, 1:] != 0), axis=1
    )
    return (
        np.diff(
            lengths_to_offsets(n_repeats)[lengths_to_offsets(-(-sizes // _STRETCH))]
        )
        > _REPEATED_SHARE * sizes
    )


def line_keys(
    lines: CircularLines, cut: Cut, slack: Fraction, key_range: range
) -> Keys:
    """Return the lines' keys that fall in ``key_range``, a subrange of ``range(256)``."""
    return (
        _minimizer_keys(lines, cut, key_range)
        if cut.above
        else _segment_keys(lines, slack, key_range)
    )


def to_byte_codes(text: str) -> np.ndarray:
    """Hash each character to one byte."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    codes >>= 24
    return codes.astype(np.uint8)


def pack_byte_windows(codes: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each position into a uint64."""
    padded = np.concatenate([codes, np.zeros(8, np.uint8)])
    return np.ndarray(len(codes), "<u8", padded, strides=(1,)).copy()


def _ranks(packed: np.ndarray) -> np.ndarray:
    products = packed * np.uint64(0xBF58476D1CE4E5B9)
    products >>= 33
    return products.astype(np.uint32)


def _within(key_range: range, hashes: np.ndarray) -> np.ndarray:
    low_bytes = hashes & 255
    return np.flatnonzero((low_bytes >= key_range.start) & (low_bytes < key_range.stop))


@cache
def _segment_positions(length: int, slack: Fraction) -> np.ndarray:
    """Return the positions where a line may contain a segment of a short line at least as long.

    The result's rows are segment tags, starts and sizes. At least one intact segment has no more
    edits than segments on each side of it, which bounds its shift.
    """
    segments = []
    for longer_len in range(length, SHORT_LINE_LENGTH + 1):
        edits, length_diff = allowed_edits(longer_len, slack), longer_len - length
        boundaries = [longer_len * i // (edits + 1) for i in range(edits + 2)]
        for i, (start, stop) in enumerate(pairwise(boundaries) if edits else ()):
            n_after = edits - i
            for shift in range(
                max(-i, -length_diff - n_after), min(i, n_after - length_diff) + 1
            ):
                if start + shift >= 0 and stop + shift <= length:
                    segments.append(
                        (
                            longer_len * SHORT_LINE_LENGTH + i,
                            start + shift,
                            stop - start,
                        )
                    )
    return np.array(segments, np.int64).reshape(-1, 3).T


def _segment_keys(lines: CircularLines, slack: Fraction, key_range: range) -> Keys:
    parts = []
    for length in np.unique(lines.sizes).tolist():
        selected = np.flatnonzero(lines.sizes == length)
        segments = _segment_positions(length, slack)
        line_idx = np.repeat(selected, segments.shape[1])
        tags, starts, sizes = np.tile(segments, len(selected))
        codes = lines.codes[
            np.repeat(lines.offsets[line_idx] + starts, sizes)
            + positions_within_runs(sizes)
        ]
        hashes = hash_integers(hash_runs(codes, sizes), tags)
        keys = line_idx, hashes, starts + sizes, tags // SHORT_LINE_LENGTH == length
        in_range = _within(key_range, hashes)
        parts.append([column[in_range] for column in keys])
    return tuple(map(np.concatenate, zip(*parts)))


def _minimizer_keys(lines: CircularLines, cut: Cut, key_range: range) -> Keys:
    packed = pack_byte_windows(lines.codes)
    if cut.width < 8:
        packed &= (1 << 8 * cut.width) - 1
    ranks = _ranks(packed)
    n_qgrams = lines.sizes - cut.width + 1
    spans = np.column_stack([n_qgrams, np.diff(lines.offsets) - n_qgrams]).ravel()
    ranks |= np.repeat(
        np.tile(np.array([0, _SENTINEL_RANK], np.uint32), len(n_qgrams)), spans
    )
    positions = np.flatnonzero(
        _is_window_minimum(ranks, cut.window) & (ranks != _SENTINEL_RANK)
    )
    positions = positions[_within(key_range, ranks[positions])]
    hashes = np.full(len(positions), cut.above, np.uint64)
    for start in (*range(0, cut.width - 8, 8), max(cut.width - 8, 0)):
        hashes = hash_integers(hashes ^ packed[positions + start])
    line_idx = np.repeat(
        np.arange(len(n_qgrams)), np.diff(np.searchsorted(positions, lines.offsets))
    )
    ends = positions - lines.offsets[line_idx] + cut.width
    return line_idx, hashes, ends, lines.sizes[line_idx] > cut.above


def _is_window_minimum(ranks: np.ndarray, window: int) -> np.ndarray:
    """Check if each rank is the minimum of some sliding window, which may extend past the ends."""
    values = np.pad(ranks, window - 1, constant_values=_SENTINEL_RANK)
    for reducer in (np.minimum, np.maximum):
        covered = 1
        while covered < window:
            step = min(covered, window - covered)
            values = reducer(values[step:], values[:-step])
            covered = covered + step
    return values == ranks
