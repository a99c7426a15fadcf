"""Vectorized lower bounds on line edit distance, using q-gram counts and Myers's algorithm.

Characters are hashed to a few bits, which can only reduce distances. The *continuation* of a
substring is the next 64 characters, wrapping around the end of the line, stored as one int64 per
bit plane. Rotating two lines at a shared substring in this way preserves their distance.
"""

from fractions import Fraction
from functools import reduce
from math import comb

import numpy as np

from nearwise.kernels.arrays import iter_group_indices, iter_slices
from nearwise.llm.line_keys import (
    CircularLines,
    allowed_edits,
    pack_byte_windows,
    to_byte_codes,
)
from nearwise.llm.text import lengths_to_offsets

SEQUEL, SEQUEL_BITS = 64, 3
# Only this prefix of one continuation is matched against the other, leaving room for insertions.
_COMPARED = 48
_SEQUELS_AT_ONCE = 1 << 13
_COLUMNS_AT_ONCE = 1 << 19
_COUNTS_AT_ONCE = 1 << 18
# Up to this many pairs, comparing them individually is faster than vectorized screening.
_FEW_PAIRS = 48


class QGramCounts:
    """Per-line counts of q-grams of ``width`` six-bit codes, hashed to ``bits`` bits.

    An edit affects at most ``width`` q-grams (Ukkonen, "Approximate string-matching with q-grams and
    maximal matches", 1992). Hash collisions and clipping counts to ``dtype`` only lower the bound.
    """

    def __init__(self, lines: "Screen", width: int, bits: int, dtype: type):
        qgrams = lines.codes.astype(np.uint32)
        for shift in range(1, width):
            qgrams <<= 6
            qgrams[:-shift] |= lines.codes[shift:]
        if bits < 6 * width:
            qgrams *= np.uint32(0x9E3779B1)
            qgrams >>= 32 - bits
        self.width = width
        self.counts = np.empty((len(lines.sizes), 1 << bits), dtype)
        max_count = np.iinfo(dtype).max
        for row, start, size in zip(
            self.counts, lines.offsets.tolist(), lines.sizes.tolist()
        ):
            counts = np.bincount(qgrams[start : start + size], minlength=len(row))
            row[:] = counts if size <= max_count else np.minimum(counts, max_count)
        self.totals = self.counts.sum(axis=1, dtype=np.uint32).astype(np.int64)

    def least_edits(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Return a lower bound on edits from the q-grams of ``one`` missing from ``other``."""
        missing = self.totals[one]
        sum_dtype = np.min_scalar_type(missing.max(initial=0))
        for batch in iter_slices(
            0, len(one), _COUNTS_AT_ONCE // self.counts.strides[0]
        ):
            common = self.counts.take(one[batch], axis=0)
            np.minimum(common, self.counts.take(other[batch], axis=0), out=common)
            missing[batch] -= common.sum(axis=1, dtype=sum_dtype)
        return -(-missing // self.width)


class Screen:
    """Prefilter for candidate pairs that compares full lines using six-bit character hashes."""

    def __init__(self, lines: list[str], slack: Fraction):
        self.sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        self.limits, self.offsets = allowed_edits(
            self.sizes, slack
        ), lengths_to_offsets(self.sizes + 64)
        # Padding every line with the same suffix fills the last strip without changing distances.
        self.codes = to_byte_codes((" " * 64).join([*lines, ""])) >> 2
        self.counts = QGramCounts(self, 1, 6, np.uint32), QGramCounts(
            self, 4, 12, np.uint8
        )

    def least_edits(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Return the q-gram lower bound, which is O(1) in line length (alignment is quadratic)."""
        lower_bounds = np.zeros(len(longer), np.int64)
        limits = self.limits[longer]
        for counts in self.counts:
            remaining = np.flatnonzero(lower_bounds <= limits)
            lower_bounds[remaining] = counts.least_edits(
                longer[remaining], shorter[remaining]
            )
        return lower_bounds

    def may_be_similar(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Return a mask that is False only where alignment proves a pair exceeds its edit limit."""
        passed = np.ones(len(longer), bool)
        limits = self.limits[longer]
        for _, group in iter_group_indices(np.log2((limits + 64.0) ** 2).astype(int)):
            band = int(limits[group].max())
            for batch in np.array_split(
                group, 1 + len(group) * (band + 64) // _COLUMNS_AT_ONCE
            ):
                if len(batch) > _FEW_PAIRS + band // 16:
                    passed[batch] = self._within(longer[batch], shorter[batch], band)
        return passed

    def _within(self, one: np.ndarray, other: np.ndarray, band: int) -> np.ndarray:
        """Run a banded alignment in 64-row strips, pruning pairs that exceed their edit limit.

        ``up`` and ``down`` mark the +1 and -1 deltas along the row between two strips, whose first
        value is ``corner``. Each pair's band starts ``margin`` columns before the diagonal.
        """
        within_limit = np.zeros(len(one), bool)
        active = np.arange(len(one))
        length_diff = self.sizes[one] - self.sizes[other]
        columns = np.arange(band + 64)[:, None]
        corner = margin = (self.limits[one] + length_diff) // 2
        up = columns >= margin
        down = columns < margin
        row = 0
        # Unrelated pairs are pruned early. If only a few remain, another strip is not worth it.
        while len(active) > (2 * _FEW_PAIRS if row > 2 * band else 0):
            text = self.codes.take(
                self.offsets[other] + row - margin + columns, mode="clip"
            )
            _fill_strip(self._matches(one, row, text), up, down)
            row = row + 64
            deltas = up.view(np.int8) - down.view(np.int8)
            distances = (
                corner
                + 64
                + (deltas * (columns < 64 + margin - length_diff)).sum(axis=0)
            )
            corner = corner + 64 + deltas[:64].sum(axis=0)
            up[:-64], down[:-64], up[-64:], down[-64:] = up[64:], down[64:], True, False
            within_limit[active] = distances <= self.limits[one]
            pending = np.flatnonzero(within_limit[active] & (self.sizes[one] > row))
            state = active, one, other, length_diff, margin, corner, up, down
            state = (values.take(pending, axis=-1) for values in state)
            active, one, other, length_diff, margin, corner, up, down = state
        return within_limit

    def _matches(self, one: np.ndarray, row: int, text: np.ndarray) -> np.ndarray:
        """Return the strip's match bitmask for each code in ``text``, using one table per line."""
        lines, table_ids = np.unique(one, return_inverse=True)
        rows = np.arange(64)
        masks = np.zeros(64 * len(lines), np.int64)
        strips = self.codes[self.offsets[lines, None] + row + rows]
        slots = strips + 64 * np.arange(len(lines))[:, None]
        np.add.at(masks, slots.ravel(), np.tile(1 << rows, len(lines)))
        return masks.take(text + 64 * table_ids)


def _fill_strip(matches: np.ndarray, up: np.ndarray, down: np.ndarray) -> None:
    """Propagate the horizontal deltas from a strip's top edge to its bottom edge, in place."""
    v_pos = np.full(up.shape[1], -1)
    v_neg = np.zeros(up.shape[1], np.int64)
    pos_carries = up.astype(np.int64)
    neg_carries = down.astype(np.int64)
    for match_mask, pos_carry, neg_carry in zip(matches, pos_carries, neg_carries):
        match_mask |= v_neg | neg_carry
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        h_pos_shifted = h_pos + h_pos + pos_carry
        h_neg_shifted = h_neg + h_neg + neg_carry
        pos_carry[:], neg_carry[:] = h_pos, h_neg
        v_pos = h_neg_shifted | ~(diag_zero | h_pos_shifted)
        v_neg = h_pos_shifted & diag_zero
    up[:], down[:] = pos_carries < 0, neg_carries < 0


def extract_continuations(lines: CircularLines, positions: np.ndarray) -> np.ndarray:
    """Return the continuation starting at each position in ``lines.codes``, one per row."""
    byte_idx = positions >> 3
    bit_idx = (positions & 7).astype(np.uint64)
    result = np.empty((len(positions), SEQUEL_BITS), np.uint64)
    next_idx = byte_idx + 1
    shift = 8 - bit_idx
    for bit in range(SEQUEL_BITS):
        plane = pack_byte_windows(
            np.packbits(lines.codes & (128 >> bit), bitorder="little")
        )
        result[:, bit] = plane.take(byte_idx) >> bit_idx | plane.take(next_idx) << shift
    return result.view(np.int64)


def max_continuation_edits(slack: Fraction, miss_chance: float) -> int:
    """Return the continuation edit limit that random edits exceed with at most ``miss_chance``."""
    # The shared substring has no edits, so the edit rate is slightly higher elsewhere.
    rate = min(slack * Fraction(11, 10), 1)
    tail_prob = 0
    for edits in range(_COMPARED, 0, -1):
        tail_prob += (
            comb(_COMPARED, edits) * rate**edits * (1 - rate) ** (_COMPARED - edits)
        )
        if tail_prob > miss_chance:
            return edits
    return 0


def continuations_match(
    longer: np.ndarray, shorter: np.ndarray, sizes: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    """Check which continuation pairs match within ``edits``, given the shorter lines' ``sizes``."""
    limits = edits + np.maximum(edits - (SEQUEL - _COMPARED), 0)
    lengths = sizes.clip(max=_COMPARED)
    # Unrelated text misses about half the characters, so a few per edit are enough to reject it.
    filters = (_count_lcs_misses, np.minimum(lengths, 3 * limits + 3)), (
        _distance_to_a_start,
        lengths,
    )
    # Inside a shared passage, the Hamming distance is enough to accept a pair.
    mismatch_mask = reduce(np.bitwise_or, (longer ^ shorter).T) & (1 << lengths) - 1
    is_match = np.ones(len(sizes), bool)
    needs_check = np.bitwise_count(mismatch_mask) > limits
    for bound_fn, prefix_lengths in filters:
        pending = np.flatnonzero(is_match & needs_check)
        for batch in (
            pending[part] for part in iter_slices(0, len(pending), _SEQUELS_AT_ONCE)
        ):
            pair = (side.take(batch, axis=0).T.copy() for side in (longer, shorter))
            is_match[batch] = bound_fn(*pair, prefix_lengths[batch]) <= limits[batch]
    return is_match


def _count_lcs_misses(
    one: np.ndarray, other: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count how many of the first ``lengths`` characters are not in a longest common subsequence.

    This is a lower bound on ``_distance_to_a_start`` and takes only a few operations per character
    (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004).
    """
    n_pairs = len(lengths)
    masks = np.full((1, n_pairs), -1)
    codes = np.zeros(n_pairs * SEQUEL // 8, np.int64)
    for bit, (pattern_plane, text_plane) in enumerate(zip(one, other)):
        masks = np.concatenate([masks & ~pattern_plane, masks & pattern_plane])
        codes |= (
            np.unpackbits(text_plane.view(np.uint8), bitorder="little").view(np.int64)
            << bit
        )
    masks = masks.T.ravel()
    table_offsets = np.arange(n_pairs) << SEQUEL_BITS
    misses = np.full(n_pairs, -1)
    final_misses = np.zeros(n_pairs, np.int64)
    length_counts = np.bincount(lengths)
    for length, column in zip(
        range(1, len(length_counts)), codes.view(np.uint8).reshape(n_pairs, SEQUEL).T
    ):
        matched = masks.take(table_offsets + column, mode="wrap")
        matched &= misses
        unmatched = misses ^ matched
        misses += matched
        misses |= unmatched
        if length_counts[length]:
            np.copyto(final_misses, misses, where=lengths == length)
    return np.bitwise_count(final_misses & (1 << lengths) - 1)


def _distance_to_a_start(
    one: np.ndarray, other: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the edit distance from ``other``, cut to ``lengths``, to ``one``'s closest prefix."""
    v_pos = np.full(len(lengths), -1)
    v_neg = np.zeros(len(lengths), np.int64)
    columns = np.zeros((2, len(lengths)), np.int64)
    length_counts = np.bincount(lengths)
    for position in range(len(length_counts) - 1):
        match_mask = ~np.bitwise_or.reduce(one ^ (other << 63 - position >> 63)) | v_neg
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
        h_pos_shifted = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg_shifted = (v_pos & diag_zero) << 1
        v_pos = h_neg_shifted | ~(diag_zero | h_pos_shifted)
        v_neg = h_pos_shifted & diag_zero
        if length_counts[position + 1]:
            np.copyto(columns, [v_pos, v_neg], where=lengths == position + 1)
    up, down = np.unpackbits(columns.view(np.uint8), bitorder="little").reshape(
        2, -1, SEQUEL
    )
    return lengths + (up - down).view(np.int8).cumsum(axis=1, dtype=np.int8).min(
        axis=1, initial=0
    )
