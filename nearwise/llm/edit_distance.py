"""Levenshtein distance between two strings."""

from os.path import commonprefix

import numpy as np

_COLUMNS_PER_CHECK = 32


def within_distance(one: str, other: str, limit: int) -> bool:
    """Return whether the strings are within ``limit`` insertions, deletions and substitutions.

    Cheap lower and upper bounds resolve most cases without computing the exact distance.
    """
    if abs(len(one) - len(other)) > limit:
        return False
    if _greedy_word_edit_cost(one.split(" "), other.split(" ")) <= limit:
        return True
    for _ in ("from the front", "from the back"):
        prefix_length = len(commonprefix([one, other]))
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    shorter, longer = sorted((one, other), key=len)
    return len(longer) <= limit or edit_distance(longer, shorter, limit) <= limit


def _greedy_word_edit_cost(one: list[str], other: list[str]) -> int:
    """Return an upper bound on the distance by greedily inserting, deleting and replacing words."""
    cost = 0
    while one and other:
        if one[-1] == other[-1]:
            del one[-1], other[-1]
        elif one[-2:-1] == other[-1:]:
            cost += len(one.pop()) + 1
        elif one[-1:] == other[-2:-1]:
            cost += len(other.pop()) + 1
        else:
            cost += max(len(one.pop()), len(other.pop()))
    return cost + sum(len(word) + 1 for word in one + other)


def edit_distance(one: str, other: str, limit: int | None = None) -> int:
    """Compute the distance with Myers's bit-parallel algorithm, one integer per column bit vector.

    Exits early once the distance is certain to exceed ``limit``, returning some value above it.
    """
    if not one:
        return len(other)
    codes = np.frombuffer(one.encode("utf-32-le"), np.uint32)
    char_bitmaps = (
        (c, np.packbits(codes == ord(c), bitorder="little"))
        for c in set(one) & set(other)
    )
    match_masks = {
        character: int.from_bytes(bits, "little") for character, bits in char_bitmaps
    }
    column_mask = (1 << len(one)) - 1
    vert_pos, vert_neg = column_mask, 0
    for offset in range(0, len(other), _COLUMNS_PER_CHECK):
        # Removing equal-length suffixes never increases the distance, so this is a lower bound.
        if limit is not None and (num_rows := offset + len(one) - len(other)) >= 0:
            prefix_mask = (1 << num_rows) - 1
            if (
                lower_bound := offset
                + (vert_pos & prefix_mask).bit_count()
                - (vert_neg & prefix_mask).bit_count()
            ) > limit:
                return lower_bound
        for character in other[offset : offset + _COLUMNS_PER_CHECK]:
            match_or_neg = match_masks.get(character, 0) | vert_neg
            diag_zero = (
                ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos
            ) | match_or_neg
            horiz_pos = (vert_neg | (diag_zero | vert_pos) ^ column_mask) << 1 | 1
            horiz_neg = (vert_pos & diag_zero) << 1
            vert_pos = (horiz_neg | (diag_zero | horiz_pos) ^ column_mask) & column_mask
            vert_neg = horiz_pos & diag_zero & column_mask
    return len(other) + vert_pos.bit_count() - vert_neg.bit_count()
