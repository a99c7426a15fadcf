"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words, in ascending order in both sequences.

    Words that occur exactly once in each sequence are anchor candidates, and their longest common
    subsequence becomes the anchors. Gaps between anchors are aligned the same way, since a frequent
    word may be unique within a gap. Equal words at the boundaries of a gap match even if they are
    not unique.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_stop, right_start, right_stop = gaps.pop()
        left_positions, right_positions = _unique_word_positions(
            left, left_start, left_stop
        ), _unique_word_positions(right, right_start, right_stop)
        candidates = [
            (left_pos, right_positions[word])
            for word, left_pos in left_positions.items()
            if word in right_positions
        ]
        anchors = longest_increasing_subsequence(candidates)
        if not anchors and left_start < left_stop and right_start < right_stop:
            boundaries = [(left_start, right_start), (left_stop - 1, right_stop - 1)]
            # Prefer the boundary next to an existing anchor, as it is the more reliable match.
            anchors = [
                (i, j)
                for i, j in boundaries[:: 1 if left_start else -1]
                if left[i] == right[j]
            ][:1]
        for left_pos, right_pos in (
            [*anchors, (left_stop, right_stop)] if anchors else ()
        ):
            if left_start < left_pos and right_start < right_pos:
                gaps.append((left_start, left_pos, right_start, right_pos))
            left_start, right_start = left_pos + 1, right_pos + 1
        matches += anchors
    return sorted(matches)


def longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence of ``pairs`` whose second elements are increasing.

    ``pairs`` must already be sorted by first element.
    """
    tail_values, tail_nodes = [], []
    for pair in pairs:
        index = bisect_left(tail_values, pair[1])
        tail_values[index : index + 1] = [pair[1]]
        tail_nodes[index : index + 1] = [
            (pair, tail_nodes[index - 1] if index else None)
        ]
    subsequence = []
    node = tail_nodes[-1] if tail_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in ``words[start:stop]`` to its position, in order."""
    positions: dict[Hashable, int] = {}
    for position in range(start, stop):
        positions[words[position]] = -1 if words[position] in positions else position
    return {word: position for word, position in positions.items() if position >= 0}
