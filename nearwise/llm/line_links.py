"""Link similar lines within tiles, processing the tiles in batches.

Lines that share a passage co-occur in many tiles, and most such pairs are not similar. Candidate
pairs are therefore buffered across tiles, deduplicated, and screened thousands at a time.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from nearwise.kernels.arrays import iter_group_indices, rank_within_groups, to_numpy
from nearwise.llm.edit_distance import within_distance
from nearwise.llm.line_bounds import Screen
from nearwise.llm.line_keys import allowed_edits
from nearwise.llm.linking import tile_pair_mask

_PAIRS_AT_ONCE = 1 << 19
_CHARS_AT_ONCE = 1 << 22
_LINES_AT_ONCE = 1 << 14
# Check one candidate per line, then a few, then the rest, so near-duplicate groups connect early.
_TRIES = [1, 8]
# Screening rarely helps if a pair's q-gram bound is at most this fraction of the allowed edits.
_CLEAR_MATCH_THRESHOLD = 1 / 3


def find_line_links(
    tiles: Iterator[pa.RecordBatch], slack: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield enough edges to connect the components that have similar lines in the same tile."""
    buffered = []
    pairs = []
    n_rows = 0
    fill_ratio = 0.0
    for tile in tiles:
        nodes = to_numpy(tile["node"])
        sizes = to_numpy(tile["length"])
        length_diff = sizes[:, None] - sizes
        is_candidate = (length_diff >= (nodes[:, None] <= nodes)) & tile_pair_mask(tile)
        is_candidate &= length_diff <= allowed_edits(sizes, slack)[:, None]
        buffered.append(tile)
        pairs.append(np.argwhere(is_candidate) + n_rows)
        n_rows += len(tile)
        fill_ratio += max(len(pairs[-1]) / _PAIRS_AT_ONCE, sizes.sum() / _CHARS_AT_ONCE)
        if fill_ratio >= 1 or n_rows >= _LINES_AT_ONCE:
            yield from _build_spanning_forest(
                pa.concat_batches(buffered), np.concatenate(pairs), slack
            )
            buffered = []
            pairs = []
            n_rows = 0
            fill_ratio = 0.0
    if buffered:
        yield from _build_spanning_forest(
            pa.concat_batches(buffered), np.concatenate(pairs), slack
        )


def _build_spanning_forest(
    rows: pa.RecordBatch, pairs: np.ndarray, slack: Fraction
) -> Iterator[tuple[int, int]]:
    """Build a spanning forest of the similar ``pairs``, given as (longer, shorter) row indices."""
    _, first_idx, inverse = np.unique(
        to_numpy(rows["node"]), return_index=True, return_inverse=True
    )
    rows, pairs = rows.take(first_idx), inverse[pairs]
    longer, shorter = np.divmod(
        np.unique(pairs[:, 0] * len(rows) + pairs[:, 1]), len(rows)
    )
    lines = rows["text"].to_pylist()
    components = rows["component"].to_pylist()
    screen = Screen(lines, slack)
    parents = dict(zip(components, components))

    def find_root(line_idx: int) -> int:
        component = components[line_idx]
        while parents[component] != component:
            parents[component] = component = parents[parents[component]]
        return component

    def iter_rounds(pair_idx: np.ndarray, cutoffs: list[int]) -> Iterator[np.ndarray]:
        """Yield pair indices in rounds, skipping pairs that are already connected."""
        for _, group in iter_group_indices(
            np.searchsorted(cutoffs, rank_within_groups(longer[pair_idx]), "right")
        ):
            roots = np.array([*map(find_root, range(len(lines)))])
            batch = pair_idx[group]
            yield batch[roots[longer[batch]] != roots[shorter[batch]]]

    def link_similar(batch: np.ndarray) -> None:
        for left, right in zip(longer[batch].tolist(), shorter[batch].tolist()):
            (low, high), size = sorted((find_root(left), find_root(right))), len(
                lines[left]
            )
            if low < high and within_distance(
                lines[left], lines[right], allowed_edits(size, slack)
            ):
                parents[high] = low

    needs_check = np.zeros(len(longer), bool)
    for batch in iter_rounds(np.arange(len(longer)), _TRIES):
        limits = screen.limits[longer[batch]]
        lower_bounds = screen.least_edits(longer[batch], shorter[batch])
        # Q-gram counts ignore word order, so only one candidate per line and round skips screening.
        likely_matches = batch[lower_bounds <= _CLEAR_MATCH_THRESHOLD * limits]
        likely_matches = likely_matches[rank_within_groups(longer[likely_matches]) == 0]
        needs_check[batch], needs_check[likely_matches] = lower_bounds <= limits, False
        link_similar(likely_matches)
    # With few candidates left per line, screening one large batch is cheaper than several small ones.
    single_round = np.count_nonzero(needs_check) <= _TRIES[-1] * len(lines)
    for batch in iter_rounds(
        np.flatnonzero(needs_check), [] if single_round else _TRIES
    ):
        link_similar(batch[screen.may_be_similar(longer[batch], shorter[batch])])
    edges = {
        (component, find_root(line_idx))
        for line_idx, component in enumerate(components)
    }
    return ((old, new) for old, new in edges if old != new)
