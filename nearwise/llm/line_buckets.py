"""Split buckets of lines that share a blocking key into candidate groups.

Most lines in a bucket share their substring by chance. Line lengths, the substring's position and
its continuation give lower bounds on edit distance, which prune pairs before any full line is
shuffled. Skewed buckets are not split here, but emitted whole to be compared in tiles.

The bucket entries are several times larger than the text. They are therefore shuffled in multiple
*passes*, each covering a range of keys, with many entries packed into each row.
"""

from collections import Counter
from collections.abc import Generator, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.kernels.arrays import iter_group_indices, to_numpy
from nearwise.llm.documents import repartition_if_small
from nearwise.llm.line_bounds import (
    SEQUEL,
    SEQUEL_BITS,
    max_continuation_edits,
    continuations_match,
    extract_continuations,
)
from nearwise.llm.line_keys import (
    Cut,
    CircularLines,
    allowed_edits,
    estimate_key_count,
    plan_line_cuts,
    line_keys,
)
from nearwise.llm.text import (
    iter_chunks,
    hash_integers,
    lengths_to_offsets,
    positions_within_runs,
)
from nearwise.operators.tasks import shuffle_partitions
from nearwise.storage.scratch import Workspace

CROWDED_ROWS = 1 << 14
# Each pass shuffles about one byte per input character or this many bytes, whichever is larger.
MIN_PASS_BYTES = 64 << 20
TASK_ENTRIES = 1 << 19

# ``size`` is twice the line length, plus one for an index key. The key's substring ends at
# ``first``. If it recurs in the line with the same continuation, ``last`` is its final end position.
ENTRY_DTYPE = np.dtype(
    [("key", "u4"), ("size", "u4"), ("first", "i4"), ("last", "i4")]
    + [("node", "i8"), ("sequel", "i8", SEQUEL_BITS)]
)
# Fraction of the false-negative budget allocated to the continuation filter.
_CONTINUATION_MISS_FRACTION = 0.1
_CHUNK_BYTES = 1 << 19
_ROWS_AT_ONCE = 1 << 15
_PAIRS_AT_ONCE = 1 << 17
# Longer lines share a single histogram bin when planning passes.
_MAX_COUNTED_LENGTH = 4096
# Lines are sorted by length and stored in small Parquet pages so a pass can skip other lengths.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}

KeyRanges = dict[Cut, range]
"""Mapping from each cut in a pass to the range of its keys that the pass covers."""


def find_candidate_line_groups(
    lines: DataFrame, slack: Fraction, miss_chance: float, work: Workspace
) -> DataFrame:
    """Return candidate groups as ``(hub, node, size)`` from ``(node, text, repeats)`` rows."""
    cuts, edits = search_settings(slack, miss_chance)
    split = partial(_split_buckets, slack=slack, edits=edits, crowded_rows=CROWDED_ROWS)
    groups = None
    with Workspace(lines.sparkSession, "line-keys") as scratch:
        lines = lines.select("node", "text", "repeats", F.length("text").alias("n"))
        lines = scratch.store(lines.sortWithinPartitions("n"), _SMALL_PAGE_OPTIONS)
        passes, entries_per_pass = _plan_passes(lines, cuts, slack)
        n_partitions = max(
            shuffle_partitions(lines), ceil(entries_per_pass / TASK_ENTRIES)
        )
        for key_ranges in passes:
            min_len, max_len = min(cut.least for cut in key_ranges), max(
                cut.most for cut in key_ranges
            )
            pass_lines = repartition_if_small(
                lines.filter(F.col("n").between(min_len, max_len))
            )
            serialize = partial(
                _serialize_entries, shares=key_ranges, slack=slack, routes=n_partitions
            )
            payloads = pass_lines.mapInArrow(serialize, "route int, entries binary")
            payloads = payloads.repartitionById(n_partitions, "route")
            pass_groups = work.store(
                payloads.mapInArrow(split, "hub long, node long, size int")
            )
            groups = pass_groups if groups is None else groups.union(pass_groups)
    return groups


def search_settings(slack: Fraction, miss_chance: float) -> tuple[tuple[Cut, ...], int]:
    """Return the cuts and continuation edit limit that together stay within ``miss_chance``."""
    filter_budget = _CONTINUATION_MISS_FRACTION * miss_chance
    return plan_line_cuts(slack, miss_chance - filter_budget), max_continuation_edits(
        slack, filter_budget
    )


def _plan_passes(
    lines: DataFrame, cuts: tuple[Cut, ...], slack: Fraction
) -> tuple[list[KeyRanges], float]:
    """Return balanced passes, each spanning only a few length classes, and the entries per pass."""
    by_length = lines.groupBy("repeats", F.least("n", F.lit(_MAX_COUNTED_LENGTH)))
    entry_counts = Counter({cut.above: 1 for cut in cuts})
    total_chars = 0
    for repeats, _, count, n_chars in by_length.agg(F.count("*"), F.sum("n")).collect():
        total_chars += n_chars
        for cut in cuts:
            entry_counts[cut.above] += count * estimate_key_count(
                cut, n_chars // count, repeats, slack
            )
    count = ceil(
        entry_counts.total() * ENTRY_DTYPE.itemsize / max(total_chars, MIN_PASS_BYTES)
    )
    entries_per_pass = entry_counts.total() / count

    def get_key_range(cut: Cut, pass_idx: int) -> range:
        offset = sum(
            size
            for length_class, size in entry_counts.items()
            if length_class < cut.above
        )
        bounds = (
            (n * entries_per_pass - offset) / entry_counts[cut.above]
            for n in (pass_idx, pass_idx + 1)
        )
        return range(*(round(256 * min(max(bound, 0), 1)) for bound in bounds))

    passes = (
        {cut: get_key_range(cut, n) for cut in cuts if get_key_range(cut, n)}
        for n in range(count)
    )
    return [key_ranges for key_ranges in passes if key_ranges], entries_per_pass


def _serialize_entries(
    batches: Iterator[pa.RecordBatch], shares: KeyRanges, slack: Fraction, routes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        columns = (to_numpy(chunk[name]) for name in ("node", "text", "n", "repeats"))
        entries = build_entries(*columns, shares, slack)
        partition_ids = entries["key"].astype(np.int64) * routes >> 32
        starts = _run_starts(partition_ids)
        offsets = (np.append(starts, len(entries)) * ENTRY_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.view(np.uint8))]
        payloads = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        yield pa.record_batch(
            {"route": partition_ids[starts].astype(np.int32), "entries": payloads}
        )


def build_entries(
    nodes: np.ndarray,
    texts: np.ndarray,
    sizes: np.ndarray,
    repeats: np.ndarray,
    shares: KeyRanges,
    slack: Fraction,
) -> np.ndarray:
    """Build the deduplicated entries of the given lines for one pass, sorted by key."""
    parts = [np.empty(0, np.uint8)]
    for cut, key_range in shares.items():
        in_range = (sizes >= cut.least) & (sizes <= cut.most)
        for mask, window in ((~repeats, cut.window), (repeats, cut.narrow_window)):
            if len(selected := np.flatnonzero(in_range & mask)):
                lines = CircularLines(texts[selected].tolist(), max(SEQUEL, window))
                keys = line_keys(lines, cut._replace(window=window), slack, key_range)
                parts.append(_as_entries(lines, nodes[selected], *keys).view(np.uint8))
    entries = np.concatenate(parts).view(ENTRY_DTYPE)
    fingerprints = hash_integers(entries["node"])
    for plane in entries["sequel"].T:
        fingerprints = hash_integers(fingerprints ^ plane.view(np.uint64))
    order = np.argsort(entries["key"].astype(np.uint64) << 32 | fingerprints >> 32)
    starts = _run_starts((fingerprints ^ entries["key"])[order])
    ends = entries["first"][order]
    distinct = entries.take(order[starts])
    duplicate_idx = np.delete(np.arange(len(order)), starts)
    distinct_idx = duplicate_idx - np.arange(len(duplicate_idx)) - 1
    np.minimum.at(distinct["first"], distinct_idx, ends[duplicate_idx])
    np.maximum.at(distinct["last"], distinct_idx, ends[duplicate_idx])
    return distinct


def _as_entries(
    lines: CircularLines,
    nodes: np.ndarray,
    line_idx: np.ndarray,
    hashes: np.ndarray,
    ends: np.ndarray,
    is_index_key: np.ndarray,
) -> np.ndarray:
    entries = np.empty(len(line_idx), ENTRY_DTYPE)
    entries["key"], entries["size"] = (
        hashes >> 32,
        2 * lines.sizes[line_idx] + is_index_key,
    )
    entries["first"], entries["last"], entries["node"] = ends, ends, nodes[line_idx]
    entries["sequel"] = extract_continuations(lines, lines.offsets[line_idx] + ends)
    return entries


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0)


def _split_buckets(
    batches: Iterator[pa.RecordBatch], slack: Fraction, edits: int, crowded_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate groups in a partition, without fully buffering skewed buckets."""
    buffer = bytearray()
    capacity = 2 * TASK_ENTRIES * ENTRY_DTYPE.itemsize
    hubs = {}
    for batch in batches:
        for payload in batch["entries"]:
            buffer += payload.as_buffer()
        if len(buffer) > capacity:
            buffer = bytearray(
                (yield from _emit_skewed_buckets(buffer, hubs, crowded_rows))
            )
            capacity = max(capacity, 2 * len(buffer))
    buffer = yield from _emit_skewed_buckets(buffer, hubs, crowded_rows)
    yield from iter_candidate_groups(np.frombuffer(buffer, ENTRY_DTYPE), slack, edits)


def _emit_skewed_buckets(
    buffer: bytearray, hubs: dict[int, int], crowded_rows: int
) -> Generator[pa.RecordBatch, None, bytes | bytearray]:
    """Yield the members of skewed buckets under their key's hub and return the other entries."""
    entries = np.frombuffer(buffer, ENTRY_DTYPE)
    keys = np.sort(entries["key"])
    skewed_keys = {
        *hubs,
        *np.unique(keys[crowded_rows:][keys[crowded_rows:] == keys[:-crowded_rows]]),
    }
    if not skewed_keys:
        return buffer
    is_skewed = np.isin(entries["key"], list(skewed_keys))
    members = entries[is_skewed]
    for key, rows in iter_group_indices(members["key"]):
        nodes = members["node"][rows]
        sizes = members["size"][rows] >> 1
        yield _make_members_batch(
            np.full(len(rows), hubs.setdefault(key, nodes.min())), nodes, sizes
        )
    return entries[~is_skewed].tobytes()


def _make_members_batch(
    hubs: np.ndarray, nodes: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"hub": hubs, "node": nodes, "size": sizes.astype(np.int32)})


def iter_candidate_groups(
    entries: np.ndarray, slack: Fraction, edits: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate groups as ``(hub, node, size)``. ``entries`` must hold complete buckets."""
    order = np.argsort(entries["key"].astype(np.uint64) << 32 | ~entries["size"])
    counts = np.diff(_run_starts(entries["key"][order]), append=len(order))
    order = order[np.repeat(counts > 1, counts)]
    offsets = lengths_to_offsets(counts[counts > 1])
    batch_starts = offsets[_run_starts(offsets[:-1] // _ROWS_AT_ONCE)]
    for start, stop in pairwise([*batch_starts, len(order)]):
        yield _find_bucket_components(entries.take(order[start:stop]), slack, edits)


def _find_bucket_components(
    entries: np.ndarray, slack: Fraction, edits: int
) -> pa.RecordBatch:
    """Find connected components in sorted buckets, linking the pairs that pass every filter."""
    keys, sizes, first, last, nodes, continuations = (
        entries[name].copy() for name in ENTRY_DTYPE.names
    )
    active = np.flatnonzero(sizes & 1)
    sizes = sizes.astype(int) >> 1
    starts = _run_starts(keys)
    sort_keys = (np.repeat(starts, np.diff(starts, append=len(keys))) << 32) - sizes
    labels = np.arange(len(keys))
    limits = allowed_edits(sizes, slack)
    n_checked = 0
    n_candidates = (
        np.searchsorted(sort_keys, sort_keys[active] + limits[active], "right")
        - active
        - 1
    )
    # Position filter: shifting a substring by s costs s edits before it and |length_diff - s| after
    # it, so its doubled offsets from the two lines' midpoints differ by at most the edit count.
    min_pos = 2 * first.astype(int) - sizes
    max_pos = 2 * last.astype(int) - sizes
    while True:
        run_ids = lengths_to_offsets(labels[1:] != labels[:-1])
        pending = (n_candidates > n_checked) & (
            run_ids[active + n_candidates] > run_ids[active]
        )
        if not pending.any():
            break
        active = active[pending]
        n_candidates = n_candidates[pending]
        step = max(1, _PAIRS_AT_ONCE // len(active))
        counts = np.minimum(n_candidates - n_checked, step)
        right = np.repeat(active + n_checked + 1, counts) + positions_within_runs(
            counts
        )
        n_checked = n_checked + step
        in_range = min_pos[right] <= np.repeat(max_pos[active] + limits[active], counts)
        in_range &= max_pos[right] >= np.repeat(
            min_pos[active] - limits[active], counts
        )
        in_range = np.flatnonzero(in_range)
        left = np.repeat(active, counts)[in_range]
        right = right[in_range]
        unlinked = (labels[left] != labels[right]) & (nodes[left] != nodes[right])
        left, right = left[unlinked], right[unlinked]
        pair = continuations.take(left, axis=0), continuations.take(right, axis=0)
        is_match = continuations_match(
            *pair, sizes[right], np.minimum(limits[left], edits)
        )
        labels = _union_components(labels, left[is_match], right[is_match])

    linked = np.flatnonzero(np.bincount(labels)[labels] > 1)
    hubs = nodes.copy()
    np.minimum.at(hubs, labels[linked], nodes[linked])
    return _make_members_batch(hubs[labels[linked]], nodes[linked], sizes[linked])


def _union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and label each row with the smallest row index in its component."""
    while (unlinked := labels[left] != labels[right]).any():
        roots = labels[left[unlinked]], labels[right[unlinked]]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels
