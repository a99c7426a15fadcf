"""Band search: hold a set of queries (a band) in one task while streaming index blocks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from nearwise.kernels.arrays import iter_slices, to_lists, to_numpy
from nearwise.kernels.blocks import Block, CellProbes, route_queries
from nearwise.kernels.centres import Router
from nearwise.kernels.metrics import Metric
from nearwise.kernels.scoring import Hits, select_top_k_hits
from nearwise.kernels.work import MAX_BATCH_LISTS, WorkColumns, split_batches

# Scan modes: probe all cells on each query's route, only the nearest ones, or only the rest.
ALL_CELLS, NEAREST_CELLS, OTHER_CELLS = range(3)

CellScans = Iterable[tuple[int, pa.Table]]
"""Pairs of scan mode and ``build_block_layout`` output. Their order only affects performance."""


class BoundedQueries:
    """Queries with per-query cost upper bounds for pruning. ``sizes`` holds the cell sizes."""

    def __init__(self, queries: pa.RecordBatch, router: Router, sizes: np.ndarray):
        self.queries = queries
        self.router = router
        self.sizes = sizes
        self.bounds = np.full(len(queries), np.inf)

    def nearest(
        self, scans: CellScans, fields: list[str]
    ) -> Iterator[tuple[slice, list]]:
        """Yield query slices with their neighbour lists, in the format of ``Block.nearest``."""
        k = to_numpy(self.queries[WorkColumns.K])
        chunks = [*iter_slices(0, len(self.queries), MAX_BATCH_LISTS)]
        collectors = [
            _TopKHits(k[chunk], self.bounds[chunk], self.router.metric)
            for chunk in chunks
        ]
        for block, rows, batch, probes in self._meetings(scans):
            hit_lists = block.nearest(batch, fields, probes)
            for chunk, collector in zip(chunks, collectors):
                start, stop = np.searchsorted(rows, [chunk.start, chunk.stop])
                collector.offer(rows[start:stop] - chunk.start, hit_lists[start:stop])
        for chunk in chunks:
            yield chunk, [collectors.pop(0).lists()]

    def count_within(
        self, scans: CellScans, limits: list[float]
    ) -> Iterator[tuple[slice, list]]:
        """Yield one slice covering all queries, with their candidate counts within each limit."""
        self.bounds[:] = max(limits)
        counts = np.zeros((len(limits), len(self.queries)), np.int64)
        for block, rows, batch, probes in self._meetings(scans):
            counts[:, rows] += block.count_within(batch, limits, probes)
        yield slice(0, len(self.queries)), list(counts)

    def _meetings(
        self, scans: CellScans
    ) -> Iterator[tuple[Block, np.ndarray, pa.RecordBatch, CellProbes]]:
        """Yield ``(block, rows, batch, probes)`` for each batch of queries that probes a block."""
        search_cols = {
            "vector",
            WorkColumns.K,
            WorkColumns.GROUP,
            WorkColumns.AT,
            WorkColumns.EXCLUDED,
        }
        queries = self.queries.select([*search_cols & {*self.queries.schema.names}])
        planned_mode = None
        for scan_mode, block_table in scans:
            if scan_mode != planned_mode:
                planned_mode, plans = scan_mode, [*self._plans(scan_mode)]
            block = Block(block_table, self.router.centres, self.router.metric)
            cells = np.unique(block.zones % len(self.sizes))
            rows, slots = map(
                np.concatenate, zip(*(x.visits(cells, self.bounds) for x in plans))
            )
            query_rows, inverse = np.unique(rows, return_inverse=True)
            bounds = pa.array(self.bounds[query_rows])
            start = 0
            for batch in split_batches(
                [queries.take(query_rows).append_column(WorkColumns.BOUND, bounds)]
            ):
                in_batch = (inverse >= start) & (inverse < start + len(batch))
                probes = CellProbes(inverse[in_batch] - start, slots[in_batch])
                yield block, query_rows[start : start + len(batch)], batch, probes
                start += len(batch)

    def _plans(self, scan_mode: int) -> Iterator["_Plan"]:
        start = 0
        for batch in split_batches([self.queries], len(self.sizes)):
            routes = route_queries(self.router, batch)
            sizes = self.sizes[routes.slots]
            mask = routes.visits_within(sizes, self.bounds[start : start + len(batch)])
            if scan_mode != ALL_CELLS:
                nearest_mask = routes.first_visits(
                    sizes, to_numpy(batch[WorkColumns.K])
                )
                mask &= nearest_mask if scan_mode == NEAREST_CELLS else ~nearest_mask
            yield _Plan(
                start, np.nonzero(mask)[0], routes.slots[mask], routes.floors[mask]
            )
            start += len(batch)


class _Plan:
    """Compact probe plan, sorted by cell, for the query batch at row offset ``start``."""

    def __init__(
        self, start: int, rows: np.ndarray, slots: np.ndarray, lower_bounds: np.ndarray
    ):
        rows, slots = (
            x.astype(np.min_scalar_type(x.max(initial=0))) for x in (rows, slots)
        )
        order = np.argsort(slots, kind="stable")
        self.start, self.rows = start, rows[order]
        self.offsets = np.append(0, np.bincount(slots).cumsum())
        with np.errstate(over="ignore"):
            self.floors = np.nextafter(
                lower_bounds.astype(np.float16)[order], np.float16(-np.inf)
            )

    def visits(self, slots: np.ndarray, bounds: np.ndarray) -> CellProbes:
        """Return the probes of the given cells that can still find a hit within ``bounds``."""
        starts, stops = (self.offsets.take(x, mode="clip") for x in (slots, slots + 1))
        counts = stops - starts
        probe_indices = np.arange(counts.sum()) + np.repeat(
            stops - counts.cumsum(), counts
        )
        rows = self.rows[probe_indices].astype(np.intp) + self.start
        within_bounds = self.floors[probe_indices] <= bounds[rows]
        return CellProbes(rows[within_bounds], np.repeat(slots, counts)[within_bounds])


class _TopKHits:
    """Running top-k hits for a set of queries. Tightens their ``bounds`` in place."""

    def __init__(self, k: np.ndarray, bounds: np.ndarray, metric: Metric):
        self.k = k
        self.bounds = bounds
        self.metric = metric
        self.rows = []
        self.entries = []
        self.room = 1.5 * k.sum()

    def offer(self, rows: np.ndarray, hit_lists: pa.ListArray) -> None:
        """Add one block's sorted hit lists for the given query rows."""
        if len(entries := hit_lists.flatten()):
            lengths = to_numpy(hit_lists.value_lengths())
            has_k_hits = lengths == self.k[rows]
            kth_costs = self._costs(entries)[lengths.cumsum()[has_k_hits] - 1]
            self.bounds[rows[has_k_hits]] = np.minimum(
                self.bounds[rows[has_k_hits]], kth_costs
            )
            self.rows.append(np.repeat(rows.astype(np.int32), lengths))
            self.entries.append(entries)
            if sum(map(len, self.rows)) > self.room:
                self.offer(np.arange(len(self.k)), self.lists())

    def lists(self) -> pa.ListArray:
        """Return each query's top-k hits and clear the buffer."""
        if not self.rows:
            return to_lists(pa.nulls(0), np.zeros(len(self.k), int))
        rows = np.concatenate(self.rows)
        entries = pa.concat_arrays(self.entries)
        self.rows, self.entries = [], []
        hits = Hits(rows, np.arange(len(rows)), self._costs(entries))
        hits = select_top_k_hits(hits, self.k, entries.field(0))
        return to_lists(
            entries.take(hits.positions), np.bincount(hits.rows, minlength=len(self.k))
        )

    def _costs(self, entries: pa.StructArray) -> np.ndarray:
        return self.metric.sign * to_numpy(entries.field(self.metric.column))
