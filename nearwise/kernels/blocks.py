"""Search over a block of candidates: either one tile of an index or an entire small index."""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearwise.kernels.arrays import (
    to_contiguous_array,
    iter_group_indices,
    rank_within_groups,
    factorize_rows,
    to_lists,
    to_matrix,
    to_numpy,
)
from nearwise.kernels.centres import Centres, Router, Routes
from nearwise.kernels.metrics import Metric, squared_norms
from nearwise.kernels.scoring import (
    ExclusionFilter,
    Candidates,
    Scorer,
    TopKCollector,
    RangeCounter,
)
from nearwise.kernels.work import EARLIEST, LATEST, WorkColumns, get_optional_column

Collector = TopKCollector | RangeCounter


class CellProbes(NamedTuple):
    """Pairs of query row and cell slot to probe. Rows are in ascending order within each slot."""

    rows: np.ndarray
    slots: np.ndarray


def route_queries(router: Router, batch: pa.RecordBatch) -> Routes:
    """Compute the cells to probe for each query in a batch."""
    return router.routes(
        to_matrix(batch["vector"], router.centres.dim),
        get_optional_column(batch, WorkColumns.NPROBE),
    )


def build_block_layout(
    candidates: pa.Table, centres: Centres, metric: Metric
) -> pa.Table:
    """Sort the candidates and add the layout columns that ``Block`` expects.

    A *zone* is a cell, or a (group, cell) pair, stored as contiguous rows. Each is sorted by the
    duplicate rank ``_rivals``: the number of identical, always-valid vectors in the zone with a
    lower id. A top-k search can stop at the first candidate whose duplicate rank is ``k``.
    """
    candidates = candidates.sort_by(candidates.column_names[0])
    stored = metric.read(candidates[metric.stored], centres.dim)
    zones = centres.slots(to_numpy(candidates["cell"]))
    if WorkColumns.GROUP in candidates.column_names:
        group_codes = (
            to_contiguous_array(candidates[WorkColumns.GROUP])
            .dictionary_encode()
            .indices
        )
        zones = zones + len(centres) * to_numpy(group_codes).astype(np.int64)

    dedup_keys = factorize_rows(np.column_stack([zones, factorize_rows(stored)]))
    order = np.argsort(dedup_keys, kind="stable")
    always_valid = np.ones(len(dedup_keys), bool)
    if WorkColumns.SINCE in candidates.column_names:
        valid_from = to_numpy(candidates[WorkColumns.SINCE])
        valid_to = to_numpy(candidates[WorkColumns.UNTIL])
        always_valid = (valid_from == EARLIEST) & (valid_to == LATEST)
    prefix_sum = np.cumsum(always_valid[order]) - always_valid[order]
    dup_ranks = np.empty(len(dedup_keys), np.int64)
    dup_ranks[order] = (
        prefix_sum
        - prefix_sum[np.arange(len(dedup_keys)) - rank_within_groups(dedup_keys[order])]
    )

    layout = {
        "_zone": zones,
        "_rivals": dup_ranks,
        "_norm": squared_norms(metric.decode(stored)),
    }
    for name, values in layout.items():
        candidates = candidates.append_column(name, pa.array(values))
    return candidates.take(np.lexsort((dup_ranks, zones))).combine_chunks()


class Block:
    """Searchable candidates from ``build_block_layout``, reusable across query batches.

    With a router, each query probes the cells on its own route. Without one, the block is a tile:
    Spark has already co-located one zone's candidates with the queries that probe it.
    Passing explicit ``probes`` to a search overrides both behaviours.
    """

    def __init__(
        self,
        table: pa.Table,
        centres: Centres,
        metric: Metric,
        router: Router | None = None,
    ):
        self.table = table
        self.centres = centres
        self.router = router
        self.candidates = Candidates(
            to_contiguous_array(table.column(0)),
            metric.read(table[metric.stored], centres.dim),
            to_numpy(table["_norm"]),
            metric,
        )
        self.zones = to_numpy(table["_zone"])
        self.rivals = to_numpy(table["_rivals"])
        has_groups = WorkColumns.GROUP in table.column_names
        self.groups = pc.unique(table[WorkColumns.GROUP]) if has_groups else None

    def nearest(
        self, batch: pa.RecordBatch, fields: list[str], probes: CellProbes | None = None
    ) -> pa.ListArray:
        """Return each query's sorted hits as structs of candidate ``fields`` and metric value."""
        if probes or {WorkColumns.GROUP, WorkColumns.AT, WorkColumns.EXCLUDED} & set(
            batch.schema.names
        ):
            return self._nearest(batch, fields, probes)
        # Deduplicate queries by vector and search parameters so each is searched only once.
        vector_codes = factorize_rows(to_matrix(batch["vector"], self.centres.dim))
        params = [
            get_optional_column(batch, name)
            for name in (WorkColumns.K, WorkColumns.NPROBE, WorkColumns.BOUND)
        ]
        dedup_keys = factorize_rows(
            np.column_stack([vector_codes, *(x for x in params if x is not None)])
        )
        return self._nearest(
            batch.take(np.unique(dedup_keys, return_index=True)[1]), fields
        ).take(dedup_keys)

    def count_within(
        self,
        batch: pa.RecordBatch,
        limits: list[float],
        probes: CellProbes | None = None,
    ) -> list[np.ndarray]:
        """For each limit, count the candidates per query whose cost is at most that limit."""
        counter = RangeCounter(self._scorer(batch), limits)
        num_candidates = len(self.zones)
        dup_limits = np.full(batch.num_rows, num_candidates)
        if probes:
            self._visit_cells(counter, batch, probes, dup_limits)
        elif self.router is None:
            counter.scan(np.arange(batch.num_rows), slice(0, num_candidates))
        else:
            routes = route_queries(self.router, batch)
            zones, sizes = self._zones_along(routes, batch)
            within_bounds = routes.visits_within(
                sizes, np.full(batch.num_rows, max(limits))
            )
            self._visit(counter, zones, within_bounds, dup_limits)
        return list(counter.counts)

    def _nearest(
        self, batch: pa.RecordBatch, fields: list[str], probes: CellProbes | None = None
    ) -> pa.ListArray:
        k = to_numpy(batch[WorkColumns.K]).astype(np.int64)
        metric = self.candidates.metric
        if k.min() < 1:
            raise ValueError("k must be at least 1")
        # Maximum duplicates a query may need, rounded up to a power of two so queries share scans.
        dup_limits = k
        if WorkColumns.EXCLUDED in batch.schema.names:
            dup_limits = k + to_numpy(
                batch[WorkColumns.EXCLUDED].value_lengths().fill_null(0)
            )
        dup_limits = 2 ** np.ceil(np.log2(dup_limits)).astype(np.int64)
        collector = TopKCollector(
            self._scorer(batch),
            k,
            get_optional_column(batch, WorkColumns.BOUND),
            self._barred(batch),
        )
        if probes:
            self._visit_cells(collector, batch, probes, dup_limits)
        elif self.router is None:
            self._scan(collector, np.arange(len(k)), self.zones[0], dup_limits)
        else:
            routes = route_queries(self.router, batch)
            zones, sizes = self._zones_along(routes, batch)
            nearest_mask = routes.first_visits(sizes, k)
            self._visit(collector, zones, nearest_mask, dup_limits)
            collector.tighten()
            within_bounds = routes.visits_within(sizes, collector.bounds)
            self._visit(collector, zones, within_bounds & ~nearest_mask, dup_limits)

        hits = collector.best()
        columns = [
            to_contiguous_array(self.table[name]).take(hits.positions)
            for name in fields
        ]
        columns.append(pa.array(metric.sign * hits.costs))
        entries = pa.StructArray.from_arrays(columns, [*fields, metric.column])
        return to_lists(entries, np.bincount(hits.rows, minlength=len(k)))

    def _scorer(self, batch: pa.RecordBatch) -> Scorer:
        return Scorer(to_matrix(batch["vector"], self.centres.dim), self.candidates)

    def _first_zones(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the zone offset of each query's group, which is negative for unknown groups."""
        group_codes = np.zeros(batch.num_rows, np.int64)
        if self.groups is not None:
            group_codes += to_numpy(
                pc.index_in(batch[WorkColumns.GROUP], self.groups).fill_null(-1)
            )
        return group_codes * len(self.centres)

    def _zones_along(
        self, routes: Routes, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zone id and size for each cell on each route. Unknown groups have size 0."""
        offsets, inverse = np.unique(self._first_zones(batch), return_inverse=True)
        edges = np.searchsorted(
            self.zones, offsets[:, None] + np.arange(len(self.centres) + 1)
        )
        return (
            offsets[inverse, None] + routes.slots,
            np.diff(edges)[inverse[:, None], routes.slots],
        )

    def _visit(
        self,
        collector: Collector,
        zones: np.ndarray,
        mask: np.ndarray,
        dup_limits: np.ndarray,
    ) -> None:
        rows, probe_indices = np.nonzero(mask)
        for zone, indices in iter_group_indices(zones[rows, probe_indices]):
            self._scan(collector, rows[indices], zone, dup_limits)

    def _visit_cells(
        self,
        collector: Collector,
        batch: pa.RecordBatch,
        probes: CellProbes,
        dup_limits: np.ndarray,
    ) -> None:
        zones = self._first_zones(batch)[probes.rows] + probes.slots
        rows = probes.rows[zones >= 0]
        for zone, indices in iter_group_indices(zones[zones >= 0]):
            self._scan(collector, rows[indices], zone, dup_limits)

    def _scan(
        self, collector: Collector, rows: np.ndarray, zone: int, dup_limits: np.ndarray
    ) -> None:
        """Scan the zone's candidates whose duplicate rank is below each query's limit."""
        start, stop = np.searchsorted(self.zones, [zone, zone + 1])
        for length, indices in iter_group_indices(
            np.searchsorted(self.rivals[start:stop], dup_limits[rows])
        ):
            collector.scan(rows[indices], slice(start, start + length))

    def _barred(self, batch: pa.RecordBatch) -> ExclusionFilter | None:
        filters = []
        if WorkColumns.AT in batch.schema.names:
            filters.append(_make_period_filter(batch, self.table))
        if WorkColumns.EXCLUDED in batch.schema.names:
            filters.append(
                _make_exclusion_filter(batch[WorkColumns.EXCLUDED], self.candidates.ids)
            )
        if not filters:
            return None
        return lambda rows, span: reduce(
            np.logical_or, (fn(rows, span) for fn in filters)
        )


def _make_period_filter(
    queries: pa.RecordBatch, candidates: pa.Table
) -> ExclusionFilter:
    as_of = to_numpy(queries[WorkColumns.AT])[:, None]
    valid_from = to_numpy(candidates[WorkColumns.SINCE])
    valid_to = to_numpy(candidates[WorkColumns.UNTIL])
    return lambda rows, span: (as_of[rows] < valid_from[span]) | (
        as_of[rows] >= valid_to[span]
    )


def _make_exclusion_filter(
    excluded: pa.ListArray, candidate_ids: pa.Array
) -> ExclusionFilter:
    """Build a filter for each query's excluded ids. Ids are dictionary-encoded for comparison."""
    distinct_ids = pc.unique(excluded.flatten())
    excluded_codes = to_numpy(pc.index_in(excluded.flatten(), distinct_ids))
    excluded_rows = to_numpy(pc.list_parent_indices(excluded))
    candidate_codes = to_numpy(pc.index_in(candidate_ids, distinct_ids).fill_null(-1))

    def is_excluded(rows: np.ndarray, span: slice) -> np.ndarray:
        codes, columns = np.unique(candidate_codes[span], return_inverse=True)
        exclusion_slice = slice(
            *np.searchsorted(excluded_rows, [rows[0], rows[-1] + 1])
        )
        row = excluded_rows[exclusion_slice]
        code = excluded_codes[exclusion_slice]
        matches = np.isin(row, rows) & np.isin(code, codes)
        mask = np.zeros((len(rows), len(codes)), bool)
        mask[
            np.searchsorted(rows, row[matches]), np.searchsorted(codes, code[matches])
        ] = True
        return mask.take(columns, axis=1)

    return is_excluded
