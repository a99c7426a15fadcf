"""Index centroids and routing of queries to the cells they need to probe."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nearwise.kernels.arrays import iter_group_indices
from nearwise.kernels.metrics import (
    SQUARED_L2,
    Metric,
    approx_squared_distances,
    squared_norms,
)
from nearwise.kernels.scoring import Candidates, Scorer, TopKCollector

# Tolerance, relative to the squared norms, that loosens geometric bounds to absorb rounding error.
BOUND_TOLERANCE = 1e-10


@dataclass(frozen=True, eq=False)
class Centres:
    """The centroids of an index: ascending cell ids and one float64 vector per cell.

    A centroid's *slot* is its position in these arrays.
    """

    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def numbered(cls, vectors: np.ndarray) -> "Centres":
        """Create centroids with sequential cell ids starting at 0."""
        return cls(
            np.arange(len(vectors), dtype=np.int64), np.asarray(vectors, np.float64)
        )

    def __len__(self) -> int:
        return len(self.cells)

    @property
    def dim(self) -> int:
        return self.vectors.shape[1]

    def slots(self, cells: np.ndarray) -> np.ndarray:
        """Return the slots of the given cell ids."""
        return np.searchsorted(self.cells, cells)

    def nearest(
        self, points: np.ndarray, k: int = 1, metric: Metric = SQUARED_L2
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return slots and exact costs of each point's nearest centroids, ties broken by cell id."""
        k = min(k, len(self))
        norms = squared_norms(self.vectors)
        candidates = Candidates(pa.array(self.cells), self.vectors, norms, metric)
        collector = TopKCollector(Scorer(points, candidates), np.full(len(points), k))
        collector.scan(np.arange(len(points)), slice(0, len(self)))
        hits = collector.best()
        return hits.positions.reshape(len(points), k), hits.costs.reshape(
            len(points), k
        )

    def places(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        slots: np.ndarray,
        metric: Metric = SQUARED_L2,
    ) -> np.ndarray:
        """Return each slot's zero-based rank in the ``nearest`` ordering for its row's point.

        The search depth for a point grows only until all of its requested slots are found.
        """
        ranks, k = np.full(len(rows), -1), 16
        while len(missing := np.flatnonzero(ranks < 0)):
            pending_rows = np.flatnonzero(np.bincount(rows[missing]))
            nearest_slots, _ = self.nearest(points[pending_rows], k, metric)
            rank_lookup = np.full((len(points), len(self)), -1, np.int32)
            rank_lookup[pending_rows[:, None], nearest_slots] = np.arange(
                nearest_slots.shape[1]
            )
            ranks[missing], k = rank_lookup[rows[missing], slots[missing]], 4 * k
        return ranks

    def clearances(self, points: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Compute the minimum margins between points and their cell boundaries.

        Entry ``[h, j]`` is the minimum, over points in slot ``j``, of the squared distance to
        centroid ``h`` minus that to their own centroid. It is infinite if slot ``j`` is empty.
        """
        margins = np.full((len(self), len(self)), np.inf)
        norms = squared_norms(self.vectors)
        for slot, members in iter_group_indices(slots):
            distances = approx_squared_distances(points[members], self.vectors)
            error = BOUND_TOLERANCE * (
                squared_norms(points[members]).max() + norms + norms[slot]
            )
            margins[:, slot] = (distances - distances[:, [slot]]).min(axis=0) - error
        return margins


class Routes(NamedTuple):
    """Cells in probe order, with one row per query."""

    slots: np.ndarray
    allowed: np.ndarray
    """Whether the cell is within the query's ``nprobe`` limit."""
    floors: np.ndarray
    """Lower bound on the cost of any candidate in the cell."""

    def first_visits(self, sizes: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Return a mask of the nearest cells that together contain ``k`` candidates."""
        return (
            self.allowed & (sizes > 0) & (np.cumsum(sizes, axis=1) - sizes < k[:, None])
        )

    def visits_within(self, sizes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the cells that may contain a candidate with cost at most ``bounds``."""
        return self.allowed & (sizes > 0) & (self.floors <= bounds[:, None])


@dataclass(frozen=True, eq=False)
class Router:
    """Computes each query's probe order and a lower bound on the cost in each cell.

    A cell's points lie beyond the hyperplane bisecting its centroid and any other by at least
    their margin (``clearances``), which bounds their distance to a query on the other side. See
    Ramaswamy and Rose, "Adaptive Cluster Distance Bounding for High-Dimensional Indexing" (2011).
    """

    centres: Centres
    metric: Metric
    clearances: np.ndarray | None = None

    def routes(self, queries: np.ndarray, nprobe: np.ndarray | None = None) -> Routes:
        """Compute routes for a batch of queries, covering all cells if ``nprobe`` is omitted."""
        points = self.metric.place(queries)
        vectors = self.centres.vectors
        if nprobe is None:
            distances = approx_squared_distances(points, vectors)
            slots = np.argsort(distances, axis=1)
            allowed = np.ones(slots.shape, bool)
            distances = np.take_along_axis(distances, slots, axis=1)
            centre_dists = approx_squared_distances(vectors[slots[:, 0]], vectors)
            centre_dists = np.take_along_axis(centre_dists, slots, axis=1)
        else:
            centre_metric = self.metric.for_centres()
            slots, distances = self.centres.nearest(
                points, int(nprobe.max()), centre_metric
            )
            allowed = np.arange(slots.shape[1]) < nprobe[:, None]
            nearest = vectors[slots[:, 0]]
            centre_dists = np.column_stack(
                [squared_norms(vectors[s] - nearest) for s in slots.T]
            )

        top_slots = slots[:, :1]
        norms = squared_norms(vectors)
        error = BOUND_TOLERANCE * (
            squared_norms(points)[:, None] + norms[top_slots] + norms[slots]
        )
        margins = distances - distances[:, :1] - error
        if self.clearances is not None:
            margins += self.clearances[top_slots, slots]
        min_dists = np.divide(
            margins**2, 4.0 * centre_dists, out=np.zeros(slots.shape), where=margins > 0
        )
        return Routes(slots, allowed, self.metric.least_cost(min_dists))
