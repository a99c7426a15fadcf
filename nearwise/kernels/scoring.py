"""Exact top-k selection and radius counts for one batch of queries.

Pairs are prefiltered with matrix products, one cache-sized tile at a time. Exact costs are computed
only for pairs that could still affect the result, allowing for the products' rounding error.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearwise.kernels.arrays import rank_within_groups, iter_slices, sparse_flatnonzero
from nearwise.kernels.metrics import Metric, squared_norms

TILE_CANDIDATES = 2048
TILE_PAIRS = 1 << 19
EXACT_PAIRS = 500
# Range of squared norms for which single-precision products neither overflow nor underflow.
SINGLE_PRECISION_NORMS = (1e-20, 1e20)

ExclusionFilter = Callable[[np.ndarray, slice], np.ndarray]
"""Maps query rows and a candidate range to a mask of the pairs to exclude."""


class Candidates(NamedTuple):
    """In-memory candidates. Their ids are used to break ties."""

    ids: pa.Array
    stored: np.ndarray
    norms: np.ndarray
    metric: Metric


class Hits(NamedTuple):
    """Pairs of a query row and a candidate position, with their costs."""

    rows: np.ndarray
    positions: np.ndarray
    costs: np.ndarray

    def take(self, selection: np.ndarray) -> "Hits":
        return Hits(*(column[selection] for column in self))


def select_top_k_hits(hits: Hits, k: np.ndarray, ids: pa.Array) -> Hits:
    """Return the top ``k[row]`` hits for each row, ordered by row, cost and candidate id."""
    order = np.argsort(hits.costs)
    # NumPy uses radix sort for narrow integers, which is several times faster than a two-key sort.
    rows = hits.rows.astype(np.min_scalar_type(len(k)))
    hits = hits.take(order[np.argsort(rows[order], kind="stable")])
    is_tie = (hits.costs[1:] == hits.costs[:-1]) & (hits.rows[1:] == hits.rows[:-1])
    if is_tie.any():
        tied = np.flatnonzero(np.append(is_tie, False) | np.append(False, is_tie))
        run_ids = np.cumsum(np.append(True, ~is_tie)[tied])
        ties = pa.table({"run": run_ids, "id": ids.take(hits.positions[tied])})
        order = pc.sort_indices(
            ties, [("run", "ascending"), ("id", "ascending")]
        ).to_numpy()
        hits.positions[tied] = hits.positions[tied][order]
    return hits.take(rank_within_groups(hits.rows) < k[hits.rows])


def _kth_costs(hits: Hits, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows with at least ``k[row]`` hits and their k-th costs, rounded up to float32.

    Single precision lets a row and a cost be packed into one integer key, which is fast to sort.
    """

    def to_sortable(bits: np.ndarray) -> np.ndarray:
        return bits ^ ((bits >> 31) & 0x7FFFFFFF)

    with np.errstate(over="ignore"):
        keys = (hits.rows << 32) + to_sortable(
            hits.costs.astype(np.float32).view(np.int32)
        )
    keys.sort()
    counts = np.bincount(hits.rows, minlength=len(k))
    rows = np.flatnonzero((counts >= k) & (counts > 0))
    bits = keys[(np.cumsum(counts) - counts + k - 1)[rows]] - (rows << 32)
    costs = np.nextafter(to_sortable(bits.astype(np.int32)).view(np.float32), np.inf)
    return rows, costs.astype(np.float64)


class Scorer:
    """Computes estimated and exact costs between a batch of queries and a set of candidates."""

    def __init__(self, queries: np.ndarray, candidates: Candidates):
        self.candidates = candidates
        self.metric = candidates.metric
        self.queries = queries.astype(np.float64, copy=False)
        self.norms = squared_norms(self.queries)
        self.prepared, self.addends = self.metric.prepare(self.queries)
        self.top_norm = candidates.norms.max(initial=0.0)
        low, high = SINGLE_PRECISION_NORMS
        norms = np.concatenate([self.norms, candidates.norms])
        out_of_range = (norms > high) | ((norms < low) & (norms > 0))
        self.precision = np.finfo(np.float64 if out_of_range.any() else np.float32)

    def estimates(
        self, rows: np.ndarray, span: slice
    ) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Yield tiles covering ``rows`` by ``span``, each with its matrix of estimates."""
        size = span.stop - span.start
        width = -(-size // max(size // TILE_CANDIDATES, 1))
        for tile in iter_slices(span.start, span.stop, width):
            vectors = self.metric.decode(self.candidates.stored[tile])
            for chunk in iter_slices(0, len(rows), TILE_PAIRS // len(vectors)):
                operands = (
                    self.prepared[rows[chunk]],
                    vectors,
                    self.candidates.norms[tile],
                )
                operands = (
                    x.astype(self.precision.dtype, copy=False) for x in operands
                )
                yield rows[chunk], tile, self.metric.estimate(*operands)

    def slack(self, rows: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Return the rounding error bound for the estimates of ``rows`` near ``costs``."""
        num_roundings = self.queries.shape[1] + 8
        scale = self.metric.error_scale(self.norms[rows], costs, self.top_norm)
        return num_roundings * float(self.precision.eps) * scale

    def within(
        self, rows: np.ndarray, estimates: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the finite estimates whose cost is at most their row's limit."""
        limits = np.clip(
            limits - self.addends[rows], self.precision.min, self.precision.max
        )
        return estimates <= limits.astype(estimates.dtype)[:, None]

    def exact(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the exact costs of the given pairs."""
        costs = np.empty(len(rows))
        for chunk in iter_slices(0, len(rows), EXACT_PAIRS):
            vectors = self.metric.decode(
                self.candidates.stored.take(positions[chunk], axis=0)
            )
            costs[chunk] = self.metric.exact(
                self.queries.take(rows[chunk], axis=0), vectors
            )
        return costs


class TopKCollector:
    """Collects the candidates that may still be in each query's top ``k``.

    ``bounds`` holds an upper bound on each query's k-th best cost, which tightens as more
    candidates are scanned. The buffer never grows beyond a small multiple of ``k`` per query.
    """

    def __init__(
        self,
        scorer: Scorer,
        k: np.ndarray,
        bounds: np.ndarray | None = None,
        exclusion_filter: ExclusionFilter | None = None,
    ):
        self.scorer = scorer
        self.k = np.minimum(k, len(scorer.candidates.ids))
        self.bounds = np.full(len(k), np.inf) if bounds is None else bounds.copy()
        self.barred = exclusion_filter
        self._places = int(self.k.sum())
        self._keep(Hits(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0)))

    def scan(self, rows: np.ndarray, span: slice) -> None:
        """Scan the candidates in ``span`` and collect hits for the queries in ``rows``."""
        for tile_rows, tile, estimates in self.scorer.estimates(rows, span):
            if self.barred:
                estimates[self.barred(tile_rows, tile)] = np.inf
            unbounded = np.isinf(self.bounds[tile_rows]).all()
            pairs = None if unbounded else self._passing(tile_rows, estimates)
            if unbounded or len(pairs) > 1.5 * self.k[tile_rows].sum():
                self._bound_by_slab(tile_rows, estimates)
                pairs = self._passing(tile_rows, estimates)
            row = pairs // estimates.shape[1]
            col = pairs - row * estimates.shape[1]
            costs = estimates.ravel()[pairs] + self.scorer.addends[tile_rows][row]
            self._found.append(Hits(tile_rows[row], col + tile.start, costs))
            self._size += len(pairs)
            if self._size > 3 * self._places + TILE_PAIRS:
                self.tighten()

    def tighten(self) -> None:
        """Tighten the bounds using the collected hits, and prune hits that exceed them."""
        hits = Hits(*map(np.concatenate, zip(*self._found)))
        self._lower(*_kth_costs(hits, self.k))
        limits = self._limits(np.arange(len(self.k)))
        self._keep(hits.take(np.flatnonzero(hits.costs <= limits[hits.rows])))
        if self._size > 2 * self._places + TILE_PAIRS // 2:
            # The estimates are too close to separate: prune by exact cost and switch to float64.
            self._keep(self._exact_best())
            self.scorer.precision = np.finfo(np.float64)

    def best(self) -> Hits:
        """Return each query's top-k hits with exact costs, ordered by row, cost and id."""
        self.tighten()
        return self._exact_best()

    def _exact_best(self) -> Hits:
        rows, positions, _ = self._found[0]
        hits = Hits(rows, positions, self.scorer.exact(rows, positions))
        return select_top_k_hits(hits, self.k, self.scorer.candidates.ids)

    def _keep(self, hits: Hits) -> None:
        self._found = [hits]
        self._size = len(hits.rows)

    def _limits(self, rows: np.ndarray) -> np.ndarray:
        return self.bounds[rows] + self.scorer.slack(rows, self.bounds[rows])

    def _passing(self, rows: np.ndarray, estimates: np.ndarray) -> np.ndarray:
        return sparse_flatnonzero(
            self.scorer.within(rows, estimates, self._limits(rows))
        )

    def _lower(self, rows: np.ndarray, kth_estimates: np.ndarray) -> None:
        bounds = kth_estimates + self.scorer.slack(rows, kth_estimates)
        self.bounds[rows] = np.minimum(self.bounds[rows], bounds)

    def _bound_by_slab(self, rows: np.ndarray, estimates: np.ndarray) -> None:
        k_per_row = self.k[rows]
        for k in np.unique(k_per_row[k_per_row <= estimates.shape[1]]):
            group_estimates = estimates[k_per_row == k]
            group_estimates.partition(k - 1, axis=1)
            group_rows = rows[k_per_row == k]
            self._lower(
                group_rows, group_estimates[:, k - 1] + self.scorer.addends[group_rows]
            )


class RangeCounter:
    """Computes exact per-query counts of the candidates at or below each cost limit."""

    def __init__(self, scorer: Scorer, limits: list[float]):
        self.scorer = scorer
        self.limits = limits
        self.counts = np.zeros((len(limits), len(scorer.queries)), np.int64)

    def scan(self, rows: np.ndarray, span: slice) -> None:
        """Count the candidates in ``span`` for the queries in ``rows``."""
        for tile_rows, tile, estimates in self.scorer.estimates(rows, span):
            for counts, limit in zip(self.counts, self.limits):
                tolerance = self.scorer.slack(tile_rows, np.full(len(tile_rows), limit))
                in_range = self.scorer.within(tile_rows, estimates, limit - tolerance)
                borderline = (
                    self.scorer.within(tile_rows, estimates, limit + tolerance)
                    ^ in_range
                )
                row, col = np.divmod(sparse_flatnonzero(borderline), estimates.shape[1])
                in_range[row, col] = (
                    self.scorer.exact(tile_rows[row], col + tile.start) <= limit
                )
                counts[tile_rows] += in_range.sum(axis=1, dtype=np.uint16)
