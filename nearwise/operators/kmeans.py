"""Distributed k-means.

Each iteration is one pass over all rows. Tasks pre-aggregate their rows per cell, so the amount of
data shuffled and collected depends on the number of cells rather than the number of rows,
regardless of skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearwise.config import MAX_CELLS, SEED, require_positive
from nearwise.kernels.arrays import safe_divide, sum_by_key
from nearwise.kernels.centres import Centres
from nearwise.kernels.metrics import SQUARED_L2, Metric
from nearwise.operators.seeding import seed_centres
from nearwise.operators.tasks import reduce_summaries
from nearwise.operators.vectors import StagedTable, stage_table

TOLERANCE = 0.005


@dataclass(frozen=True, eq=False)
class Iteration:
    """The result of one k-means assignment and update step."""

    start: Centres
    """The centres that the rows were assigned to."""
    moved: Centres
    """The updated centres: each cell's mean, or its previous centre if the cell is empty."""
    counts: np.ndarray
    distances: np.ndarray
    """Per-cell sum of distances from the rows to their centre in ``start``."""
    reassigned: int
    """Number of rows that changed cell, or the total if no previous centres were given."""

    @property
    def objective(self) -> float:
        return float(self.distances.sum())

    def is_settled(self, tolerance: float) -> bool:
        """Check whether the mean squared shift is within ``tolerance`` times median cell variance.

        The objective is a poor convergence criterion, since a single outlier can dominate it.
        """
        has_variance = self.distances > 0
        if not has_variance.any():
            return True
        median_variance = np.median(
            self.distances[has_variance] / self.counts[has_variance]
        )
        squared_shifts = np.square(self.moved.vectors - self.start.vectors).sum(axis=1)
        return (
            np.average(squared_shifts, weights=self.counts)
            <= tolerance * median_variance
        )


def run_lloyd_iteration(
    table: DataFrame,
    centres: Centres,
    prev_centres: Centres | None = None,
    metric: Metric = SQUARED_L2,
) -> Iteration:
    """Run one iteration of Lloyd's algorithm over a vector table."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            points = metric.candidate_points(batch, centres.dim)
            slots, distances = centres.nearest(points)
            ones = np.ones(slots.shape)
            reassigned = (
                ones
                if prev_centres is None
                else prev_centres.nearest(points)[0] != slots
            )
            values = np.hstack([ones, distances, reassigned, points])
            yield sum_by_key(slots[:, 0], values, len(centres))

    sums = np.zeros((len(centres), 3 + centres.dim))
    if len(centres):
        sums = reduce_summaries(
            table.select(metric.stored), compute_partial_sums, sums.shape
        )
    counts, distances, reassigned, point_sums = np.split(sums, [1, 2, 3], axis=1)
    return Iteration(
        start=centres,
        moved=Centres(centres.cells, safe_divide(point_sums, counts, centres.vectors)),
        counts=counts[:, 0].astype(np.int64),
        distances=distances[:, 0],
        reassigned=int(reassigned.sum()),
    )


def refine_centroids(
    table: DataFrame | StagedTable, centres: Centres, iterations: int
) -> Iteration:
    """Run a fixed number of iterations from the given centres and return the last result.

    Stops early once no rows are reassigned, since further iterations would give the same result.
    """
    require_positive(iterations=iterations)
    df = stage_table(table).frame
    result = run_lloyd_iteration(df, centres)
    for _ in range(iterations - 1):
        if result.reassigned == 0:
            break
        result = run_lloyd_iteration(df, result.moved, result.start)
    return result


def train_centroids(
    table: DataFrame | StagedTable,
    nlist: int,
    iterations: int = 10,
    seed: int = SEED,
    metric: Metric = SQUARED_L2,
    tolerance: float = TOLERANCE,
) -> Centres:
    """Train ``nlist`` centres on a vector table, or one per row if it has fewer rows.

    Both the seeding and the iterations, which stop on convergence, read all rows. The result is
    independent of the table's partitioning, apart from floating-point rounding in the sums.
    """
    require_positive(nlist=nlist, iterations=iterations)
    if nlist > MAX_CELLS:
        raise ValueError(f"an index may have at most {MAX_CELLS} cells")
    staged = stage_table(table)
    if staged.rows == 0:
        return Centres.numbered(np.empty((0, 0)))
    dim = staged.dim
    num_centres = min(nlist, staged.rows)
    (seeds,) = seed_centres(
        staged.frame,
        metric.stored,
        lambda batch: [metric.candidate_points(batch, dim)],
        num_centres,
        seed,
    )
    return settle_centroids(
        staged.frame, Centres.numbered(seeds), iterations, metric, tolerance
    )


def settle_centroids(
    table: DataFrame,
    centres: Centres,
    iterations: int = 10,
    metric: Metric = SQUARED_L2,
    tolerance: float = TOLERANCE,
) -> Centres:
    """Refine the given centres until they converge, for at most ``iterations`` passes."""
    for _ in range(iterations):
        result = run_lloyd_iteration(table, centres, metric=metric)
        centres = result.moved
        if result.is_settled(tolerance):
            break
    return centres
