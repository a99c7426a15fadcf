"""Estimate how many cells each query must probe to reach a target recall, without a trial search.

One pass over the index measures how each cell's members are distributed around its centre. This
gives the mean and variance of the costs from any query to the members of each cell. Assuming a
bell-shaped cost distribution yields the query's k-th best cost, and from that the expected number
of true neighbors per cell. The query probes its nearest cells until they cover the target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.kernels.arrays import safe_divide, sum_by_key, to_numpy
from nearwise.kernels.metrics import (
    InnerProduct,
    approx_squared_distances,
    squared_norms,
)
from nearwise.operators.cells import with_cell_columns
from nearwise.operators.index import IvfIndex
from nearwise.operators.tasks import reduce_summaries, repartition_if_small

BISECTIONS = 16


@dataclass(frozen=True, eq=False)
class Scatter:
    """Dispersion statistics of the indexed vectors around their cell centres."""

    centres: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray
    """Mean squared distance to the centre, per cell."""
    wobbles: np.ndarray
    """Variance of the squared distances to the centre, per cell."""
    shape: np.ndarray
    """Matrix square root of the covariance of the normalized residuals."""

    def probes(
        self, points: np.ndarray, k: int, recall: float, is_inner_product: bool
    ) -> np.ndarray:
        """Estimate the minimum probes per point to cover ``k`` candidates and reach ``recall``."""
        if is_inner_product:
            means = centre_costs = -points @ self.centres.T
            variances = squared_norms(points @ self.shape)[:, None] * self.spreads
        else:
            centre_costs = approx_squared_distances(points, self.centres)
            projected_distances = approx_squared_distances(
                points @ self.shape, self.centres @ self.shape
            )
            means, variances = (
                centre_costs + self.spreads,
                4 * self.spreads * projected_distances + self.wobbles,
            )
            # Distances are skewed, so model them as log-normal.
            variances = np.log1p(safe_divide(variances, means**2, 0.0))
            means = np.log(means + 1e-100) - variances / 2
        order = np.argsort(centre_costs, axis=1, kind="stable")
        means, variances = (
            np.take_along_axis(x, order, axis=1) for x in (means, variances)
        )
        sizes = self.sizes[order]
        stddevs = np.sqrt(variances) + 1e-9 * np.abs(means) + 1e-150
        is_required = sizes.cumsum(axis=1) - sizes < k

        def estimate_counts_below(costs: np.ndarray) -> np.ndarray:
            """Estimate how many members of each cell fall below each query's cost threshold.

            Inner products are heavy-tailed; for distances, the cubic term approximates normal tails.
            """
            z = np.clip((costs[:, None] - means) / stddevs, -20, 20)
            return sizes * (
                0.5
                + 0.5
                * np.tanh(0.8 * (z if is_inner_product else z + 0.045 * z * z * z))
            )

        low = np.min(means - 8 * stddevs, axis=1, where=is_required, initial=np.inf)
        high = np.max(means + 8 * stddevs, axis=1, where=is_required, initial=-np.inf)
        for _ in range(BISECTIONS):
            middle = (low + high) / 2
            reaches_k = estimate_counts_below(middle).sum(axis=1) >= k
            low = np.where(reaches_k, low, middle)
            high = np.where(reaches_k, middle, high)
        cumulative_hits = estimate_counts_below(high).cumsum(axis=1)
        return np.maximum(
            1 + (cumulative_hits < recall * cumulative_hits[:, -1:]).sum(axis=1),
            is_required.sum(axis=1),
        )


def measure_scatter(index: IvfIndex) -> Scatter:
    """Compute dispersion statistics over all vectors in the index."""
    centres = index.centres
    metric = index.metric
    dim = index.centres.dim

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            slots = centres.slots(to_numpy(batch["cell"]))
            residuals = metric.candidate_points(batch, dim) - centres.vectors[slots]
            squared_distances = squared_norms(residuals)[:, None]
            power_sums = sum_by_key(
                slots, squared_distances ** np.arange(3), len(centres)
            )
            yield np.append(
                residuals.T @ safe_divide(residuals, squared_distances, 0.0), power_sums
            )

    members_df = index.lists.select(metric.stored, "cell")
    sums = reduce_summaries(
        members_df, compute_partial_sums, (dim * dim + 3 * len(centres),)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(sums[: dim * dim].reshape(dim, dim))
    covariance_sqrt = eigenvectors * np.sqrt(
        safe_divide(np.maximum(eigenvalues, 0), eigenvalues.sum(), 0.0)
    )
    sizes, *power_sums = sums[dim * dim :].reshape(-1, 3).T
    means, second_moments = (
        safe_divide(power_sum, sizes, 0.0) for power_sum in power_sums
    )
    return Scatter(
        centres.vectors,
        sizes,
        means,
        np.maximum(second_moments - means**2, 0),
        covariance_sqrt,
    )


def search_at_recall(
    index: IvfIndex, queries_df: DataFrame, k: int, recall: float, **options
) -> DataFrame:
    """Run ``search_lists`` with enough probes to fill each list at an expected ``recall``."""
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
    if not index.row_count or recall == 1:
        return index.search_lists(queries_df, k, None, **options)
    scatter = measure_scatter(index)
    centres = index.centres
    metric = index.metric
    is_inner_product = isinstance(metric.for_centres(), InnerProduct)

    def estimate_probes(batch: pa.RecordBatch) -> list:
        points = metric.query_points(batch, centres.dim)
        probe_counts = scatter.probes(points, k, recall, is_inner_product)
        # Rounding may cause the estimate and the search to order equidistant cells differently.
        slots, _ = centres.nearest(
            points, 2 * int(probe_counts.max()), metric.for_centres()
        )
        reaches_k = scatter.sizes[slots].cumsum(axis=1) >= k
        min_probes = np.where(
            reaches_k[:, -1], 1 + reaches_k.argmax(axis=1), len(centres)
        )
        return [np.maximum(probe_counts, min_probes).astype(np.int32)]

    planned_df = with_cell_columns(
        repartition_if_small(queries_df),
        centres,
        "_probes int",
        estimate_probes,
        len(centres),
    )
    return index.search_lists(planned_df, k, F.col("_probes"), **options).drop(
        "_probes"
    )
