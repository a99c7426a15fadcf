"""Centroid initialization from weighted candidates that represent the full dataset."""

import numpy as np

from nearwise.kernels.arrays import safe_divide, iter_slices, sum_by_key
from nearwise.kernels.metrics import squared_norms

CHUNK_PAIRS = 1 << 18
SEEDING_STEPS = 50
MERGING_STEPS = 4


def approx_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and squared distance. Rounding may decide near ties."""
    nearest = np.empty(len(points), np.intp)
    min_dists = np.empty(len(points))
    scaled_centres = -2.0 * centres.T
    norms = squared_norms(centres)
    for chunk in iter_slices(0, len(points), CHUNK_PAIRS // len(centres)):
        partial_dists = points[chunk] @ scaled_centres
        partial_dists += norms
        nearest[chunk] = partial_dists.argmin(axis=1)
        min_dists[chunk] = partial_dists[np.arange(len(partial_dists)), nearest[chunk]]
    return nearest, np.maximum(min_dists + squared_norms(points), 0.0)


def recluster(
    points: np.ndarray, weights: np.ndarray, num_centres: int, seed: int
) -> np.ndarray:
    """Cluster weighted points into ``num_centres`` centroids, repeating points if there are too few.

    Seeds are sampled in proportion to their weighted squared distance from the existing seeds
    (k-means++), in batches when many are needed, then refined with weighted Lloyd iterations.
    """
    if len(points) <= num_centres:
        return points[np.arange(num_centres) % len(points)]
    rng = np.random.default_rng(seed)
    selected = np.empty(0, np.intp)
    min_dists = np.ones(len(points))
    for batch in iter_slices(0, num_centres, -(-num_centres // SEEDING_STEPS)):
        priorities = weights * min_dists / rng.exponential(size=len(points))
        priorities[selected] = -1.0
        batch_size = batch.stop - batch.start
        sampled = np.sort(np.argpartition(priorities, -batch_size)[-batch_size:])
        distances = approx_nearest_centres(points, points[sampled])[1]
        min_dists = np.minimum(min_dists, distances) if len(selected) else distances
        selected = np.append(selected, sampled)

    centres = points[selected]
    weighted = np.insert(points, 0, 1.0, axis=1) * weights[:, None]
    for _ in range(MERGING_STEPS):
        sums = sum_by_key(
            approx_nearest_centres(points, centres)[0], weighted, num_centres
        )
        centres = safe_divide(sums[:, 1:], sums[:, :1], centres)
    return centres
