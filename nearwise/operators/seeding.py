"""Initialize centres from all rows, based on Bahmani et al., "Scalable k-means++" (2012).

Each pass over the table samples a few candidates per centre, favouring rows far from those already
sampled. A final pass replaces each candidate with the mean and count of the rows nearest to it.
Only these aggregates are collected and reclustered into the initial centres.
"""

from collections.abc import Callable, Iterator
from itertools import count as counting

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.kernels.arrays import rows_to_lists, sum_by_key, to_matrix, to_numpy
from nearwise.kernels.seeding import recluster, approx_nearest_centres
from nearwise.operators.tasks import reduce_summaries
from nearwise.operators.vectors import id_column

SAMPLING_ROUNDS = 2
CANDIDATES_PER_CENTRE = 4

SubspaceExtractor = Callable[[pa.RecordBatch], list[np.ndarray]]
"""Maps a batch to its points in each separately clustered subspace. All have the same dimension."""


def seed_centres(
    df: DataFrame,
    column: str,
    extract_subspaces: SubspaceExtractor,
    num_centres: int,
    seed: int,
) -> list[np.ndarray]:
    """Return ``num_centres`` initial centres per subspace of ``column``. ``df`` must be non-empty.

    The result is independent of partitioning, apart from floating-point rounding in the sums.
    """
    candidates: list[np.ndarray] = []
    for round_num in counting(1):
        previous_sizes = [len(points) for points in candidates]
        candidates = _sample_centre_candidates(
            df, column, extract_subspaces, candidates, num_centres, seed + round_num
        )
        should_continue = any(
            size < len(points) < num_centres
            for size, points in zip(previous_sizes, candidates)
        )
        if round_num >= SAMPLING_ROUNDS and not should_continue:
            break
    nonempty_sums = (
        sums[sums[:, 0] > 0]
        for sums in compute_cluster_sums(
            df.select(column), extract_subspaces, candidates
        )
    )
    return [
        recluster(sums[:, 1:] / sums[:, :1], sums[:, 0], num_centres, seed)
        for sums in nonempty_sums
    ]


def compute_cluster_sums(
    df: DataFrame, extract_subspaces: SubspaceExtractor, centres: list[np.ndarray]
) -> np.ndarray:
    """Return the count followed by the sum of the points assigned to each centre, per subspace."""
    max_centres = max(map(len, centres))
    dim = centres[0].shape[1]

    def sum_by_centre(points: np.ndarray, subspace_centres: np.ndarray) -> np.ndarray:
        return sum_by_key(
            approx_nearest_centres(points, subspace_centres)[0],
            np.insert(points, 0, 1.0, axis=1),
            max_centres,
        )

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.stack(list(map(sum_by_centre, extract_subspaces(batch), centres)))
            for batch in batches
        )

    return reduce_summaries(
        df, compute_partial_sums, (len(centres), max_centres, 1 + dim)
    )


def _sample_centre_candidates(
    df: DataFrame,
    column: str,
    extract_subspaces: SubspaceExtractor,
    sampled: list[np.ndarray],
    num_centres: int,
    seed: int,
) -> list[np.ndarray]:
    """Hash rows into a fixed number of buckets and extend the candidates with one sample from each.

    A row's sampling weight is its squared distance to the nearest previously sampled point.
    """
    num_buckets = CANDIDATES_PER_CENTRE * num_centres
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column(df), column), 12) + 0.5
    )
    bucketed_df = df.select(
        column,
        F.pmod(F.xxhash64(column, F.lit(seed)), F.lit(num_buckets)).alias("lane"),
        (-1 / F.log(uniform / 2.0**52)).alias("luck"),
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoir: list[tuple] = []
        for batch in batches:
            for subspace, points in enumerate(extract_subspaces(batch)):
                weights = (
                    approx_nearest_centres(points, sampled[subspace])[1]
                    if sampled
                    else 1.0
                )
                buckets = to_numpy(batch["lane"])
                random_factors = to_numpy(batch["luck"])
                reservoir.append(
                    (subspace * num_buckets + buckets, random_factors * weights, points)
                )
            buckets, priorities, points = map(np.concatenate, zip(*reservoir))
            order = np.lexsort((-priorities, buckets))
            top_indices = order[np.diff(buckets[order], prepend=-1) != 0]
            reservoir = [
                (buckets[top_indices], priorities[top_indices], points[top_indices])
            ]
        for buckets, priorities, points in reservoir:
            yield pa.record_batch(
                {"lane": buckets, "urgency": priorities, "at": rows_to_lists(points)}
            )

    partial_samples_df = bucketed_df.mapInArrow(
        sample_partition, "lane long, urgency double, at array<double>"
    )
    samples = (
        partial_samples_df.groupBy("lane")
        .agg(F.expr("max((urgency, at)).at AS at"))
        .toArrow()
    )
    subspace_ids = to_numpy(samples["lane"]) // num_buckets
    points = to_matrix(samples["at"], len(samples["at"][0]))
    combined = (
        np.vstack([*sampled[n : n + 1], points[subspace_ids == n]])
        for n in range(subspace_ids.max() + 1)
    )
    return [np.unique(candidates, axis=0) for candidates in combined]
