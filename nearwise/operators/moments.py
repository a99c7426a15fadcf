"""Per-group means and principal axes of vectors, computed in a single pass."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearwise.kernels.arrays import iter_group_indices, to_matrix
from nearwise.operators.tasks import reduce_summaries


def compute_principal_axes(
    df: DataFrame,
    dim: int,
    num_groups: int = 1,
    get_group_ids: Callable[[pa.RecordBatch], np.ndarray] = lambda batch: np.zeros(
        len(batch), int
    ),
) -> np.ndarray:
    """Return each group's principal axes of ``vector`` as matrix columns, by descending variance."""

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        sums = np.zeros((num_groups, 1 + dim, 1 + dim))
        for batch in batches:
            points = np.insert(
                to_matrix(batch["vector"], dim).astype(np.float64), 0, 1.0, axis=1
            )
            for group, row_indices in iter_group_indices(get_group_ids(batch)):
                sums[group] += points[row_indices].T @ points[row_indices]
        yield sums

    sums = reduce_summaries(df, accumulate_moments, (num_groups, 1 + dim, 1 + dim))
    scatter = sums[:, 1:, 1:] - sums[:, 1:, :1] * sums[:, :1, 1:] / np.maximum(
        sums[:, :1, :1], 1
    )
    return np.linalg.eigh(scatter)[1][..., ::-1]
