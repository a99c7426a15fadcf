"""Diversify neighbour lists using maximal marginal relevance (MMR)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.config import require_positive
from nearwise.kernels.arrays import iter_slices, to_lists, to_matrix, to_numpy
from nearwise.kernels.metrics import SQUARED_L2
from nearwise.operators.neighbors import get_hit_fields

HITS_PER_BATCH = 2048


def diversify(
    neighbors_df: DataFrame, dim: int, picks: int = 10, weight: float = 0.5
) -> DataFrame:
    """Select up to ``picks`` hits per query that are close to it but far from each other.

    Uses maximal marginal relevance (Carbonell and Goldstein, 1998). The first hit is selected
    first. Each later step selects the hit that minimises ``distance - weight * separation``, where
    separation is the distance to the nearest hit already selected. Ties go to the earlier hit.
    Hits must include their ``vector``. No shuffle is needed.

    Returns the query id, ``place``, the hit id, ``ranking``, ``distance`` and ``separation``.
    """
    require_positive(picks=picks, dim=dim)
    key = get_hit_fields(neighbors_df)[0]
    key_type = (
        neighbors_df.schema["neighbors"]
        .dataType.elementType[key]
        .dataType.simpleString()
    )

    def select_hits(neighbors: pa.Array) -> pa.Array:
        hits = neighbors.flatten()
        lengths = to_numpy(neighbors.value_lengths())
        vectors = to_matrix(hits.field("vector"), dim)
        distances = to_numpy(hits.field("distance"))
        offsets = np.cumsum(lengths) - lengths
        nonempty_rows = np.flatnonzero(lengths)
        ranks = np.zeros((len(lengths), picks), np.int32)
        separations = np.zeros((len(lengths), picks))
        for chunk in iter_slices(
            0, len(nonempty_rows), HITS_PER_BATCH // lengths.max(initial=1)
        ):
            rows = nonempty_rows[chunk]
            valid_mask = np.arange(lengths[rows].max()) < lengths[rows, None]
            hit_indices = (
                offsets[rows, None] + np.arange(valid_mask.shape[1]) * valid_mask
            )
            costs = np.where(valid_mask, distances[hit_indices], np.inf)
            ranks[rows], separations[rows] = _select_diverse_hits(
                vectors[hit_indices], costs, picks, weight
            )
        rows, positions = np.nonzero(np.arange(picks) < lengths[:, None])
        selected_indices = offsets[rows] + ranks[rows, positions]
        fields = {
            key: hits.field(key).take(selected_indices),
            "ranking": ranks[rows, positions],
            "distance": distances[selected_indices],
            "separation": pa.array(separations[rows, positions], mask=positions == 0),
        }
        return to_lists(
            pa.record_batch(fields).to_struct_array(), np.minimum(lengths, picks)
        )

    return_type = f"array<struct<{key} {key_type}, ranking int, distance double, separation double>>"
    selected_hits = F.posexplode(
        F.arrow_udf(select_hits, return_type)("neighbors")
    ).alias("place", "pick")
    return neighbors_df.select(neighbors_df.columns[0], selected_hits).select(
        neighbors_df.columns[0], "place", "pick.*"
    )


def _select_diverse_hits(
    vectors: np.ndarray, costs: np.ndarray, picks: int, weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks and separations of each list's selected hits. Infinite costs are padding."""
    num_lists, length, dim = vectors.shape
    rows = np.arange(num_lists)
    flat_vectors = vectors.reshape(-1, dim)
    ranks = np.zeros((num_lists, picks), np.int32)
    selected_separations = np.zeros((num_lists, picks))
    separations = np.full((num_lists, length), np.inf)
    for position in range(1, min(picks, length)):
        costs[rows, ranks[:, position - 1]] = np.inf
        last_selected = np.repeat(
            vectors[rows, ranks[:, position - 1]].astype(np.float64), length, axis=0
        )
        separations = np.minimum(
            separations,
            SQUARED_L2.exact(last_selected, flat_vectors).reshape(num_lists, length),
        )
        ranks[:, position] = (costs - weight * separations).argmin(axis=1)
        selected_separations[:, position] = separations[rows, ranks[:, position]]
    return ranks, selected_separations
