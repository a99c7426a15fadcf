"""Capacity-constrained partitioning of vectors into compact cells."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.config import SEED, require_positive
from nearwise.kernels.arrays import sum_by_key, to_numpy
from nearwise.kernels.centres import Centres
from nearwise.kernels.metrics import SQUARED_L2
from nearwise.operators.cells import cell_totals, with_cell_columns
from nearwise.operators.moments import compute_principal_axes
from nearwise.operators.ranking import add_preceding_counts
from nearwise.operators.tasks import reduce_summaries, with_batch_columns
from nearwise.operators.vectors import StagedTable, id_column, stage_table
from nearwise.storage.scratch import checkpoint

# The number of cells is capped because each task holds one covariance matrix per cell.
MAX_BALANCED_CELLS = 4096


def balanced_cells(
    table: DataFrame | StagedTable, nlist: int, capacity: int, seed: int = SEED
) -> DataFrame:
    """Assign each row a ``cell`` in ``[0, nlist)``, with at most ``capacity`` rows per cell.

    ``table`` must be a vector table with unique ids. The centroids are the means of equally sized
    partitions of all rows. Each pass proposes the nearest cell with remaining capacity for every
    unassigned row. An over-capacity cell keeps the rows with the highest reassignment cost, and the
    rest are retried. Each pass either fills a cell or ends the loop, and in practice leaves only a
    few percent of its rows unassigned.
    """
    require_positive(nlist=nlist, capacity=capacity)
    if nlist > MAX_BALANCED_CELLS:
        raise ValueError(f"there may be at most {MAX_BALANCED_CELLS} balanced cells")
    staged = stage_table(table)
    if staged.rows > nlist * capacity:
        raise ValueError(f"{nlist} cells of {capacity} cannot hold {staged.rows} rows")
    unassigned_df = staged.frame
    columns = staged.frame.columns
    if staged.rows == 0:
        return unassigned_df.withColumn("cell", F.lit(0).cast("long"))

    centroids = _balanced_partition_means(staged, min(nlist, staged.rows), seed)
    free_slots = np.full(len(centroids), capacity)
    assigned_dfs = []
    while True:
        proposals_df = checkpoint(
            _propose_assignments(unassigned_df, centroids, free_slots)
        )
        proposal_counts = cell_totals(
            proposals_df, Centres.numbered(centroids), F.count("*")
        )
        is_over_capacity = F.col("cell").isin(
            np.flatnonzero(proposal_counts > free_slots).tolist()
        )
        assigned_dfs.append(
            proposals_df.filter(~is_over_capacity).select(*columns, "cell")
        )
        if (proposal_counts <= free_slots).all():
            return reduce(DataFrame.unionByName, assigned_dfs)
        order_by = [F.desc("_loss"), id_column(proposals_df)]
        ranked_df = add_preceding_counts(
            proposals_df.filter(is_over_capacity),
            ["cell"],
            order_by,
            _ahead=F.lit(True),
        )
        assigned_dfs.append(ranked_df.filter("_ahead < _room").select(*columns, "cell"))
        unassigned_df = ranked_df.filter("_ahead >= _room").select(columns)
        free_slots = np.maximum(free_slots - proposal_counts, 0)


def _balanced_partition_means(
    staged: StagedTable, num_cells: int, seed: int
) -> np.ndarray:
    """Return the means of ``num_cells`` compact, roughly equal-sized partitions of all rows.

    Each iteration bisects all partitions at once along their first principal axes. A partition is
    identified by the first cell in its range. A heavily duplicated vector is split like any other
    dense cluster, so it receives a proportional share of the centroids.
    """
    dim, splits = staged.dim, []
    jitter = 1e-12 * (F.xxhash64(F.lit(seed), id_column(staged.frame)) / 2.0**63)
    vectors_df = staged.frame.select("vector", jitter.alias("nudge"))

    def project(batch: pa.RecordBatch, axes: np.ndarray) -> np.ndarray:
        projections = np.einsum(
            "ij,ij->i", SQUARED_L2.candidate_points(batch, dim), axes
        )
        return projections + to_numpy(batch["nudge"]) * (np.abs(projections) + 1e-100)

    def assign_partitions(batch: pa.RecordBatch) -> np.ndarray:
        part_ids = np.zeros(batch.num_rows, np.int64)
        for axes, thresholds, left_counts in splits:
            part_ids += left_counts[part_ids] * (
                project(batch, axes[part_ids]) > thresholds[part_ids]
            )
        return part_ids

    def assign_and_project(batch: pa.RecordBatch) -> list:
        part_ids = assign_partitions(batch)
        return [part_ids, project(batch, axes[part_ids])]

    cell_counts = np.pad([num_cells], (0, num_cells - 1))
    while cell_counts.max() > 1:
        axes, left_counts = (
            compute_principal_axes(vectors_df, dim, num_cells, assign_partitions)[
                ..., 0
            ],
            cell_counts // 2,
        )
        fractions, fraction_indices = np.unique(
            left_counts / np.maximum(cell_counts, 1), return_inverse=True
        )
        fractions = fractions.tolist()
        grouped = with_batch_columns(
            vectors_df, "part long, position double", assign_and_project
        ).groupBy("part")
        thresholds = np.zeros(num_cells)
        for part_id, quantiles in grouped.agg(
            F.percentile_approx("position", fractions)
        ).collect():
            thresholds[part_id] = quantiles[fraction_indices[part_id]]
        splits.append((axes, thresholds, left_counts))
        split_ids = np.flatnonzero(left_counts)
        cell_counts[split_ids + left_counts[split_ids]] = (
            cell_counts[split_ids] - left_counts[split_ids]
        )
        cell_counts[split_ids] = left_counts[split_ids]
    assigned_df = with_batch_columns(
        vectors_df, "cell long", lambda batch: [assign_partitions(batch)]
    )
    return np.resize(
        cell_means(assigned_df, num_cells, dim)[0].vectors, (num_cells, dim)
    )


def _propose_assignments(
    df: DataFrame, centroids: np.ndarray, free_slots: np.ndarray
) -> DataFrame:
    """Propose the nearest ``cell`` with remaining capacity for each row.

    Also adds that capacity as ``_room`` and the cost of moving to the second-nearest centroid as
    ``_loss``. Cells with identical centroids receive rows in proportion to their remaining
    capacity, so large groups of duplicate vectors are distributed in one pass.
    """
    cells = np.flatnonzero(free_slots)
    unique_centroids, group_ids = np.unique(
        centroids[cells], axis=0, return_inverse=True
    )
    centres = Centres.numbered(unique_centroids)
    group_capacity = np.bincount(group_ids, free_slots[cells]).astype(int)
    cells = cells[np.argsort(group_ids, kind="stable")]
    group_starts = np.cumsum(group_capacity) - group_capacity
    cell_ends = np.cumsum(free_slots[cells])

    def propose_cells(batch: pa.RecordBatch) -> list:
        nearest, distances = centres.nearest(
            SQUARED_L2.candidate_points(batch, centres.dim), 2
        )
        slots = (
            group_starts[nearest[:, 0]]
            + to_numpy(batch["_ticket"]) % group_capacity[nearest[:, 0]]
        )
        target_cells = cells[np.searchsorted(cell_ends, slots, side="right")]
        return [
            target_cells,
            free_slots[target_cells],
            distances[:, -1] - distances[:, 0],
        ]

    hashed_df = df.withColumn("_ticket", F.xxhash64(id_column(df)))
    added_schema = "cell long, _room long, _loss double"
    return with_cell_columns(hashed_df, centres, added_schema, propose_cells).drop(
        "_ticket"
    )


def cell_means(
    assigned_df: DataFrame, nlist: int, dim: int
) -> tuple[Centres, np.ndarray]:
    """Return the mean vector and row count of each non-empty cell in ``[0, nlist)``."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            values = np.insert(SQUARED_L2.candidate_points(batch, dim), 0, 1.0, axis=1)
            yield sum_by_key(to_numpy(batch["cell"]), values, nlist)

    sums = reduce_summaries(
        assigned_df.select("cell", "vector"), compute_partial_sums, (nlist, 1 + dim)
    )
    cells = np.flatnonzero(sums[:, 0])
    return Centres(cells, sums[cells, 1:] / sums[cells, :1]), sums[cells, 0].astype(
        np.int64
    )
