"""Internal columns for per-row search parameters, and batch size limits."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from nearwise.kernels.arrays import iter_group_indices, to_numpy

# Sentinel timestamps for unbounded intervals, in microseconds.
EARLIEST, LATEST = -(2**63), 2**63 - 1

# Maximum number of hits and of query-cell pairs held in memory per query batch.
MAX_BATCH_HITS = 1 << 20
MAX_BATCH_ROUTES = 1 << 18
# Cap the result lists per batch, since a search's intermediate arrays are many times their size.
MAX_BATCH_LISTS = 2048


class WorkColumns:
    """Internal column names. Omitting a column disables the corresponding feature."""

    ROW = "_row"
    """Row id that distinguishes a query or candidate row from its duplicates."""
    K = "_k"
    NPROBE = "_nprobe"
    BOUND = "_bound"
    """Upper bound on the cost of the query's hits."""
    GROUP = "_group"
    """Join key that must be equal for the query and the candidate."""
    EXCLUDED = "_excluded"
    """The candidate ids that the query must not match."""
    AT, SINCE, UNTIL = "_at", "_since", "_until"
    """The query timestamp, and the candidate's validity interval that must contain it."""


def get_optional_column(batch: pa.RecordBatch, name: str) -> np.ndarray | None:
    """Return a column's values, or None if the batch has no such column."""
    return to_numpy(batch[name]) if name in batch.schema.names else None


def split_batches(
    batches: Iterable[pa.RecordBatch], num_cells: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound memory usage, regardless of result list or route length.

    Rows without their own ``nprobe`` are assumed to rank ``num_cells`` cells.
    """
    for batch in batches:
        cells_per_row = np.full(batch.num_rows, num_cells)
        if WorkColumns.NPROBE in batch.schema.names:
            cells_per_row = np.minimum(
                cells_per_row, to_numpy(batch[WorkColumns.NPROBE])
            )
        row_weights = cells_per_row / MAX_BATCH_ROUTES
        if WorkColumns.K in batch.schema.names:
            row_weights = np.maximum(
                row_weights, to_numpy(batch[WorkColumns.K]) / MAX_BATCH_HITS
            )
            row_weights = np.maximum(row_weights, 1 / MAX_BATCH_LISTS)
        for _, rows in iter_group_indices(
            (np.cumsum(row_weights) - row_weights).astype(np.int64)
        ):
            yield batch.slice(rows[0], len(rows))
