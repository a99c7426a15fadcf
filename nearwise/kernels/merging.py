"""Merging of a query's partial neighbour lists from multiple tiles."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from nearwise.kernels.arrays import to_lists, to_numpy
from nearwise.kernels.metrics import Metric
from nearwise.kernels.scoring import Hits, select_top_k_hits
from nearwise.kernels.work import WorkColumns


def merge_lists(
    batches: Iterable[pa.RecordBatch], metric: Metric
) -> Iterator[pa.RecordBatch]:
    """Merge each query's partial lists into its query row, which must directly precede them.

    The last query of a batch is carried over to the next batch with its current top ``k``, so a
    query may have any number of partial lists.
    """
    carryover = []
    for batch in batches:
        rows = (
            pa.Table.from_batches([*carryover, batch]).combine_chunks().to_batches()[0]
        )
        _, starts, query_indices = np.unique(
            to_numpy(rows[WorkColumns.ROW]), return_index=True, return_inverse=True
        )
        entries = rows["neighbors"].flatten()
        hits = Hits(
            np.repeat(query_indices, to_numpy(rows["neighbors"].value_lengths())),
            np.arange(len(entries)),
            metric.sign * to_numpy(entries.field(metric.column)),
        )
        queries = rows.drop_columns("neighbors").take(starts)
        hits = select_top_k_hits(
            hits, to_numpy(queries[WorkColumns.K]), entries.field(0)
        )
        lists = to_lists(
            entries.take(hits.positions), np.bincount(hits.rows, minlength=len(starts))
        )
        merged = queries.append_column("neighbors", lists).select(rows.schema.names)
        merged = merged.cast(rows.schema)
        yield merged.slice(0, len(starts) - 1)
        carryover = [merged.slice(len(starts) - 1)]
    yield from carryover
