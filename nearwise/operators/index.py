"""Inverted file (IVF) index that groups candidates by their nearest centre."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from nearwise.config import MAX_CELLS, NLIST, NPROBE, SEED, K, Limits, require_positive
from nearwise.functions.vectors import quote_identifier
from nearwise.kernels.arrays import to_numpy
from nearwise.kernels.centres import Centres, Router
from nearwise.kernels.metrics import SQUARED_L2, Metric
from nearwise.kernels.work import EARLIEST, LATEST, WorkColumns, split_batches
from nearwise.operators.broadcast_search import BroadcastSearch
from nearwise.operators.cells import assign_cells, cell_totals, with_cell_columns
from nearwise.operators.kmeans import train_centroids
from nearwise.operators.neighbors import flatten_neighbors
from nearwise.operators.tasks import reduce_summaries
from nearwise.operators.tiled_search import TiledSearch
from nearwise.operators.vectors import StagedTable, stage_table
from nearwise.storage.scratch import CheckpointGroup

# Exact search keeps a cells-by-cells clearance matrix, which limits the number of cells.
MAX_EXACT_CELLS = 1024


class IvfIndex:
    """An IVF index holding the centres and the candidates, each assigned to its nearest ``cell``.

    The size of the inverted lists is measured once. Broadcast search is used up to
    ``Limits.broadcast_bytes`` and tiled search above it; both return the same rows. A persisted
    index has a ``version``.
    """

    def __init__(
        self,
        centres: Centres,
        lists: DataFrame | StagedTable,
        metric: Metric = SQUARED_L2,
        limits: Limits | None = None,
        version: int | None = None,
    ):
        self.centres = centres
        self.metric = metric
        self.version = version
        # Use a separate checkpoint group: the index may outlive the micro-batch that creates it.
        with CheckpointGroup().gathering():
            self._staged = stage_table(lists)
        self._prepared = CheckpointGroup()
        self.lists = self._staged.frame
        self.limits = limits or Limits.of(self.lists.sparkSession)
        self.row_count = self._staged.rows if len(centres) else 0
        self._searches: dict[tuple, BroadcastSearch | TiledSearch] = {}

    @classmethod
    def from_centres(
        cls,
        candidates: DataFrame | StagedTable,
        centres: Centres,
        metric: Metric = SQUARED_L2,
    ) -> "IvfIndex":
        """Index a vector table using the given centres."""
        if isinstance(candidates, DataFrame):
            return cls(centres, assign_cells(candidates, centres, metric), metric)
        lists = assign_cells(candidates.frame, centres, metric)
        if candidates.fits_broadcast():
            # For a small table, reassigning cells on each read is cheaper than another checkpoint.
            return cls(centres, replace(candidates, frame=lists), metric)
        return cls(centres, lists, metric)

    @classmethod
    def build(
        cls,
        candidates: DataFrame | StagedTable,
        nlist: int | None = NLIST,
        metric: Metric = SQUARED_L2,
        seed: int = SEED,
    ) -> "IvfIndex":
        """Train centres on a vector table and index it.

        With ``nlist=None`` the number of cells is the square root of the row count.
        """
        staged = stage_table(candidates)
        if nlist is None:
            nlist = min(math.isqrt(staged.rows) or 1, MAX_CELLS)
        centres = train_centroids(staged, nlist, seed=seed, metric=metric)
        return cls.from_centres(staged, centres, metric)

    @classmethod
    def for_exact_search(
        cls, candidates: DataFrame | StagedTable, metric: Metric = SQUARED_L2
    ) -> "IvfIndex":
        """Build an index that uses cells only to prune candidates that are provably too far."""
        staged = stage_table(candidates)
        limits = Limits.of(staged.frame.sparkSession)
        if staged.rows > limits.unindexed_rows or not staged.fits_broadcast():
            nlist = min(math.isqrt(staged.rows) // 2 + 1, MAX_EXACT_CELLS)
            centres = train_centroids(staged, nlist, metric=metric)
            # Materialise the assignments, or computing clearances would need two workers per core.
            return cls(centres, assign_cells(staged.frame, centres, metric), metric)
        lists = replace(
            staged, frame=staged.frame.withColumn("cell", F.lit(0).cast("long"))
        )
        return cls(Centres.numbered(np.zeros((1, staged.dim))), lists, metric)

    @cached_property
    def cell_sizes(self) -> np.ndarray:
        """The number of candidates in each cell, in centre order."""
        return cell_totals(self.lists, self.centres, F.count("*"))

    def search(
        self,
        queries: DataFrame,
        k: int | Column = K,
        nprobe: int | Column | None = NPROBE,
        **options,
    ) -> DataFrame:
        """Run ``search_lists`` and flatten to one row per hit, with a 0-based ``ranking``."""
        return flatten_neighbors(self.search_lists(queries, k, nprobe, **options))

    def search_lists(
        self,
        queries: DataFrame,
        k: int | Column = K,
        nprobe: int | Column | None = NPROBE,
        *,
        same: str | None = None,
        valid_at: str | None = None,
        excluded: DataFrame | None = None,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Replace each query row's ``vector`` with ``neighbors``, a sorted array of hits.

        A hit contains the candidate id, its ``carry`` columns and the metric value. Ties go to
        the lower id. Every query row gets a list, with fewer than ``k`` hits if too few candidates
        are found. Filters are applied before the top ``k`` are selected.

        Args:
            k: Number of neighbours, as a constant or a per-query expression.
            nprobe: Number of nearest cells to probe, as a constant or a per-query expression.
                ``None`` runs an exact search over all candidates.
            same: A column of both tables on which a pair must be equal. Nulls never match.
            valid_at: A timestamp column of the queries. It must fall in the candidate's
                ``[valid_from, valid_to)`` interval; a null bound is treated as unbounded.
            excluded: Pairs to exclude, as two columns named after a query column and the
                candidate id column.
        """
        for name, value in (("k", k), ("nprobe", nprobe)):
            if isinstance(value, int):
                require_positive(**{name: value})
        fields = [self.lists.columns[0], *carry]
        hit_schema = StructType(
            [StructField(name, self.lists.schema[name].dataType) for name in fields]
        )
        hit_schema.add(self.metric.column, DoubleType())
        if self.row_count == 0:
            return queries.drop("vector").withColumn(
                "neighbors", F.array().cast(ArrayType(hit_schema))
            )

        work_cols = {WorkColumns.K: F.lit(k).cast("int")}
        if nprobe is not None:
            work_cols[WorkColumns.NPROBE] = F.lit(nprobe).cast("int")
        if same:
            work_cols[WorkColumns.GROUP] = F.col(same)
        if valid_at:
            work_cols[WorkColumns.AT] = _to_microseconds(valid_at, LATEST)
        keep_cols = [name for name in queries.columns if name != "vector"]
        router = (
            self._exact_router if nprobe is None else Router(self.centres, self.metric)
        )
        searcher = self._search(tuple(carry), same, bool(valid_at))
        if (
            isinstance(searcher, TiledSearch)
            and isinstance(k, int)
            and not (valid_at or excluded)
        ):
            with self._prepared.gathering():
                searcher = searcher.without_surplus_copies(k)
        return searcher.nearest(
            queries.withColumns(work_cols), keep_cols, router, hit_schema, excluded
        )

    def count_within(self, queries: DataFrame, radii: dict[str, float]) -> DataFrame:
        """Replace each query's ``vector`` with one count column per named radius.

        Each column holds the exact number of candidates at or within that distance or, for a
        similarity metric, at or above that value.
        """
        if self.row_count == 0:
            return queries.drop("vector").withColumns(
                {name: F.lit(0).cast("long") for name in radii}
            )
        keep_cols = [name for name in queries.columns if name != "vector"]
        thresholds = {name: self.metric.sign * radius for name, radius in radii.items()}
        return self._search().count_within(
            queries, keep_cols, self._exact_router, thresholds
        )

    def with_probes_to_fill(self, queries: DataFrame, k: int, nprobe: int) -> DataFrame:
        """Add ``probes`` by doubling ``nprobe`` until it covers ``k`` candidates or all cells.

        Candidate counts come from the cell sizes, which avoids repeated searches.
        """
        require_positive(k=k, nprobe=nprobe)
        centres = self.centres
        metric = self.metric
        sizes = self.cell_sizes

        def compute_probe_counts(batch: pa.RecordBatch) -> list:
            points = metric.query_points(batch, centres.dim)
            pending = np.arange(len(points))
            num_probes = nprobe
            probes = np.full(len(points), len(centres), np.int32)
            while num_probes < len(centres) and len(pending):
                slots, _ = centres.nearest(
                    points[pending], num_probes, metric.for_centres()
                )
                reached_k = sizes[slots].sum(axis=1) >= k
                probes[pending[reached_k]] = num_probes
                pending = pending[~reached_k]
                num_probes = 2 * num_probes
            return [probes]

        max_cells_needed = int(np.searchsorted(np.cumsum(np.sort(sizes)), k)) + 1
        num_nearest = max(nprobe, 2 * max_cells_needed)
        return with_cell_columns(
            queries, centres, "probes int", compute_probe_counts, num_nearest
        )

    def with_list_lengths(self, queries: DataFrame, k: int, nprobe: int) -> DataFrame:
        """Add ``hits``, the length of each query's neighbour list, derived from the cell sizes."""
        centres = self.centres
        metric = self.metric
        sizes = self.cell_sizes

        def count_hits(batch: pa.RecordBatch) -> list:
            points = metric.query_points(batch, centres.dim)
            slots, _ = centres.nearest(points, nprobe, metric.for_centres())
            return [np.minimum(sizes[slots].sum(axis=1), k)]

        return with_cell_columns(queries, centres, "hits long", count_hits, nprobe)

    def release(self) -> None:
        """Release cached search resources. Search results must be materialised first."""
        for searcher in self._searches.values():
            searcher.release()
        self._searches.clear()
        self._prepared.release()

    def _search(
        self,
        carry: tuple[str, ...] = (),
        same: str | None = None,
        temporal: bool = False,
    ) -> BroadcastSearch | TiledSearch:
        """Return a cached broadcast or tiled search, chosen by size, over the required columns."""
        if (carry, same, temporal) not in self._searches:
            lists = self.lists
            required_cols = {
                lists.columns[0],
                self.metric.stored,
                "cell",
                WorkColumns.ROW,
                *carry,
            }
            columns = [
                quote_identifier(name)
                for name in lists.columns
                if name in required_cols
            ]
            if same:
                lists = lists.filter(F.col(same).isNotNull())
                columns.append(F.col(same).alias(WorkColumns.GROUP))
            if temporal:
                columns.append(
                    _to_microseconds("valid_from", EARLIEST).alias(WorkColumns.SINCE)
                )
                columns.append(
                    _to_microseconds("valid_to", LATEST).alias(WorkColumns.UNTIL)
                )
            lists = lists.select(columns)
            if self._staged.bytes <= self.limits.broadcast_bytes:
                searcher = BroadcastSearch(lists, self.centres, self.metric)
            else:
                with self._prepared.gathering():
                    searcher = TiledSearch(
                        lists, self.centres, self.metric, self.limits
                    )
            self._searches[carry, same, temporal] = searcher
        return self._searches[carry, same, temporal]

    @cached_property
    def _exact_router(self) -> Router:
        """A router with cell clearances, which cost one pass but prune many more cells."""
        centres, metric = self.centres, self.metric
        if not 1 < len(centres) <= MAX_EXACT_CELLS:
            return Router(centres, metric)

        def compute_clearances(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in split_batches(batches, len(centres)):
                points = metric.candidate_points(batch, centres.dim)
                yield centres.clearances(points, centres.slots(to_numpy(batch["cell"])))

        candidates = self.lists.select(metric.stored, "cell")
        shape = (len(centres), len(centres))
        return Router(
            centres,
            metric,
            reduce_summaries(candidates, compute_clearances, shape, "min"),
        )


def _to_microseconds(timestamp_col: str, default: int) -> Column:
    return F.coalesce(
        F.unix_micros(F.col(timestamp_col).cast("timestamp")), F.lit(default)
    )
