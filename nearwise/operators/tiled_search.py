"""Tiled search over an index of any size, without requiring either side to fit in memory."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from nearwise.config import K, Limits
from nearwise.kernels.arrays import to_lists, to_numpy
from nearwise.kernels.blocks import Block, build_block_layout, route_queries
from nearwise.kernels.centres import Centres, Router
from nearwise.kernels.merging import merge_lists
from nearwise.kernels.metrics import Metric
from nearwise.kernels.work import WorkColumns, split_batches
from nearwise.operators.cells import cell_totals, with_cell_columns
from nearwise.operators.joins import lookup_join
from nearwise.operators.ranking import top_k
from nearwise.operators.swept_search import BlockNestedLoopSearch
from nearwise.operators.tasks import core_count, repartition_if_small
from nearwise.operators.vectors import id_column, total_bytes
from nearwise.storage.scratch import checkpoint, checkpoint_with_totals

CELLS = "_cells"
VISITED = "_visited"
TILE_COLUMNS = (
    WorkColumns.ROW,
    "vector",
    WorkColumns.K,
    WorkColumns.BOUND,
    WorkColumns.GROUP,
    WorkColumns.AT,
)
TASKS_PER_CORE = 4
# Lower bound on band size when there are too few queries to give every task a full band.
MIN_BAND_QUERIES = 4096
# Above this replication factor, a side is repartitioned first so more tasks share the shuffle write.
MAX_LOCAL_REPLICAS = 8
# Maximum number of probed cells in the IN filter used to prune reads of a stored index.
MAX_IN_LIST_CELLS = 4096
# Cells larger than this multiple of the mean size are checked for duplicate vectors.
SKEW_FACTOR = 4


class RoutedQueries(NamedTuple):
    """Checkpointed queries with the cells each will probe, and the total probe count."""

    queries: DataFrame
    visits: int


class TiledSearch:
    """Shuffles queries and candidates into tiles of bounded size.

    Within a cell, candidates are hash-partitioned into *blocks* and queries into *bands*, with the
    number of each based on row counts. A tile pairs one band with one block. A skewed cell or many
    duplicate vectors therefore produce more tiles rather than larger ones.

    A search runs in two passes. The first probes only each query's nearest cells to get an upper
    bound on its k-th distance. The second probes the query's remaining cells that could contain a
    closer candidate, and returns only hits within the bound. Query-candidate pairs are never
    materialized as rows: each tile emits at most ``k`` hits per query.

    This replicates a query for every cell it probes, but reads only the probed cells, so it is used
    for small query sets and searches with excluded pairs. All other searches are delegated to
    ``BlockNestedLoopSearch``.

    ``lists`` must have row ids or a deterministic row order.
    """

    def __init__(
        self, lists: DataFrame, centres: Centres, metric: Metric, limits: Limits
    ):
        self.centres = centres
        self.metric = metric
        self.limits = limits
        self.zone = [
            name for name in ("cell", WorkColumns.GROUP) if name in lists.columns
        ]
        self.lists = lists if WorkColumns.ROW in lists.columns else _with_row_id(lists)
        zone_sizes = lists.groupBy(self.zone).agg(F.count("*").alias("_size"))
        block_count = F.ceil(F.col("_size") / limits.tile_candidates)
        self.zones = checkpoint(zone_sizes.withColumn("_blocks", block_count))
        self.sizes = cell_totals(self.zones, centres, F.sum("_size"))
        self._thinned: dict[int, TiledSearch] = {}
        self._swept = BlockNestedLoopSearch(
            self.lists, centres, metric, limits, self.sizes
        )

    def release(self) -> None:
        """Delete the blocks stored by block nested loop searches."""
        for search in (self._swept, *self._thinned.values()):
            search.release()

    def without_surplus_copies(self, k: int) -> "TiledSearch":
        """Return an equivalent top-``k`` search with excess duplicates pruned from skewed cells.

        Only valid when no candidates are excluded. Among identical vectors, only the ``k`` with the
        lowest ids can then appear in a result, so dropping the rest before the shuffle reduces the
        number of blocks each query scans.
        """
        skew_threshold = max(
            SKEW_FACTOR * self.sizes.mean(), self.limits.tile_candidates
        )
        if self.sizes.max() <= skew_threshold:
            return self
        if k not in self._thinned:
            is_skewed = _in_cells(self.centres.cells[self.sizes > skew_threshold])
            dedup_keys = [*self.zone, self.metric.stored]
            pruned = top_k(
                self.lists.filter(is_skewed),
                k,
                by=dedup_keys,
                order=[id_column(self.lists)],
            )
            lists = self.lists.filter(~is_skewed).unionByName(
                checkpoint(pruned.drop("ranking"))
            )
            self._thinned[k] = TiledSearch(
                lists, self.centres, self.metric, self.limits
            )
        return self._thinned[k]

    def nearest(
        self,
        queries: DataFrame,
        passthrough_cols: list[str],
        router: Router,
        hit_schema: StructType,
        excluded: DataFrame | None,
    ) -> DataFrame:
        """Return each query's ``passthrough_cols`` and ``neighbors``, an array of ``hit_schema``."""
        if excluded is None:
            queries, weight = self._swept.weigh(queries)
            if self._is_worth_a_sweep(weight):
                return self._swept.nearest(
                    _with_row_id(queries), weight, passthrough_cols, router, hit_schema
                )
        candidate_cols = hit_schema.fieldNames()[:-1]
        metric = self.metric
        result_fields = [StructField("neighbors", ArrayType(hit_schema))]

        def run_pass(routed: RoutedQueries, columns: list[str]) -> DataFrame:
            df = routed.queries.select(columns)
            if not routed.visits:
                return df
            partials = self._on_tiles(
                routed,
                result_fields,
                lambda block, batch: [block.nearest(batch, candidate_cols)],
                excluded,
            )
            df = df.unionByName(
                partials.filter("size(neighbors) > 0"), allowMissingColumns=True
            )
            query_row_first = F.col(WorkColumns.K).asc_nulls_last()
            df = df.repartition(WorkColumns.ROW).sortWithinPartitions(
                WorkColumns.ROW, query_row_first
            )
            return df.mapInArrow(
                lambda batches: merge_lists(batches, metric), df.schema
            )

        empty_neighbors = F.array().cast(ArrayType(hit_schema))
        initial_queries = _with_row_id(repartition_if_small(queries)).withColumn(
            "neighbors", empty_neighbors
        )
        first_pass = run_pass(self._route(initial_queries, router), ["*"])
        kth_cost = (
            F.expr(f"get(neighbors, {WorkColumns.K} - 1).{metric.column}") * metric.sign
        )
        bounded = first_pass.withColumn(
            WorkColumns.BOUND, F.coalesce(kth_cost, F.lit(np.inf))
        )
        rerouted = self._route(bounded.withColumnRenamed(CELLS, VISITED), router)
        return run_pass(
            rerouted, [*passthrough_cols, "neighbors", WorkColumns.ROW, WorkColumns.K]
        ).drop(WorkColumns.ROW, WorkColumns.K)

    def count_within(
        self,
        queries: DataFrame,
        passthrough_cols: list[str],
        router: Router,
        radii: dict[str, float],
    ) -> DataFrame:
        """Return each query's ``passthrough_cols`` and one count per named radius, in a single pass."""
        queries, weight = self._swept.weigh(queries)
        if self._is_worth_a_sweep(weight):
            queries = _with_row_id(queries)
            partials = self._swept.count_within(queries, weight, router, radii)
        else:
            thresholds = list(radii.values())
            bounded = _with_row_id(repartition_if_small(queries)).withColumn(
                WorkColumns.BOUND, F.lit(max(thresholds))
            )
            routed = self._route(bounded, router)
            queries = routed.queries
            result_fields = [StructField(name, LongType()) for name in radii]
            partials = self._on_tiles(
                routed,
                result_fields,
                lambda block, batch: block.count_within(batch, thresholds),
            )
        totals = partials.groupBy(WorkColumns.ROW).agg(
            *(F.sum(name).alias(name) for name in radii)
        )
        with_counts = queries.select(WorkColumns.ROW, *passthrough_cols).join(
            totals, WorkColumns.ROW, "left"
        )
        return with_counts.fillna(0, list(radii)).drop(WorkColumns.ROW)

    def _is_worth_a_sweep(self, weight: float) -> bool:
        return weight >= self.limits.sweep_queries and self.sizes.any()

    def _route(self, queries: DataFrame, router: Router) -> RoutedQueries:
        """Route queries to their nearest cells or, given a bound, to all unprobed cells within it."""
        sizes, centres = self.sizes, self.centres

        def select_probe_cells(batch: pa.RecordBatch) -> list:
            routes = route_queries(router, batch)
            if WorkColumns.BOUND in batch.schema.names:
                probe_mask = routes.visits_within(
                    sizes[routes.slots], to_numpy(batch[WorkColumns.BOUND])
                )
            else:
                probe_mask = routes.first_visits(
                    sizes[routes.slots], to_numpy(batch[WorkColumns.K])
                )
            if VISITED in batch.schema.names:
                probe_mask &= np.take_along_axis(
                    _unvisited_cell_mask(batch, centres), routes.slots, axis=1
                )
            return [
                to_lists(
                    centres.cells[routes.slots[probe_mask]], probe_mask.sum(axis=1)
                )
            ]

        routed = with_cell_columns(
            queries, centres, f"{CELLS} array<long>", select_probe_cells, len(centres)
        )
        routed, totals = checkpoint_with_totals(
            routed.drop(VISITED), visits=F.sum(F.size(CELLS))
        )
        return RoutedQueries(routed, totals["visits"])

    def _on_tiles(
        self,
        routed: RoutedQueries,
        result_fields: list[StructField],
        search_block: Callable[[Block, pa.RecordBatch], list],
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row of ``result_fields`` for each query and each block in its probed cells."""
        required_cols = {*TILE_COLUMNS, *(excluded.columns[:1] if excluded else [])}
        required_cols = [
            name for name in routed.queries.columns if name in required_cols
        ]
        probes = routed.queries.select(*required_cols, F.explode(CELLS).alias("cell"))
        min_tasks = TASKS_PER_CORE * core_count(probes)
        grid, stats = self._grid(
            probes, max(routed.visits // min_tasks, MIN_BAND_QUERIES)
        )
        bands = self._deal(probes, grid, "_band", routed.visits, stats["visit_copies"])
        index_rows = self.lists
        if stats["cells"] and len(stats["cells"]) <= MAX_IN_LIST_CELLS:
            index_rows = index_rows.filter(_in_cells(stats["cells"]))
        blocks = self._deal(
            index_rows, grid, "_block", stats["members"], stats["member_copies"]
        )
        queries = _replicate_to_tiles(bands, "_block")
        candidates = _replicate_to_tiles(blocks, "_band")
        if excluded is not None:
            queries = self._with_exclusions(queries, blocks, excluded)

        centres, metric = self.centres, self.metric
        schema = StructType([StructField(WorkColumns.ROW, LongType()), *result_fields])
        column_names = schema.fieldNames()

        def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            if not query_table.num_rows or not candidate_table.num_rows:
                return pa.table({})
            block = Block(
                build_block_layout(candidate_table, centres, metric), centres, metric
            )
            batches = split_batches(query_table.combine_chunks().to_batches())
            results = (
                [batch[WorkColumns.ROW], *search_block(block, batch)]
                for batch in batches
            )
            return pa.Table.from_batches(
                pa.record_batch(columns, column_names) for columns in results
            )

        # Size partitions by pair count, since Spark would coalesce them by bytes alone.
        tasks_by_pairs = stats["pairs"] / (
            self.limits.tile_queries * self.limits.tile_candidates
        )
        tasks_by_rows = (
            stats["visit_copies"] + stats["member_copies"]
        ) / self.limits.task_rows
        num_partitions = (
            min(int(max(min_tasks, tasks_by_pairs, tasks_by_rows)), stats["tiles"]) or 1
        )
        tile_keys = [*self.zone, "_band", "_block"]
        left = queries.repartition(num_partitions, *tile_keys).groupBy(tile_keys)
        right = (
            candidates.drop(WorkColumns.ROW)
            .repartition(num_partitions, *tile_keys)
            .groupBy(tile_keys)
        )
        return left.cogroup(right).applyInArrow(search_tile, schema)

    def _grid(self, probes: DataFrame, band_size: int) -> tuple[DataFrame, dict]:
        """Return band and block counts per probed zone (cell and optional group), plus workload stats."""
        # Weight queries by k, so one with a large k counts as several.
        weight = (
            f"greatest({WorkColumns.K} / {K}, 1)"
            if WorkColumns.K in probes.columns
            else "1"
        )
        band_size = min(band_size, self.limits.tile_queries)
        probe_counts = probes.groupBy(self.zone).agg(
            F.count("*").alias("_load"),
            F.expr(f"least(count(*), ceil(sum({weight}) / {band_size})) AS _bands"),
        )
        grid = probe_counts.join(self.zones, self.zone)
        grid, stats = checkpoint_with_totals(
            grid,
            bytes=total_bytes(grid),
            cells=F.collect_set("cell"),
            tiles=F.expr("sum(_bands * _blocks)"),
            pairs=F.expr("sum(double(_load) * _size)"),
            visit_copies=F.expr("sum(_load * _blocks)"),
            members=F.sum("_size"),
            member_copies=F.expr("sum(_size * _bands)"),
        )
        grid = grid.drop("_load", "_size")
        # The number of cells is bounded, but group cardinality is not.
        can_broadcast = (
            WorkColumns.GROUP not in self.zone
            or stats["bytes"] <= self.limits.broadcast_bytes
        )
        return (F.broadcast(grid) if can_broadcast else grid), stats

    def _deal(
        self,
        df: DataFrame,
        grid: DataFrame,
        bucket_col: str,
        row_count: int,
        replica_count: int,
    ) -> DataFrame:
        """Assign each row to a band or block by hashing its row id, which also spreads duplicates."""
        bucketed = df.join(grid, self.zone).select(*df.columns, "_bands", "_blocks")
        bucketed = bucketed.withColumn(
            bucket_col, F.pmod(F.xxhash64(WorkColumns.ROW), f"{bucket_col}s")
        )
        if replica_count > MAX_LOCAL_REPLICAS * row_count:
            num_partitions = max(core_count(df), replica_count // self.limits.task_rows)
            return bucketed.repartition(num_partitions, WorkColumns.ROW)
        return bucketed

    def _with_exclusions(
        self, queries: DataFrame, blocks: DataFrame, excluded: DataFrame
    ) -> DataFrame:
        """Attach to each query replica only the excluded ids in its block, keeping the list bounded."""
        query_key, candidate_key = excluded.columns
        block_keys = [*self.zone, "_block"]
        pairs = excluded.distinct()
        candidate_blocks = blocks.select(candidate_key, *block_keys).distinct()
        pairs_with_blocks = lookup_join(
            pairs, candidate_blocks, "inner", salt_by=[query_key], keys=pairs
        )
        exclusion_lists = pairs_with_blocks.groupBy(query_key, *block_keys).agg(
            F.collect_list(candidate_key).alias(WorkColumns.EXCLUDED)
        )
        return queries.join(
            exclusion_lists.hint("merge"), [query_key, *block_keys], "left"
        )


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a row id, which is stable if either the input or the output is checkpointed."""
    return df.withColumn(WorkColumns.ROW, F.monotonically_increasing_id())


def _in_cells(cells: Iterable[int]) -> Column:
    return F.expr(f"cell IN ({', '.join(map(str, cells))})")


def _replicate_to_tiles(df: DataFrame, bucket_col: str) -> DataFrame:
    replicated = df.withColumn(
        bucket_col, F.explode(F.expr(f"sequence(0L, {bucket_col}s - 1)"))
    )
    return replicated.drop("_bands", "_blocks")


def _unvisited_cell_mask(batch: pa.RecordBatch, centres: Centres) -> np.ndarray:
    row_indices = np.repeat(
        np.arange(batch.num_rows), to_numpy(batch[VISITED].value_lengths())
    )
    unvisited = np.ones((batch.num_rows, len(centres)), bool)
    unvisited[row_indices, centres.slots(to_numpy(batch[VISITED].flatten()))] = False
    return unvisited
