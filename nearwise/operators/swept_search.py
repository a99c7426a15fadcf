"""Search a large index for many queries, with shuffle volume linear in the input sizes."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from nearwise.config import K, Limits
from nearwise.kernels.bands import (
    ALL_CELLS,
    NEAREST_CELLS,
    OTHER_CELLS,
    BoundedQueries,
    CellScans,
)
from nearwise.kernels.blocks import build_block_layout
from nearwise.kernels.centres import Centres, Router
from nearwise.kernels.merging import merge_lists
from nearwise.kernels.metrics import Metric
from nearwise.kernels.work import WorkColumns
from nearwise.operators.tasks import cluster_by, core_count
from nearwise.storage.scratch import CheckpointGroup, checkpoint, checkpoint_with_totals

BAND_QUERIES, MIN_BAND_QUERIES = 16_384, 512
BLOCK_CANDIDATES = 16_384
# A query that probes more cells than this, or has a large k, is weighted as multiple queries.
PROBES_PER_QUERY = 512
# Each band or block is serialized as one row, in chunks small enough to keep Spark's batches small.
CHUNK_BYTES = 512


class BlockNestedLoopSearch:
    """Searches each band of queries in one task by streaming the candidate blocks through it.

    Both sides are shuffled once and checkpointed, without writing per-tile copies. A task holds one
    band, its current best hits and one block. An exact search scans the blocks twice, so that hits
    from each query's nearest cells can prune most other cells.

    A task reads at most roughly ``Limits.lane_candidates`` candidates. A larger index is hash
    partitioned into shards (*lanes*), whose neighbor lists are merged.
    """

    def __init__(
        self,
        lists: DataFrame,
        centres: Centres,
        metric: Metric,
        limits: Limits,
        sizes: np.ndarray,
    ):
        self.lists = lists
        self.centres = centres
        self.metric = metric
        self.limits, self.sizes = limits, sizes
        self._stored = CheckpointGroup()

    def release(self) -> None:
        """Delete the checkpointed candidate blocks."""
        self._stored.release()

    def weigh(self, queries_df: DataFrame) -> tuple[DataFrame, float]:
        """Return the checkpointed queries and their total weight, where a default query counts as 1."""
        weight_exprs = ["1", "1"]
        if WorkColumns.K in queries_df.columns:
            weight_exprs[0] = f"least({WorkColumns.K}, {self.sizes.sum()}) / {K}"
        if WorkColumns.NPROBE in queries_df.columns:
            weight_exprs[1] = (
                f"least({WorkColumns.NPROBE}, {len(self.sizes)}) / {PROBES_PER_QUERY}"
            )
        total_weight = F.expr(f"sum(greatest(1, {', '.join(weight_exprs)}))")
        queries_df, totals = checkpoint_with_totals(queries_df, weight=total_weight)
        return queries_df, totals["weight"]

    def nearest(
        self,
        queries_df: DataFrame,
        total_weight: float,
        keep: list[str],
        router: Router,
        hit_schema: StructType,
    ) -> DataFrame:
        """Return the ``keep`` columns and a ``neighbors`` array of ``hit_schema`` per numbered query."""
        scan_phases = (
            [ALL_CELLS]
            if WorkColumns.NPROBE in queries_df.columns
            else [NEAREST_CELLS, OTHER_CELLS]
        )
        search_fn = partial(BoundedQueries.nearest, fields=hit_schema.fieldNames()[:-1])
        query_fields = [
            queries_df.schema[name] for name in (*keep, WorkColumns.ROW, WorkColumns.K)
        ]
        schema = StructType(
            [*query_fields, StructField("neighbors", ArrayType(hit_schema))]
        )
        neighbors_df = self._sweep(
            self._bands(queries_df, total_weight),
            scan_phases,
            router,
            search_fn,
            schema,
        )
        if len(self._lanes) > 1:
            neighbors_df = neighbors_df.repartition(
                WorkColumns.ROW
            ).sortWithinPartitions(WorkColumns.ROW)
            neighbors_df = neighbors_df.mapInArrow(
                partial(merge_lists, metric=self.metric), schema
            )
        return neighbors_df.drop(WorkColumns.ROW, WorkColumns.K)

    def count_within(
        self,
        queries_df: DataFrame,
        total_weight: float,
        router: Router,
        radii: dict[str, float],
    ) -> DataFrame:
        """Return the row number and candidate count within each named radius, per query and shard."""
        search_fn = partial(BoundedQueries.count_within, limits=list(radii.values()))
        schema = StructType(
            [StructField(name, LongType()) for name in (WorkColumns.ROW, *radii)]
        )
        bands_df = self._bands(
            queries_df.select(WorkColumns.ROW, "vector"), total_weight
        )
        return self._sweep(bands_df, [ALL_CELLS], router, search_fn, schema)

    def _sweep(
        self,
        bands_df: DataFrame,
        scan_phases: list[int],
        router: Router,
        search_fn: Callable[[BoundedQueries, CellScans], Iterator[tuple[slice, list]]],
        schema: StructType,
    ) -> DataFrame:
        """Run ``search_fn`` per band and shard. ``schema`` lists query columns, then result columns."""
        sizes = self.sizes
        arrow_schema = to_arrow_schema(schema)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = _deserialize_tables(batches)
            if first := next(tables, None):
                (queries,) = first[1].to_batches()
                for row_slice, result_cols in search_fn(
                    BoundedQueries(queries, router, sizes), tables
                ):
                    passthrough = queries.select(
                        arrow_schema.names[: -len(result_cols)]
                    )[row_slice]
                    yield pa.record_batch(
                        [*passthrough.columns, *result_cols], arrow_schema.names
                    ).cast(arrow_schema)

        def search_shard(shard_df: DataFrame) -> DataFrame:
            scan_dfs = (
                shard_df.withColumn("purpose", F.lit(phase)) for phase in scan_phases
            )
            blocks_df = reduce(DataFrame.union, scan_dfs).coalesce(1)
            # Each partition of bands_df has one row, so each task processes the tiles of one band.
            tiles_df = blocks_df.crossJoin(bands_df.hint("shuffle_replicate_nl"))
            is_first_row = F.monotonically_increasing_id() % (1 << 33) == 0
            chunks = F.when(is_first_row, F.concat("band", "block")).otherwise(
                F.col("block")
            )
            chunks_df = tiles_df.select("purpose", chunks.alias("pieces"))
            chunks_df = chunks_df.select("purpose", F.explode("pieces").alias("piece"))
            return chunks_df.mapInArrow(search_partition, schema)

        return reduce(DataFrame.union, map(search_shard, self._lanes))

    def _bands(self, queries_df: DataFrame, total_weight: float) -> DataFrame:
        """Partition the queries into evenly sized bands, serialized as one row each.

        The band count is rounded up to a multiple of the core count unless bands would be too small.
        """
        num_cores = core_count(queries_df)
        min_bands = ceil(total_weight / min(BAND_QUERIES, self.limits.tile_queries))
        num_bands = max(
            min_bands,
            min(
                ceil(min_bands / num_cores) * num_cores,
                int(total_weight / MIN_BAND_QUERIES),
            ),
            1,
        )

        def serialize_band(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for band in _coalesce_batches(batches, np.inf):
                yield _serialize_table(band, "band")

        partitioned_df = queries_df.repartition(num_bands, WorkColumns.ROW)
        if WorkColumns.GROUP in queries_df.columns:
            partitioned_df = partitioned_df.sortWithinPartitions(WorkColumns.GROUP)
        return checkpoint(
            partitioned_df.mapInArrow(serialize_band, "band array<binary>")
        )

    @cached_property
    def _lanes(self) -> list[DataFrame]:
        centres, metric = self.centres, self.metric

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _coalesce_batches(batches, BLOCK_CANDIDATES):
                yield _serialize_table(
                    build_block_layout(block, centres, metric), "block"
                )

        def build_shard(shard_id: int) -> DataFrame:
            members_df = self.lists.where(
                F.pmod(F.xxhash64(WorkColumns.ROW), F.lit(num_shards)) == shard_id
            )
            sorted_df = cluster_by(
                members_df.drop(WorkColumns.ROW), "cell"
            ).sortWithinPartitions("cell")
            return checkpoint(
                sorted_df.mapInArrow(serialize_blocks, "block array<binary>")
            )

        num_shards = ceil(self.sizes.sum() / self.limits.lane_candidates)
        with self._stored.gathering():
            return [*map(build_shard, range(num_shards))]


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: float
) -> Iterator[pa.Table]:
    """Buffer whole batches, yielding a table on reaching ``min_rows`` and then any remainder."""
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= min_rows:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _serialize_table(table: pa.Table, column: str) -> pa.RecordBatch:
    """Serialize a table to a single row of Arrow IPC byte chunks, terminated by an empty chunk."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    payload = sink.getvalue()
    offsets = np.array(
        [*range(0, len(payload), CHUNK_BYTES), len(payload), len(payload)], np.int32
    )
    buffers = [None, pa.py_buffer(offsets), payload]
    chunks = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.record_batch({column: pa.ListArray.from_arrays([0, len(chunks)], chunks)})


def _deserialize_tables(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Reassemble tables from rows of byte chunks, yielding each with its last row's ``purpose``."""
    payload = bytearray()
    for batch in batches:
        chunks = batch["piece"].cast(pa.large_binary())
        offsets = np.frombuffer(chunks.buffers()[1], np.int64)[chunks.offset :][
            : len(chunks) + 1
        ]
        data = memoryview(chunks.buffers()[2] or b"")
        start = offsets[0]
        for end in np.flatnonzero(np.diff(offsets) == 0):
            payload += data[start : offsets[end]]
            table = pa.ipc.open_stream(pa.py_buffer(payload)).read_all()
            yield batch["purpose"][end].as_py(), table
            payload, start = bytearray(), offsets[end]
        payload += data[start : offsets[-1]]
