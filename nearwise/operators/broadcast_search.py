"""Broadcast search for an index that is small enough to fit in each task's memory."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from nearwise.kernels.arrays import iter_slices
from nearwise.kernels.blocks import Block, build_block_layout
from nearwise.kernels.centres import Centres, Router
from nearwise.kernels.metrics import Metric
from nearwise.kernels.work import WorkColumns, split_batches
from nearwise.operators.tasks import repartition_if_small
from nearwise.storage.shared_table import SharedTable

# Hits that include their vectors are large, so cap the number of queries per batch.
MAX_QUERIES_WITH_VECTORS = 1024


class BroadcastSearch:
    """Broadcasts the inverted lists and searches them locally in each query partition.

    ``IvfIndex`` uses this strategy only when the measured size of the lists is within
    ``Limits.broadcast_bytes``.
    """

    def __init__(self, lists: DataFrame, centres: Centres, metric: Metric):
        self.lists = lists
        self.shared = SharedTable(
            lists.sparkSession, build_block_layout(lists.toArrow(), centres, metric)
        )

    def release(self) -> None:
        """Release the broadcast inverted lists."""
        self.shared.release()

    def nearest(
        self,
        queries: DataFrame,
        keep_cols: list[str],
        router: Router,
        hit_schema: StructType,
        excluded: DataFrame | None,
    ) -> DataFrame:
        """Return each query's ``keep_cols`` and ``neighbors``, an array of ``hit_schema``."""
        if excluded is not None:
            query_key, candidate_key = excluded.columns
            # Collect only indexed ids, so the index size bounds even the largest exclusion set.
            indexed_ids = F.broadcast(self.lists.select(candidate_key))
            indexed_pairs = excluded.join(indexed_ids, candidate_key, "semi")
            exclusions = indexed_pairs.groupBy(query_key).agg(
                F.collect_set(candidate_key).alias(WorkColumns.EXCLUDED)
            )
            queries = queries.join(exclusions.hint("merge"), query_key, "left")
        fields = hit_schema.fieldNames()[:-1]
        result_fields = [StructField("neighbors", ArrayType(hit_schema))]
        max_rows = MAX_QUERIES_WITH_VECTORS if "vector" in fields else None
        return self._map(
            queries,
            keep_cols,
            result_fields,
            router,
            lambda block, batch: [block.nearest(batch, fields)],
            max_rows,
        )

    def count_within(
        self,
        queries: DataFrame,
        keep_cols: list[str],
        router: Router,
        radii: dict[str, float],
    ) -> DataFrame:
        """Return each query's ``keep_cols`` and one candidate count per named radius."""
        thresholds = list(radii.values())
        result_fields = [StructField(name, LongType()) for name in radii]
        return self._map(
            queries,
            keep_cols,
            result_fields,
            router,
            lambda block, batch: block.count_within(batch, thresholds),
        )

    def _map(
        self,
        queries: DataFrame,
        keep_cols: list[str],
        result_fields: list[StructField],
        router: Router,
        search_fn: Callable[[Block, pa.RecordBatch], list],
        max_rows: int | None = None,
    ) -> DataFrame:
        schema = StructType(
            [*(queries.schema[name] for name in keep_cols), *result_fields]
        )
        read_lists = self.shared.read
        names = schema.fieldNames()

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = Block(read_lists(), router.centres, router.metric, router)
            if max_rows:
                batches = (
                    batch[chunk]
                    for batch in batches
                    for chunk in iter_slices(0, len(batch), max_rows)
                )
            for batch in split_batches(batches, len(router.centres)):
                yield pa.record_batch(
                    [*batch.select(keep_cols).columns, *search_fn(block, batch)], names
                )

        queries = repartition_if_small(queries)
        if WorkColumns.GROUP in queries.columns:
            # Sort by group so each batch runs a few large scans instead of many tiny ones.
            queries = queries.sortWithinPartitions(WorkColumns.GROUP)
        return queries.mapInArrow(search_partition, schema)
