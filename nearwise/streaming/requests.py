"""Streaming jobs that serve and monitor search requests.

Each request counts exactly once, even if duplicated or arbitrarily late. This rules out a
watermark, so state grows with the ids seen; ``config.create_streaming_session`` keeps it on disk.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearwise.config import BATCH_NPROBE, DIM, NPROBE, K, require_positive
from nearwise.functions.vectors import vector_invalid_reason
from nearwise.kernels.arrays import to_numpy
from nearwise.kernels.centres import Centres
from nearwise.kernels.metrics import SQUARED_L2
from nearwise.operators.cells import with_cell_columns
from nearwise.operators.index import IvfIndex
from nearwise.operators.knn import search_unbounded_k
from nearwise.operators.updates import latest_requests
from nearwise.operators.vectors import check_vectors
from nearwise.sinks.quarantine import folder_for
from nearwise.storage.files import Location
from nearwise.storage.keyed_table import KeyedTable
from nearwise.streaming.batches import (
    for_each_batch,
    make_index_provider,
    quarantine_stream,
    search_stream,
)

ANSWER_SCHEMA = (
    "request_id BIGINT, ranking INT, roleid BIGINT, clubid BIGINT, distance DOUBLE, "
    "index_version BIGINT, batch BIGINT"
)
SERVING_SCHEMA = (
    "roleid BIGINT, sent_at TIMESTAMP, request_id BIGINT, "
    "neighbors ARRAY<STRUCT<clubid: BIGINT, distance: DOUBLE>>"
)


def answer_requests(
    requests: DataFrame,
    index: IvfIndex | Callable[[], IvfIndex],
    output: str,
    progress: str,
    *,
    nprobe: int = NPROBE,
    default_k: int = K,
    dim: int = DIM,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append each request's ``wanted`` nearest clubs to an ``ANSWER_SCHEMA`` table exactly once.

    Each micro-batch writes its own partition, which is overwritten on replay. Requests with an
    invalid vector or ``wanted`` below 1 go to ``<output>_quarantine``. Result lists that may exceed
    ``Limits.task_rows`` are ranked across multiple tasks.
    """
    require_positive(nprobe=nprobe, default_k=default_k)
    output_dir = Location(requests.sparkSession, output)
    output_dir.make_folder()
    reason = F.coalesce(
        vector_invalid_reason("vector", dim),
        F.expr("if(wanted < 1, 'none_wanted', NULL)"),
    )
    checked_df = requests.withColumn("reason", reason)
    valid_df = checked_df.filter("reason IS NULL").select(
        "request_id", "roleid", "wanted", "vector"
    )
    valid_df = valid_df.dropDuplicates(["request_id"])

    k = F.coalesce("wanted", F.lit(default_k))
    get_index = make_index_provider(index)

    def answer_batch(batch_df: DataFrame, batch_id: int) -> None:
        index = get_index()
        results_df = search_unbounded_k(index, batch_df, k, nprobe)
        results_df = results_df.drop("wanted").withColumn(
            "index_version", F.lit(index.version).cast("long")
        )
        results_df.write.parquet(
            f"{output_dir.path}/batch={batch_id}", mode="overwrite"
        )

    rejected_df = checked_df.filter("reason IS NOT NULL")
    return [
        for_each_batch(valid_df, answer_batch, f"{progress}/search", every),
        quarantine_stream(
            rejected_df, folder_for(output), f"{progress}/quarantine", every
        ),
    ]


def serve_latest_lists(
    requests: DataFrame,
    index: IvfIndex,
    table: KeyedTable,
    progress: str,
    *,
    nprobe: int = BATCH_NPROBE,
    k: int = K,
    dim: int = DIM,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Upsert the neighbor list for each player's latest request into ``table``.

    This job must be the table's only writer. Streaming state holds the latest request, so an older
    one never overwrites it, and each batch runs one search per player regardless of request count.
    """
    require_positive(nprobe=nprobe, k=k)
    table.create_if_absent(SERVING_SCHEMA)

    def upsert_batch(neighbors_df: DataFrame, _: int) -> None:
        table.upsert(neighbors_df)

    return [
        search_stream(
            latest_requests(requests, dim),
            index,
            k,
            nprobe,
            upsert_batch,
            progress,
            every,
        )
    ]


def track_cell_load(
    requests: DataFrame,
    centres: Centres,
    table: KeyedTable,
    progress: str,
    *,
    dim: int = DIM,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Maintain request counts, player counts and centre distances per ``slot`` (UTC hour and cell).

    Structured Streaming does not support distinct aggregations, so each request is unpivoted into
    a request event and a player event, which are deduplicated and then counted. A late request
    updates the row for its own hour, which is upserted again.
    """
    epoch_seconds = "unix_seconds(coalesce(sent_at, received_at))"
    hourly_df = check_vectors(requests, dim, "drop").selectExpr(
        "request_id",
        "roleid",
        "vector",
        f"{epoch_seconds} - pmod({epoch_seconds}, 3600) AS hour",
    )

    def assign_cells(batch: pa.RecordBatch) -> list:
        centre_indices, distances = centres.nearest(
            SQUARED_L2.query_points(batch, centres.dim)
        )
        player_codes = batch["roleid"].dictionary_encode(null_encoding="encode").indices
        dedup_keys = np.column_stack(
            [to_numpy(batch["hour"]), centre_indices, to_numpy(player_codes)]
        )
        # Deduplicate players before the shuffle to avoid skew from very active players.
        is_first = np.zeros(batch.num_rows, bool)
        is_first[np.unique(dedup_keys, axis=0, return_index=True)[1]] = True
        return [centres.cells[centre_indices[:, 0]], distances[:, 0], is_first]

    assigned_df = with_cell_columns(
        hourly_df, centres, "cell long, distance double, first boolean", assign_cells
    )
    events_df = assigned_df.selectExpr(
        "named_struct('hour_start', timestamp_seconds(hour), 'cell', cell) AS slot",
        """stack(2, 'request', request_id, distance,
                    'player', if(first, roleid, NULL), NULL) AS (kind, id, distance)""",
    )
    metrics_df = (
        events_df.filter("id IS NOT NULL")
        .dropDuplicates(["slot", "kind", "id"])
        .groupBy("slot")
        .agg(
            F.expr("count_if(kind = 'request') AS request_count"),
            F.expr("count_if(kind = 'player') AS player_count"),
            F.avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"),
        )
    )
    table.create_if_absent(metrics_df.schema)
    return [
        for_each_batch(
            metrics_df, lambda batch_df, _: table.upsert(batch_df), progress, every
        )
    ]
