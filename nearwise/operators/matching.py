"""Capacity-constrained matching that assigns each query to at most one of its hits."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from nearwise.config import Limits
from nearwise.kernels.arrays import to_contiguous_array, iter_slices, to_numpy
from nearwise.operators.joins import lookup_join
from nearwise.operators.neighbors import get_hit_fields
from nearwise.operators.ranking import add_preceding_counts
from nearwise.operators.tasks import core_count
from nearwise.storage.scratch import Workspace, checkpoint_with_totals

_HIT_COLUMNS = ["query", "candidate", "ranking", "distance"]
# Chunk size the greedy pass uses to filter out hits that can no longer be accepted.
_SKIP_STEP = 4096


def assign_seats(neighbors_df: DataFrame, capacity_df: DataFrame) -> DataFrame:
    """Return the hits a sequential greedy matching would accept, computed in parallel.

    The greedy algorithm visits hits ordered by distance, query id and candidate id, and accepts a
    hit if its query is unmatched and its candidate has capacity left. The result is the stable
    matching, which has two useful properties:

    - More competition never helps a query, so a hit rejected for capacity in a subset of the
      queries is also rejected globally (``_match_within_partitions``).
    - A hit cannot be rejected for capacity if the number of hits preceding it is below its
      candidate's capacity (``_resolve_hits``).

    The two steps alternate, each reducing the pending hits severalfold. Iteration stops when no
    query loses its first choice, or when the remaining hits fit within ``Limits.task_rows`` and
    can be matched in a single partition.

    Args:
        neighbors_df: One row of ``neighbors`` per query id. Faster if hits include their ``cell``.
        capacity_df: Candidate id and capacity. Missing, null or negative values count as zero.
    """
    task_rows = Limits.of(neighbors_df.sparkSession).task_rows
    query_col = neighbors_df.columns[0]
    candidate_col = get_hit_fields(neighbors_df)[0]
    available_df = capacity_df.toDF("candidate", "seats").filter("seats > 0")
    pending_df = lookup_join(
        _with_region_key(neighbors_df), available_df, "inner", salt_by=["query"]
    )
    accepted_dfs = []

    workspace = Workspace(neighbors_df.sparkSession, "seats")
    while True:
        # Unlike a checkpoint, a table resets Spark's size estimate, which every join multiplies.
        pending_df, totals = workspace.store_with_totals(pending_df, rows=F.count("*"))
        num_partitions = max(
            math.ceil(totals["rows"] / task_rows), core_count(neighbors_df)
        )
        pruned_df, totals_before = checkpoint_with_totals(
            _match_within_partitions(pending_df, num_partitions),
            firsts=F.count_if("first"),
        )
        resolved_df, totals_after = checkpoint_with_totals(
            _resolve_hits(pruned_df),
            firsts=F.count_if("first"),
            left=F.expr("count_if(NOT accepted)"),
        )
        if totals_after["firsts"] == totals_before["firsts"]:
            accepted_dfs.append(resolved_df.filter("first"))
            break
        accepted_dfs.append(resolved_df.filter("accepted"))
        used_capacity_df = (
            accepted_dfs[-1].groupBy("candidate").agg(F.count("*").alias("taken"))
        )
        remaining_df = resolved_df.filter("NOT accepted")
        pending_df = (
            lookup_join(
                remaining_df,
                used_capacity_df,
                "left",
                salt_by=_HIT_COLUMNS,
                keys=remaining_df,
            )
            .selectExpr(*_HIT_COLUMNS, "region", "seats - coalesce(taken, 0) AS seats")
            .filter("seats > 0")
        )
        if totals_after["left"] <= task_rows:
            accepted_dfs.append(_match_within_partitions(pending_df, 1).filter("first"))
            break
    workspace.release()
    matches_df = reduce(
        DataFrame.union, (df.select(_HIT_COLUMNS) for df in accepted_dfs)
    )
    return matches_df.toDF(query_col, candidate_col, "ranking", "distance")


def _with_region_key(neighbors_df: DataFrame) -> DataFrame:
    """Explode the hits and add a ``region`` sort key that colocates queries with similar lists."""
    candidate_col, *other_fields = get_hit_fields(neighbors_df)
    cell_expr = "get(neighbors, 0).cell" if "cell" in other_fields else "0"
    return neighbors_df.selectExpr(
        f"{neighbors_df.columns[0]} AS query",
        f"shiftleft(bigint(hash({cell_expr})), 31) + hash(get(neighbors, 0).{candidate_col}) AS region",
        "posexplode(neighbors) AS (ranking, hit)",
    ).selectExpr(
        "query",
        f"hit.{candidate_col} AS candidate",
        "ranking",
        "hit.distance",
        "region",
    )


def _match_within_partitions(hits_df: DataFrame, num_partitions: int) -> DataFrame:
    """Run greedy matching on evenly sized partitions of the queries, each with full capacities.

    Hits whose candidate is already full are dropped, and each query's accepted hit is flagged as
    its ``first`` choice. Queries in the same region compete the most, so they are colocated.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield from _greedy_pass(
                pa.Table.from_batches(batches).combine_chunks()
            ).to_batches()

    schema = StructType([*hits_df.schema, StructField("first", BooleanType())])
    return hits_df.repartitionByRange(num_partitions, "region", "query").mapInArrow(
        match_partition, schema
    )


def _greedy_pass(hits: pa.Table) -> pa.Table:
    hits = hits.sort_by(
        [(name, "ascending") for name in ("distance", "query", "candidate")]
    )
    queries, candidates = (
        to_numpy(to_contiguous_array(hits[name]).dictionary_encode().indices)
        for name in ("query", "candidate")
    )
    num_hits = len(hits)
    is_matched = np.zeros(num_hits, bool)
    is_first_choice = np.zeros(num_hits, bool)
    remaining_capacity = np.zeros(num_hits, np.int64)
    filled_at = np.full(num_hits, num_hits)
    remaining_capacity[candidates] = to_numpy(hits["seats"])
    for chunk in iter_slices(0, num_hits, _SKIP_STEP):
        is_eligible = ~is_matched[queries[chunk]] & (
            remaining_capacity[candidates[chunk]] > 0
        )
        for position in chunk.start + np.flatnonzero(is_eligible):
            query = queries[position]
            candidate = candidates[position]
            if not is_matched[query] and remaining_capacity[candidate] > 0:
                is_matched[query] = is_first_choice[position] = True
                remaining_capacity[candidate] -= 1
                if remaining_capacity[candidate] == 0:
                    filled_at[candidate] = position
    within_capacity = np.arange(num_hits) <= filled_at[candidates]
    return hits.append_column("first", pa.array(is_first_choice)).filter(
        within_capacity
    )


def _resolve_hits(hits_df: DataFrame) -> DataFrame:
    """Drop hits certain to be rejected globally and flag those certain to be ``accepted``.

    A hit is rejected if the first choices preceding it fill its candidate. It is safe if the number
    of hits preceding it is below the candidate's capacity. A query never needs a hit ranked after
    a safe one, and accepts the safe hit once no better-ranked hit remains.
    """
    counted_df = add_preceding_counts(
        hits_df,
        ["candidate"],
        ["distance", "query"],
        ahead=F.lit(True),
        firsts_ahead=F.col("first"),
    )
    query_window = Window.partitionBy("query")
    best_rank_cols = {
        "best": F.min("ranking").over(query_window),
        "best_safe": F.min(F.expr("if(ahead < seats, ranking, NULL)")).over(
            query_window
        ),
    }
    return (
        counted_df.filter("firsts_ahead < seats")
        .withColumns(best_rank_cols)
        .filter("best_safe IS NULL OR ranking <= best_safe")
        .selectExpr(
            *_HIT_COLUMNS, "region", "seats", "first", "best <=> best_safe AS accepted"
        )
    )
