"""High-level k-nearest-neighbour (kNN) joins between two vector tables.

The joins return the query columns except ``vector``, followed by the candidate id, a 0-based
``ranking`` and the metric value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwise.config import NLIST, NPROBE, K, require_positive
from nearwise.kernels.metrics import SQUARED_L2, Metric
from nearwise.operators.cells import probe_cells
from nearwise.operators.index import IvfIndex
from nearwise.operators.joins import lookup_join, score_pairs
from nearwise.operators.neighbors import flatten_neighbors, drop_self_matches
from nearwise.operators.probing import search_at_recall
from nearwise.operators.ranking import rank_within
from nearwise.operators.vectors import StagedTable, stage_table
from nearwise.storage.scratch import checkpoint

PERIODS = 8


def exact_knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = K,
    metric: Metric = SQUARED_L2,
    **options,
) -> DataFrame:
    """Return each query's exact top ``k``. See ``IvfIndex.search_lists`` for ``options``."""
    require_positive(k=k)
    return IvfIndex.for_exact_search(candidates, metric).search(
        queries, k, None, **options
    )


def ivf_knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = K,
    nlist: int = NLIST,
    nprobe: int = NPROBE,
) -> DataFrame:
    """Return each query's approximate top ``k``, probing ``nprobe`` of ``nlist`` trained cells."""
    require_positive(k=k, nprobe=nprobe)
    return IvfIndex.build(candidates, nlist).search(queries, k, nprobe)


def mutual_knn_join(left: DataFrame, right: DataFrame, k: int = K) -> DataFrame:
    """Return the pairs that are in each other's exact top ``k``. Both tables need unique ids.

    The output has both ids, ``ranking`` in the left row's list, ``reverse_ranking`` in the right
    row's, and ``distance``. Only the right side's neighbour lists are checkpointed, so pass the
    larger table first.

    Each right row is indexed with the distance and id of its last neighbour. Non-mutual hits can
    then be filtered out locally, so at most ``k`` hits per right row are shuffled.
    """
    left_id = left.columns[0]
    right_id = right.columns[0]
    left = stage_table(left.select(left_id, "vector"))
    right_queries = right.select(right_id, "vector", F.col("vector").alias("_own"))
    right_neighbors = IvfIndex.for_exact_search(left).search_lists(
        right_queries, k, None
    )
    last_neighbor = F.try_element_at("neighbors", F.lit(-1))
    cutoff_cols = {"_reach": last_neighbor["distance"], "_last": last_neighbor[left_id]}
    right_neighbors = right_neighbors.withColumns(
        {**cutoff_cols, "_listed": F.col("neighbors")[left_id]}
    )
    right_neighbors = checkpoint(
        right_neighbors.drop("neighbors").withColumnRenamed("_own", "vector")
    )

    index = IvfIndex.for_exact_search(right_neighbors.drop("_listed"))
    hits = index.search(left.frame, k, None, carry=list(cutoff_cols))
    loses_tiebreak = F.expr("distance = _reach") & (F.col(left_id) > F.col("_last"))
    mutual_hits = hits.filter("distance <= _reach").filter(
        ~loses_tiebreak.eqNullSafe(True)
    )
    pairs = mutual_hits.join(
        right_neighbors.select(right_id, "_listed").hint("merge"), right_id
    )
    reverse_ranking = (
        (F.array_position("_listed", F.col(left_id)) - 1)
        .cast("int")
        .alias("reverse_ranking")
    )
    ranked = pairs.select(left_id, right_id, "ranking", reverse_ranking, "distance")
    return ranked.filter(F.col(left_id).isNotNull())


def knn_join_at_recall(
    queries: DataFrame | StagedTable,
    candidates: DataFrame | StagedTable,
    k: int = K,
    recall: float = 0.95,
    metric: Metric = SQUARED_L2,
    skip_self: bool = False,
) -> DataFrame:
    """Return full neighbour lists at roughly the target ``recall``, using the fewest probes.

    The number of cells scales with the candidate count, and the probe count is chosen per query
    (see ``probing``). ``skip_self`` excludes the candidate with the same id as the query.
    """
    require_positive(k=k)
    queries = queries.frame if isinstance(queries, StagedTable) else queries
    index = IvfIndex.build(candidates, None, metric)
    neighbors_df = search_at_recall(index, queries, k + 1 if skip_self else k, recall)
    return flatten_neighbors(
        drop_self_matches(neighbors_df, k) if skip_self else neighbors_df
    )


def search_unbounded_k(
    index: IvfIndex, queries: DataFrame, k: Column, nprobe: int
) -> DataFrame:
    """Run ``IvfIndex.search`` by distance with no upper limit on ``k``.

    Queries must be materialised and have unique ids. Results with more than ``Limits.task_rows``
    hits are never collected into one array in a single task. Instead, each probed candidate becomes
    a row, and the rows are ranked across tasks.
    """
    is_large_k = F.least(k, F.lit(index.row_count)) > index.limits.task_rows
    hits = index.search(queries.filter(~is_large_k), k, nprobe)
    if (
        index.row_count <= index.limits.task_rows
        or queries.filter(is_large_k).isEmpty()
    ):
        return hits
    return hits.union(
        _search_as_ranked_rows(index, queries.filter(is_large_k), k, nprobe)
    )


def _search_as_ranked_rows(
    index: IvfIndex, queries: DataFrame, k: Column, nprobe: int
) -> DataFrame:
    query_cols = queries.drop("vector").columns
    key = index.lists.columns[0]
    probes = probe_cells(queries, index.centres, nprobe)
    probes = probes.select("cell", *query_cols, F.col("vector").alias("query_vector"))
    candidates = index.lists.select(
        key, "cell", F.col("vector").alias("candidate_vector")
    )
    pairs = lookup_join(candidates, probes, "inner", salt_by=[key], keys=candidates)
    ranked = rank_within(
        score_pairs(pairs, dim=index.centres.dim), query_cols[:1], ["distance", key]
    )
    return ranked.filter(F.col("ranking") < k).select(
        *query_cols, key, "ranking", "distance"
    )


def as_of_knn_join(
    queries: DataFrame,
    history: DataFrame,
    timestamp_col: str,
    k: int = K,
    periods: int = PERIODS,
) -> DataFrame:
    """Return each query's exact top ``k`` in a ``vector_history``, as of its ``timestamp_col``.

    Candidates that never changed are indexed once. Versions of the others are indexed under every
    period they overlap, and a query scores only the versions in its own period. The two neighbour
    lists are then merged without a shuffle.
    """
    require_positive(k=k, periods=periods)
    history, key = checkpoint(history), history.columns[0]
    is_static = F.expr("valid_from IS NULL AND valid_to IS NULL")
    versions, get_period = bucket_by_period(history.filter(~is_static), periods)
    queries = queries.withColumns(
        {"period": get_period(F.col(timestamp_col)), "_query": F.col("vector")}
    )
    neighbors_df = IvfIndex.for_exact_search(history.filter(is_static)).search_lists(
        queries, k, None
    )
    queries = neighbors_df.withColumnsRenamed(
        {"_query": "vector", "neighbors": "_lasting"}
    )
    index = IvfIndex.for_exact_search(versions)
    neighbors_df = index.search_lists(
        queries, k, None, same="period", valid_at=timestamp_col
    )

    merged_arrays = (
        F.concat(f"_lasting.{field}", f"neighbors.{field}").alias(field)
        for field in ("distance", key)
    )
    top_k = F.posexplode(
        F.slice(F.sort_array(F.arrays_zip(*merged_arrays)), 1, k)
    ).alias("ranking", "_hit")
    query_cols = neighbors_df.drop("period", "_lasting", "neighbors").columns
    return neighbors_df.select(*query_cols, top_k).select(
        *query_cols, f"_hit.{key}", "ranking", "_hit.distance"
    )


def bucket_by_period(
    versions: DataFrame, periods: int
) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Explode each version to one row per ``period`` it overlaps.

    Also returns a function that maps a timestamp to its period. Periods contain roughly equal
    numbers of changes, and a null timestamp maps to the last one.
    """
    fractions = [n / periods for n in range(1, periods + 1)]
    quantiles = versions.agg(
        F.percentile_approx(F.unix_micros("valid_from"), fractions)
    ).first()[0]
    boundaries = sorted(set((quantiles or [])[:-1]))

    def get_period(timestamp: Column, lag_micros: int = 0) -> Column:
        micros = F.unix_micros(timestamp.cast("timestamp")) - lag_micros
        period = sum(
            ((micros >= boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
        return F.coalesce(period, F.lit(len(boundaries)))

    first_period = F.when(F.col("valid_from").isNull(), 0).otherwise(
        get_period(F.col("valid_from"))
    )
    overlapping_periods = F.sequence(
        first_period, get_period(F.col("valid_to"), lag_micros=1)
    )
    return versions.withColumn("period", F.explode(overlapping_periods)), get_period
