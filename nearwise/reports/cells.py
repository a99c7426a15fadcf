"""Cell-level statistics for an IVF index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.kernels.centres import Centres
from nearwise.operators.cells import assign_cells, cell_frame, probe_cells
from nearwise.operators.index import IvfIndex
from nearwise.operators.recall import true_hit_probes
from nearwise.operators.tasks import repartition_if_small
from nearwise.operators.vectors import explode_components


def cell_workload(
    queries: DataFrame, candidates: DataFrame, centroids: Centres, nprobe: int
) -> DataFrame:
    """Return each cell's club, probe and pair counts, and club-to-centroid distance statistics."""
    assignments = assign_cells(candidates.select("vector"), centroids)
    club_stats = assignments.groupBy("cell").agg(
        F.count("*").alias("club_count"),
        F.avg("centre_distance").alias("mean_distance"),
        F.max("centre_distance").alias("max_distance"),
    )
    probes = probe_cells(
        repartition_if_small(queries.select("vector")), centroids, nprobe
    )
    probe_counts = probes.groupBy("cell").agg(F.count("*").alias("probe_count"))
    count_cols = ["club_count", "probe_count"]
    pair_expr = "club_count * probe_count AS pair_count"
    return (
        cell_frame(queries.sparkSession, centroids)
        .join(club_stats, "cell", "left")
        .join(probe_counts, "cell", "left")
        .fillna(0, count_cols)
        .selectExpr("cell", *count_cols, pair_expr, "mean_distance", "max_distance")
    )


def centre_drift(
    candidates: DataFrame, changes: DataFrame, centroids: Centres
) -> DataFrame:
    """Return each cell's size and spread before and after ``changes``, and its mean vector's drift.

    An unchanged club is assigned once and included in both aggregates in the same order, so a cell
    whose members stay the same has a drift of exactly 0.
    """
    join_key = candidates.columns[0]
    updates = changes.selectExpr(join_key, "vector AS put", "true AS changed")
    vectors = (
        candidates.join(updates, join_key, "full")
        .withColumn("same", F.expr("changed IS NULL OR vector <=> put"))
        .selectExpr(
            """stack(2, vector, true, same,
                                if(same, NULL, put), false, true) AS (vector, old, new)"""
        )
        .filter("vector IS NOT NULL")
    )
    components = explode_components(assign_cells(vectors, centroids))
    component_stats = components.groupBy("cell", "component").agg(
        F.expr("count_if(old) AS old_count"),
        F.expr("count_if(new) AS new_count"),
        F.expr("avg(centre_distance) FILTER (WHERE old) AS old_spread"),
        F.expr("avg(centre_distance) FILTER (WHERE new) AS new_spread"),
        F.expr(
            "avg(value) FILTER (WHERE new) - avg(value) FILTER (WHERE old) AS shift"
        ),
    )
    count_cols = ["old_count", "new_count"]
    spread_cols = ["old_spread", "new_spread"]
    cell_stats = component_stats.groupBy("cell").agg(
        *(F.max(name).alias(name) for name in count_cols + spread_cols),
        F.expr("sum(shift * shift) AS drift"),
    )
    cells = cell_frame(candidates.sparkSession, centroids)
    return cells.join(cell_stats, "cell", "left").fillna(0, count_cols)


def merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of an index's lists, returning each id's change type and cells."""
    join_key = before.columns[0]
    old = before.selectExpr(join_key, "cell AS old_cell", "update_id AS old_update")
    new = after.selectExpr(join_key, "cell AS new_cell", "update_id AS new_update")
    outcome = """CASE WHEN old_cell IS NULL THEN 'added'
                      WHEN new_cell IS NULL THEN 'deleted'
                      WHEN old_update <=> new_update THEN 'kept'
                      ELSE 'replaced' END AS outcome"""
    return old.join(new, join_key, "full").selectExpr(
        join_key, outcome, "old_cell", "new_cell"
    )


def recall_by_cell(
    queries: DataFrame, index: IvfIndex, k: int, nprobe: int
) -> DataFrame:
    """Return recall and the number of top-1 misses, grouped by each query's nearest cell."""
    hit_probes = true_hit_probes(queries, index, k, nprobe).filter("size(probes) > 0")
    recall = F.expr("size(array_remove(probes, 0)) / size(probes)")
    return hit_probes.groupBy(F.col("home").alias("cell")).agg(
        F.count("*").alias("player_count"),
        F.avg(recall).alias("mean_recall"),
        F.min(recall).alias("min_recall"),
        F.expr("count_if(probes[0] = 0) AS missed_nearest"),
    )
