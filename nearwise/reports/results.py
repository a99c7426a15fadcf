"""Quality checks and summary metrics for search results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.operators.joins import lookup_join

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def audit_lists(players: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Classify the neighbor list of each input ``roleid`` as missing, repeated, short or ok."""
    valid_players = players.filter("roleid IS NOT NULL")
    input_counts = valid_players.groupBy("roleid").agg(F.count("*").alias("input_rows"))
    result_counts = hits.groupBy("roleid").agg(
        F.expr("count_if(ranking = 0) AS list_count"),
        F.count("*").alias("result_rows"),
        F.count_distinct("clubid").alias("distinct_clubs"),
    )
    status = f"""CASE WHEN list_count = 0 THEN 'missing'
                      WHEN list_count > 1 THEN 'repeated'
                      WHEN distinct_clubs < {k} THEN 'short'
                      ELSE 'ok' END AS status"""
    return (
        input_counts.join(result_counts, "roleid", "left")
        .fillna(0)
        .selectExpr("*", status)
    )


def club_exposure(hits: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return each club's hit counts, mean rank and mean distance, including clubs with no hits."""
    stats = hits.groupBy("clubid").agg(
        F.count("*").alias("list_count"),
        F.expr("count_if(ranking < 10) AS top_ten_count"),
        F.expr("count_if(ranking = 0) AS first_count"),
        F.avg("ranking").alias("mean_ranking"),
        F.avg("distance").alias("mean_distance"),
    )
    count_cols = ["list_count", "top_ten_count", "first_count"]
    return (
        clubs.select("clubid")
        .join(stats.hint("merge"), "clubid", "left")
        .fillna(0, count_cols)
    )


def distance_by_rank(hits: DataFrame) -> DataFrame:
    """Return the minimum, maximum and approximate quantiles of the distance at each rank."""
    rank_stats = hits.groupBy("ranking").agg(
        F.count("*").alias("entry_count"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        F.percentile_approx("distance", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return rank_stats.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def farthest_hits(hits: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` hits with the largest distance, with a zero-based rank in ``place``."""
    farthest = hits.orderBy(F.desc("distance"), "roleid").limit(count)
    sort_expr = (
        "sort_array(collect_list(struct(-distance, roleid, clubid, distance))) AS hits"
    )
    ranked = farthest.selectExpr(sort_expr).select(
        F.posexplode("hits").alias("place", "hit")
    )
    return ranked.select("place", "hit.roleid", "hit.clubid", "hit.distance")


def join_hit_rate(
    neighbor_lists: DataFrame, club_joins: DataFrame, cuts: Sequence[int]
) -> DataFrame:
    """Compute the hit rate and mean reciprocal rank of joined clubs at each cutoff in ``cuts``.

    Args:
        neighbor_lists: One row of ``neighbors`` per ``roleid``.
        club_joins: Distinct ``(roleid, clubid)`` pairs. Players without a list are ignored.
    """
    recommendations = neighbor_lists.selectExpr("roleid", "neighbors.clubid AS listed")
    matched = lookup_join(
        club_joins, recommendations, "inner", salt_by=["clubid"], keys=club_joins
    )
    by_rank = matched.groupBy(
        F.expr("nullif(array_position(listed, clubid), 0) AS place")
    ).count()
    metrics = [
        F.struct(
            F.lit(k).alias("k"),
            F.expr("coalesce(sum(count), 0) AS join_count"),
            F.expr(f"coalesce(sum(if(place <= {k}, count, 0)), 0) AS hit_count"),
            F.expr(f"sum(if(place <= {k}, count, 0)) / sum(count) AS hit_rate"),
            F.expr(
                f"sum(if(place <= {k}, count / place, 0)) / sum(count) AS reciprocal_rank"
            ),
        )
        for k in cuts
    ]
    return by_rank.agg(F.array(metrics).alias("figures")).select(F.inline("figures"))
