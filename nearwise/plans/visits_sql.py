"""DuckDB reference queries for the visit plans that do not use a trained model."""

from nearwise.plans.common_sql import (
    CLUBS,
    PLAYERS,
    distance,
    nearest,
    numbered,
    with_ranked_cells,
    build_query,
    within,
)

_SCORED_VISITS = f"""
    SELECT visit_id, roleid, clubid, {distance("p.v", "c.v")} AS distance
    FROM (SELECT DISTINCT visit_id, roleid, clubid FROM club_visits)
    LEFT JOIN ({PLAYERS}) p USING (roleid) LEFT JOIN ({CLUBS}) c USING (clubid)"""

SCORE_PAIRS = build_query("FROM scored", scored=_SCORED_VISITS)

TOP_VISITORS_PER_CLUB = build_query(
    """
    SELECT clubid,
           (row_number() OVER (PARTITION BY clubid ORDER BY distance, roleid) - 1)::INT AS ranking,
           roleid, distance, count(*) OVER (PARTITION BY clubid) AS visitor_count
    FROM (SELECT DISTINCT roleid, clubid, distance FROM scored WHERE distance IS NOT NULL)
    QUALIFY ranking < 100""",
    scored=_SCORED_VISITS,
)

_MEAN_COMPONENTS = ", ".join(f"sum(v[{i}]) / count(*)" for i in range(1, 65))
_COLD_START_PLAYERS = f"""
    SELECT roleid, [{_MEAN_COMPONENTS}] AS v, count(*) AS source_clubs
    FROM visited JOIN c USING (clubid)
    WHERE roleid NOT IN (SELECT roleid FROM ({PLAYERS}) WHERE list_min(v) != 0 OR list_max(v) != 0)
    GROUP BY roleid"""
_UNVISITED = (
    "NOT EXISTS (FROM visited x WHERE x.roleid = q.roleid AND x.clubid = c.clubid)"
)

RETRIEVE_COLD_PLAYERS = build_query(
    "SELECT roleid, clubid, ranking, distance, source_clubs FROM hits",
    visited="SELECT DISTINCT roleid, clubid FROM club_visits WHERE roleid IS NOT NULL",
    c=with_ranked_cells(CLUBS),
    p=with_ranked_cells(numbered(_COLD_START_PLAYERS)),
    hits=nearest("p", "c", f"{within(10)} AND {_UNVISITED}"),
)

RECOMMEND_FROM_PEERS = build_query(
    """
    SELECT roleid,
           (row_number() OVER (PARTITION BY roleid ORDER BY peer_count DESC, peer_distance, clubid)
               - 1)::INT AS ranking,
           clubid, peer_count, peer_distance
    FROM votes ANTI JOIN joins USING (roleid, clubid)
    QUALIFY ranking < 100""",
    joins="""
        SELECT DISTINCT roleid, clubid FROM club_visits
        WHERE joined AND roleid IS NOT NULL AND clubid IS NOT NULL""",
    p=with_ranked_cells(PLAYERS),
    c="SELECT roleid AS peer, v, cells FROM p SEMI JOIN joins USING (roleid)",
    hits=nearest("p", "c", f"{within(4)} AND q.roleid != c.peer", key="peer"),
    votes="""
        SELECT hits.roleid, clubid, count(*)::INT AS peer_count, min(distance) AS peer_distance
        FROM hits JOIN joins ON joins.roleid = peer GROUP BY ALL""",
)
