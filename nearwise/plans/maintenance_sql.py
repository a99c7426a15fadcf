"""DuckDB reference queries for the maintenance plans."""

from nearwise.plans.common_sql import (
    CLUBS,
    LATEST_REQUESTS,
    PLAYERS,
    UPDATED_CLUBS,
    distance,
    index_search_ctes,
    nearest,
    numbered,
    with_ranked_cells,
    build_query,
    within,
)


def _cell_summary(clubs_sql: str) -> str:
    return f"""
        SELECT cell, any_value(members) AS members, any_value(spread) AS spread,
               list(x ORDER BY j) AS mean
        FROM (SELECT cells[1] AS cell, j, count(*) AS members, avg(reach[1]) AS spread,
                     avg(v[j]) AS x
              FROM ({with_ranked_cells(clubs_sql)}), range(1, 65) AS t(j) GROUP BY ALL)
        GROUP BY cell"""


MERGE_CLUB_UPDATES = build_query(
    """
    SELECT clubid,
           CASE WHEN b.v IS NULL THEN 'deleted' WHEN a.v IS NULL THEN 'added'
                WHEN update_id IS NULL THEN 'kept' ELSE 'replaced' END AS outcome,
           a.cells[1] AS old_cell, b.cells[1] AS new_cell
    FROM a FULL JOIN b USING (clubid)""",
    a=with_ranked_cells(CLUBS),
    b=with_ranked_cells(UPDATED_CLUBS),
)

UPSERT_PLAYER_RESULTS = build_query(
    "SELECT roleid, clubid, ranking, distance, request_id FROM hits",
    **index_search_ctes(
        10,
        numbered(f"""
            SELECT roleid, request_id, coalesce(b.v, a.v) AS v
            FROM ({PLAYERS}) a FULL JOIN ({LATEST_REQUESTS}) b USING (roleid)"""),
    ),
)

RESULT_CHANGES_AFTER_UPDATES = build_query(
    """
    SELECT roleid, clubid, 'entered' AS movement, ranking, distance
    FROM new_hits ANTI JOIN hits USING (roleid, clubid)
    UNION ALL
    SELECT roleid, clubid, 'left', ranking, distance
    FROM hits ANTI JOIN new_hits USING (roleid, clubid)""",
    **index_search_ctes(4),
    updated=with_ranked_cells(UPDATED_CLUBS),
    new_hits=nearest("p", "updated", within(4)),
)

CENTRE_DRIFT = build_query(
    f"""
    SELECT cell, coalesce(a.members, 0) AS old_count, coalesce(b.members, 0) AS new_count,
           a.spread AS old_spread, b.spread AS new_spread, {distance("a.mean", "b.mean")} AS drift
    FROM start_centres LEFT JOIN a USING (cell) LEFT JOIN b USING (cell)""",
    a=_cell_summary(CLUBS),
    b=_cell_summary(UPDATED_CLUBS),
)
