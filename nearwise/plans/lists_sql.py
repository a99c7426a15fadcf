"""DuckDB reference queries for the neighbor list plans."""

from nearwise.plans.common_sql import (
    CLUB_ROWS,
    PLAYER_ROWS,
    index_search_ctes,
    build_query,
)

PAD_NEIGHBORS = build_query(
    """
    SELECT places.roleid, clubid, ranking, distance
    FROM (SELECT n, roleid, unnest(range(100))::INT AS ranking FROM p) places
    LEFT JOIN hits USING (n, ranking)""",
    **index_search_ctes(1, PLAYER_ROWS, CLUB_ROWS),
)

ATTACH_CLUB_PROFILES = build_query(
    """
    SELECT roleid, clubid, ranking, distance, club_code, club_name, realm
    FROM hits LEFT JOIN club_profiles USING (clubid)""",
    **index_search_ctes(10),
)

PUBLISH_NEIGHBOR_LISTS = build_query(
    """
    SELECT roleid, count(clubid)::INT AS hit_count,
           coalesce(string_agg(clubid, ',' ORDER BY ranking), '') AS clubids,
           min(distance) AS first_distance, max(distance) AS last_distance
    FROM p LEFT JOIN hits USING (roleid) GROUP BY roleid""",
    **index_search_ctes(4),
)

FLATTEN_NEIGHBOR_LISTS = build_query(
    """
    SELECT roleid, clubid,
           (row_number() OVER (PARTITION BY roleid ORDER BY hits.ranking) - 1)::INT AS ranking,
           distance, hits.ranking AS stored_ranking
    FROM hits LEFT JOIN club_profiles USING (clubid) WHERE coalesce(free_seats, 1) > 0""",
    **index_search_ctes(4),
)
