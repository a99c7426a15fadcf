"""DuckDB reference queries for the search plans with a fixed expected result."""

from nearwise.plans.common_sql import (
    CLUB_ROWS,
    CLUB_STATES,
    CLUBS,
    PLAYER_ROWS,
    PLAYERS,
    REQUESTS,
    distance,
    dot_product,
    index_search_ctes,
    nearest,
    numbered,
    with_ranked_cells,
    build_query,
    is_valid_vector,
    within,
)

_PLAYER_HITS = "SELECT roleid, clubid, ranking, distance FROM hits"
_REQUEST_HITS = "SELECT request_id, ranking, clubid, distance FROM hits"

EXACT_KNN_JOIN = build_query(
    _PLAYER_HITS, p=PLAYER_ROWS, c=CLUB_ROWS, hits=nearest("p", "c")
)

TEN_PROBE_SEARCH = build_query(
    _PLAYER_HITS, **index_search_ctes(10, PLAYER_ROWS, CLUB_ROWS)
)

SELF_KNN_JOIN = build_query(
    "SELECT vec_id AS query_id, ranking, candidate_id, distance FROM hits",
    p=numbered(
        f"SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings WHERE {is_valid_vector('embedding')}"
    ),
    c="SELECT vec_id AS candidate_id, v FROM p",
    hits=nearest("p", "c", key="candidate_id"),
)

SEARCH_UNTIL_FULL = build_query(
    "SELECT roleid, clubid, ranking, distance, probes FROM hits",
    p=with_ranked_cells(PLAYERS),
    c=with_ranked_cells(CLUBS),
    enough=f"""
        SELECT q.n, tried FROM p q, c, (SELECT 4 << i AS tried FROM range(15) AS t(i))
        WHERE tried < len(q.cells) AND {within("tried")} GROUP BY ALL HAVING count(*) >= 100""",
    widened="""
        SELECT *, coalesce((SELECT min(tried) FROM enough WHERE enough.n = p.n),
                           len(cells))::INT AS probes
        FROM p""",
    hits=nearest("widened", "c", within("q.probes")),
)

FILTERED_SEARCH = build_query(
    _REQUEST_HITS,
    p=REQUESTS,
    c=f"FROM ({CLUBS}) JOIN club_profiles USING (clubid) WHERE free_seats > 0",
    hits=nearest("p", "c", "q.realm = c.realm"),
)

SEARCH_UNVISITED_CLUBS = build_query(
    _PLAYER_HITS,
    p=with_ranked_cells(PLAYERS),
    c=with_ranked_cells(CLUBS),
    hits=nearest(
        "p",
        "c",
        f"""{within(10)} AND NOT EXISTS (
            FROM club_visits x WHERE x.roleid = q.roleid AND x.clubid = c.clubid)""",
    ),
)

SEARCH_AS_OF_REQUEST = build_query(
    _REQUEST_HITS,
    p=REQUESTS,
    states=numbered(CLUB_STATES),
    seen="""
        SELECT request_id, s.n FROM p, states s WHERE coalesce(changed_at <= received_at, true)
        QUALIFY row_number() OVER (
            PARTITION BY request_id, clubid
            ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1""",
    c="FROM seen JOIN states USING (n) WHERE v IS NOT NULL",
    hits=nearest("p", "c", "q.request_id = c.request_id"),
)

NEAREST_PLAYERS_PER_CLUB = build_query(
    "SELECT clubid, ranking, roleid, distance FROM hits",
    p=PLAYERS,
    c=CLUBS,
    hits=nearest("c", "p", key="roleid"),
)

SIMILAR_CLUBS = build_query(
    """
    SELECT clubid, ranking, similar_id, distance,
           EXISTS (FROM hits b WHERE b.clubid = a.similar_id AND b.similar_id = a.clubid) AS mutual
    FROM hits a""",
    p=with_ranked_cells(CLUBS),
    c="SELECT clubid AS similar_id, v, cells FROM p",
    hits=nearest(
        "p", "c", f"{within(10)} AND q.clubid != c.similar_id", key="similar_id"
    ),
)

MUTUAL_MATCHES = build_query(
    """
    SELECT roleid, clubid, a.ranking AS club_ranking, b.ranking AS player_ranking, a.distance
    FROM of_players a JOIN of_clubs b USING (roleid, clubid)""",
    p=PLAYERS,
    c=CLUBS,
    of_players=nearest("p", "c"),
    of_clubs=nearest("c", "p", key="roleid"),
)

RADIUS_MATCH_COUNTS = build_query(
    f"""
    SELECT roleid, count(*) FILTER (d <= 0.25) AS close_clubs,
           count(*) FILTER (d <= 0.5) AS near_clubs
    FROM p LEFT JOIN (SELECT roleid, {distance("p.v", "c.v")} AS d FROM p, c) USING (roleid)
    GROUP BY roleid""",
    p=PLAYERS,
    c=CLUBS,
)

COSINE_SEARCH = build_query(
    f"""
    SELECT roleid,
           (row_number() OVER (
               PARTITION BY roleid ORDER BY similarity DESC, clubid) - 1)::INT AS ranking,
           clubid, similarity
    FROM (SELECT roleid, clubid, {dot_product("p.v", "c.v")} / (p.size * c.size) AS similarity
          FROM p, c WHERE p.size > 0 AND c.size > 0)
    QUALIFY ranking < 100""",
    p=f"SELECT *, sqrt({dot_product('v', 'v')}) AS size FROM ({PLAYERS})",
    c=f"SELECT *, sqrt({dot_product('v', 'v')}) AS size FROM ({CLUBS})",
)
