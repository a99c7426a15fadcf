"""DuckDB reference queries for the deterministic evaluation plans."""

from nearwise.plans.common_sql import (
    CLUB_ROWS,
    CLUBS,
    PLAYER_ROWS,
    PLAYERS,
    index_search_ctes,
    nearest,
    with_ranked_cells,
    build_query,
)

_GROUND_TRUTH_CTES = {
    "p": with_ranked_cells(PLAYERS),
    "c": with_ranked_cells(CLUBS),
    "truth": f"""
        SELECT roleid, h.cells[1] AS home, ranking, list_position(h.cells, c.cells[1]) AS probes
        FROM ({nearest("p", "c")}) h JOIN c USING (clubid)""",
}

RECALL_BY_NPROBE = build_query(
    """
    SELECT nprobe, coalesce(pair_count, 0) AS pair_count, coalesce(short_lists, 0) AS short_lists,
           recall_at_10, recall_at_100
    FROM steps
    LEFT JOIN (SELECT nprobe, sum(reached)::BIGINT AS pair_count,
                      count(*) FILTER (reached < 100) AS short_lists
               FROM reaches GROUP BY ALL) USING (nprobe)
    LEFT JOIN (SELECT nprobe, avg((probes <= nprobe)::INT) FILTER (ranking < 10) AS recall_at_10,
                      avg((probes <= nprobe)::INT) AS recall_at_100
               FROM truth, steps GROUP BY ALL) USING (nprobe)""",
    **_GROUND_TRUTH_CTES,
    steps="SELECT row_number() OVER ()::INT AS nprobe FROM start_centres",
    reaches="""
        SELECT nprobe, sum(coalesce(members, 0)) OVER (PARTITION BY n ORDER BY nprobe) AS reached
        FROM (SELECT n, nprobe, cells[nprobe] AS cell FROM p, steps)
        LEFT JOIN (SELECT cells[1] AS cell, count(*) AS members FROM c GROUP BY ALL)
        USING (cell)""",
)

RECALL_BY_CELL = build_query(
    """
    SELECT home AS cell, count(*) AS player_count, avg(recall) AS mean_recall,
           min(recall) AS min_recall, count(*) FILTER (missed) AS missed_nearest
    FROM (SELECT roleid, home, avg((probes <= 4)::INT) AS recall,
                 bool_or(ranking = 0 AND probes > 4) AS missed
          FROM truth GROUP BY ALL)
    GROUP BY home""",
    **_GROUND_TRUTH_CTES,
)

# Matches the sampled estimate as long as the player count does not exceed the sample size.
RECALL_OF_ALL_PLAYERS = build_query(
    """
    SELECT nprobe, (SELECT count(*) FROM p) AS sample_size,
           (SELECT avg((probes <= nprobe)::INT) FROM truth) AS recall
    FROM (VALUES (4), (10)) AS t(nprobe)""",
    **_GROUND_TRUTH_CTES,
)

AUDIT_RESULT_LISTS = build_query(
    """
    SELECT roleid, input_rows, count(*) FILTER (ranking = 0) AS list_count,
           count(clubid) AS result_rows, count(DISTINCT clubid) AS distinct_clubs,
           CASE WHEN list_count = 0 THEN 'missing' WHEN list_count > 1 THEN 'repeated'
                WHEN distinct_clubs < 100 THEN 'short' ELSE 'ok' END AS status
    FROM (SELECT roleid, count(*) AS input_rows FROM players WHERE roleid IS NOT NULL GROUP BY ALL)
    LEFT JOIN hits USING (roleid) GROUP BY roleid, input_rows""",
    **index_search_ctes(4, PLAYER_ROWS, CLUB_ROWS),
)

CLUB_EXPOSURE = build_query(
    """
    SELECT clubid, count(ranking) AS list_count, count(*) FILTER (ranking < 10) AS top_ten_count,
           count(*) FILTER (ranking = 0) AS first_count,
           avg(ranking) AS mean_ranking, avg(distance) AS mean_distance
    FROM c LEFT JOIN hits USING (clubid) GROUP BY clubid""",
    **index_search_ctes(10),
)

WORST_SERVED_PLAYERS = build_query(
    """
    SELECT (row_number() OVER (ORDER BY distance DESC, roleid) - 1)::INT AS place,
           roleid, clubid, distance
    FROM hits QUALIFY place < 100""",
    p=PLAYERS,
    c=CLUBS,
    hits=nearest("p", "c", k="1"),
)

JOIN_HIT_RATE = build_query(
    """
    SELECT k, count(roleid) AS join_count, count(*) FILTER (ranking < k) AS hit_count,
           hit_count / nullif(join_count, 0) AS hit_rate,
           sum(if(ranking < k, 1 / (ranking + 1), 0)) / nullif(join_count, 0) AS reciprocal_rank
    FROM (VALUES (1), (10), (50), (100)) AS t(k) LEFT JOIN joins ON true GROUP BY k""",
    **index_search_ctes(10),
    joins="""
        SELECT DISTINCT roleid, clubid, ranking
        FROM club_visits JOIN p USING (roleid) JOIN c USING (clubid)
        LEFT JOIN hits USING (roleid, clubid) WHERE joined""",
)
