"""DuckDB reference queries for the streaming plans with a fixed expected final result."""

from nearwise.plans.common_sql import (
    CLUBS,
    LATEST_REQUESTS,
    REQUESTS,
    UPDATED_CLUBS,
    index_search_ctes,
    nearest,
    with_ranked_cells,
    build_query,
    within,
)

_REQUEST_SEARCH_CTES = {
    "p": with_ranked_cells(REQUESTS),
    "c": with_ranked_cells(CLUBS),
    "hits": nearest("p", "c", within(10), k="coalesce(wanted, 100)"),
}

STREAM_REQUEST_SEARCH = build_query(
    "SELECT request_id, ranking, roleid, clubid, distance FROM hits",
    **_REQUEST_SEARCH_CTES,
)

STREAM_VISIT_ATTRIBUTION = build_query(
    """
    SELECT visit_id, roleid, clubid, joined, request_id, ranking
    FROM club_visits JOIN hits USING (roleid, clubid)
    WHERE epoch_us(visited_at) - epoch_us(received_at) BETWEEN 0 AND 86400000000
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at DESC, request_id DESC) = 1
    """,
    **_REQUEST_SEARCH_CTES,
)

STREAM_LATEST_RESULTS = build_query(
    "SELECT roleid, clubid, ranking, distance, request_id FROM hits",
    **index_search_ctes(4, LATEST_REQUESTS),
)

STREAM_INDEX_UPDATES = build_query(
    "SELECT clubid, cells[1] AS cell, reach[1] AS distance, update_id FROM c",
    c=with_ranked_cells(UPDATED_CLUBS),
)

STREAM_HOURLY_CELL_LOAD = build_query(
    """
    SELECT date_trunc('hour', make_timestamp(epoch_us(coalesce(sent_at, received_at))))
               AS hour_start,
           cells[1] AS cell, count(*) AS request_count, count(DISTINCT roleid) AS player_count,
           avg(reach[1]) AS mean_distance, max(reach[1]) AS max_distance
    FROM p GROUP BY ALL""",
    p=with_ranked_cells(REQUESTS),
)
