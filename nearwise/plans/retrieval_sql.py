"""DuckDB reference queries for the retrieval plans that use predefined centroids."""

from nearwise.plans.common_sql import (
    index_search_ctes,
    normalize_id,
    numbered,
    select_parsed_lines,
    build_query,
)

_SHARD_SEARCH_CTES = {
    "player_shards": select_parsed_lines("player_lines"),
    "club_shards": select_parsed_lines("club_lines"),
    **index_search_ctes(
        4,
        numbered(f"""
            SELECT file_name, {normalize_id("id")} AS roleid, v
            FROM player_shards WHERE reason IS NULL"""),
        numbered("SELECT id AS clubid, v FROM club_shards WHERE reason IS NULL"),
    ),
}

RETRIEVE_FILE_STREAM = build_query(
    "SELECT file_name, roleid, clubid, ranking, distance FROM hits",
    **_SHARD_SEARCH_CTES,
)

RESUME_SHARD_RUN = build_query(
    """
    SELECT batch, file_name, valid_lines, rejected_lines,
           coalesce(hit_count, 0) AS rows_written, coalesce(total, 0) AS distance_sum
    FROM (SELECT batch, file_name, count(*) - count(reason) AS valid_lines,
                 count(reason) AS rejected_lines
          FROM player_shards GROUP BY ALL)
    LEFT JOIN (SELECT file_name, count(*) AS hit_count, sum(distance) AS total
               FROM hits GROUP BY ALL)
    USING (file_name)""",
    **_SHARD_SEARCH_CTES,
)
