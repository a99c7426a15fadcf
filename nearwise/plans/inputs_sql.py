"""DuckDB reference queries for the input plans."""

from nearwise.plans.common_sql import (
    distance,
    normalize_id,
    packed,
    select_parsed_lines,
    build_query,
    is_valid_vector,
)

_LINES = f"""
    SELECT 'player' AS side, * FROM ({select_parsed_lines("player_lines")})
    UNION ALL SELECT 'club', * FROM ({select_parsed_lines("club_lines")})"""

_VECTORS = f"""
    SELECT 'player' AS side, roleid AS id, v FROM ({packed("players", "roleid")})
    UNION ALL SELECT 'club', clubid, v FROM ({packed("clubs", "clubid")})"""

LOAD_VECTOR_SHARDS = build_query(
    f"""
    SELECT side, batch, line_no, if(side = 'player', {normalize_id("id")}, id) AS id,
           unnest(range(64))::INT AS component, unnest(v)::FLOAT AS value
    FROM lines WHERE reason IS NULL""",
    lines=_LINES,
)

UNION_SHARDS = build_query(
    """
    SELECT place AS batch, id, unnest(range(64))::INT AS component, unnest(v)::FLOAT AS value
    FROM (SELECT *, dense_rank() OVER (ORDER BY side, file_name)::INT AS place FROM lines)
    WHERE reason IS NULL""",
    lines=_LINES,
)

REJECT_SHARD_LINES = build_query(
    """
    SELECT side, file_name, line_no, field_count, reason,
           if(reason = 'bad_number', bad, NULL)::INT AS component
    FROM lines WHERE reason IS NOT NULL""",
    lines=_LINES,
)

NORMALIZE_ROLE_IDS = build_query(
    f"""
    SELECT *, count(*) OVER (PARTITION BY roleid) AS spellings
    FROM (SELECT id AS raw_id, {normalize_id("id")} AS roleid, count(*) AS line_count
          FROM lines WHERE id != '' GROUP BY id)""",
    lines=select_parsed_lines("player_lines"),
)

PACK_VECTOR_TABLES = build_query(
    f"""
    SELECT side, id, unnest(range(64))::INT AS component, unnest(v)::FLOAT AS value
    FROM vectors WHERE id IS NOT NULL AND {is_valid_vector("v")}""",
    vectors=_VECTORS,
)

CHECK_VECTOR_TABLES = build_query(
    f"""
    SELECT side, id, count(*) AS row_count,
           count(*) FILTER (NOT {is_valid_vector("v")}) AS damaged_rows,
           count(*) FILTER (len(list_filter(v, lambda x: x = 0)) = 64) AS zero_rows,
           count(DISTINCT v) FILTER ({is_valid_vector("v")}) AS distinct_vectors
    FROM vectors GROUP BY side, id
    HAVING id IS NULL OR row_count > 1 OR damaged_rows > 0 OR zero_rows > 0""",
    vectors=_VECTORS,
)

PROFILE_COMPONENTS = build_query(
    """
    SELECT side, component, count(present) - count(value) AS null_count,
           count(value) - count(finite) AS nonfinite_count, count(finite) AS finite_count,
           min(finite) AS min_value, max(finite) AS max_value,
           avg(finite) AS mean_value, stddev_pop(finite) AS std_value
    FROM (SELECT unnest(['player', 'club']) AS side, i::INT AS component FROM range(64) AS t(i))
    LEFT JOIN (SELECT *, true AS present, if(isfinite(value), value, NULL) AS finite
               FROM components)
    USING (side, component)
    GROUP BY side, component""",
    components=f"""
        SELECT side, unnest(range(64))::INT AS component, unnest(v) AS value FROM ({_VECTORS})""",
)

RECONCILE_VECTOR_SOURCES = build_query(
    """
    SELECT side, id, count(*) FILTER (in_files) AS line_count,
           count(*) FILTER (NOT in_files) AS row_count, max(nearest) AS gap,
           CASE WHEN row_count = 0 THEN 'files_only' WHEN line_count = 0 THEN 'table_only'
                WHEN gap <= 1e-10 THEN 'same' ELSE 'differs' END AS status
    FROM gaps GROUP BY side, id""",
    sources=f"""
        SELECT side, if(side = 'player', {normalize_id("id")}, id) AS id, v, true AS in_files
        FROM ({_LINES}) WHERE reason IS NULL
        UNION ALL
        SELECT side, id::VARCHAR, v, false
        FROM ({_VECTORS}) WHERE id IS NOT NULL AND {is_valid_vector("v")}""",
    gaps=f"""
        SELECT *, (SELECT min({distance("a.v", "b.v")}) FROM sources b
                   WHERE b.side = a.side AND b.id = a.id AND b.in_files != a.in_files) AS nearest
        FROM sources a""",
)
