"""DuckDB reference queries for the indexing plans that use predefined centroids."""

from nearwise.plans.common_sql import (
    CLUB_ROWS,
    PLAYER_ROWS,
    distance,
    with_ranked_cells,
    build_query,
)


def _kmeans_ctes(iterations: int) -> dict[str, str]:
    """Return the CTEs ``assigned<i>`` and ``centres<i>`` for each k-means iteration."""
    ctes = {
        "c": CLUB_ROWS,
        "centres0": "SELECT cell, centre::DOUBLE[] AS v FROM start_centres",
    }
    for i in range(1, iterations + 1):
        ctes[f"assigned{i}"] = f"""
            SELECT n, arg_min(cell, (d, cell)) AS cell, min(d) AS d
            FROM (SELECT n, cell, {distance("c.v", "s.v")} AS d FROM c, centres{i - 1} s)
            GROUP BY n"""
        ctes[f"centres{i}"] = f"""
            SELECT cell, coalesce(mean, v) AS v FROM centres{i - 1} LEFT JOIN (
                SELECT cell, list(x ORDER BY j) AS mean FROM (
                    SELECT cell, j, sum(v[j]) / count(*) AS x
                    FROM assigned{i} JOIN c USING (n), range(1, 65) AS t(j) GROUP BY cell, j)
                GROUP BY cell) USING (cell)"""
    return ctes


REFINE_CENTROIDS = build_query(
    """
    SELECT cell, unnest(range(64))::INT AS component, unnest(v) AS value,
           (SELECT count(*) FROM assigned10 a WHERE a.cell = s.cell) AS club_count
    FROM centres10 s""",
    **_kmeans_ctes(10),
)

CENTROID_CONVERGENCE = build_query(
    """
    FROM trace WHERE round_no <= coalesce((
        SELECT min(b.round_no) FROM trace a JOIN trace b ON b.round_no = a.round_no + 1
        WHERE b.objective >= 0.999 * a.objective), 25)""",
    **_kmeans_ctes(25),
    history=" UNION ALL ".join(
        f"SELECT {i} AS round_no, * FROM assigned{i}" for i in range(1, 26)
    ),
    trace="""
        SELECT round_no, sum(d) AS objective,
               count(*) FILTER (cell IS DISTINCT FROM earlier_cell) AS moved_rows,
               ((SELECT count(*) FROM start_centres) - count(DISTINCT cell))::INT AS empty_cells,
               max(members) AS largest_cell
        FROM (SELECT *, lag(cell) OVER (PARTITION BY n ORDER BY round_no) AS earlier_cell,
                     count(*) OVER (PARTITION BY round_no, cell) AS members FROM history)
        GROUP BY round_no""",
)

BUILD_INVERTED_LISTS = build_query(
    "SELECT clubid, cells[1] AS cell, reach[1] AS distance FROM c",
    c=with_ranked_cells(CLUB_ROWS),
)

PROBE_CELLS = build_query(
    """
    SELECT roleid, (i - 1)::INT AS probe, cells[i] AS cell, reach[i] AS distance
    FROM p, range(1, 11) AS t(i) WHERE i <= len(cells)""",
    p=with_ranked_cells(PLAYER_ROWS),
)

CELL_WORKLOAD = build_query(
    """
    SELECT cell, coalesce(members, 0) AS club_count, coalesce(visitors, 0) AS probe_count,
           club_count * probe_count AS pair_count, mean_distance, max_distance
    FROM start_centres
    LEFT JOIN (SELECT cells[1] AS cell, count(*) AS members, avg(reach[1]) AS mean_distance,
                      max(reach[1]) AS max_distance FROM c GROUP BY ALL) USING (cell)
    LEFT JOIN (SELECT cell, count(*) AS visitors
               FROM (SELECT unnest(cells[:10]) AS cell FROM p) GROUP BY ALL) USING (cell)""",
    p=with_ranked_cells(PLAYER_ROWS),
    c=with_ranked_cells(CLUB_ROWS),
)
