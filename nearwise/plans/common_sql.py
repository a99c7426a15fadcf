"""Shared SQL fragments for the plans' DuckDB reference queries.

The queries compare all pairs and use no library code, so tests can use them as an independent
reference. A vector relation has a unique row number ``n`` and a list of doubles ``v``.
"""

_COMPONENTS = ", ".join(f"v{i}" for i in range(64))
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def build_query(select: str, **ctes: str) -> str:
    """Prefix ``select`` with the given materialized CTEs, in order."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\n{select}"


def is_valid_vector(v: str) -> str:
    return f"coalesce(len({v}) = 64 AND len(list_filter({v}, lambda x: isfinite(x))) = 64, false)"


def distance(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda z: (z[1] - z[2]) * (z[1] - z[2])))"


def dot_product(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda z: z[1] * z[2]))"


def numbered(subquery: str) -> str:
    return f"SELECT row_number() OVER () AS n, * FROM ({subquery})"


def packed(table: str, key: str) -> str:
    return f"SELECT {key}, [{_COMPONENTS}]::DOUBLE[] AS v FROM {table}"


def select_valid_rows(table: str, key: str) -> str:
    return numbered(
        f"FROM ({packed(table, key)}) WHERE {key} IS NOT NULL AND {is_valid_vector('v')}"
    )


def deduplicate_by_id(table: str, key: str) -> str:
    return numbered(
        f"SELECT {key}, min(v) AS v FROM ({select_valid_rows(table, key)}) GROUP BY {key}"
    )


def with_ranked_cells(vectors: str) -> str:
    """Add all ``start_centres`` cells (``cells``) and their distances (``reach``), nearest first."""
    return f"""
        SELECT * EXCLUDE (cell, d),
               list(cell ORDER BY d, cell) AS cells, list(d ORDER BY d) AS reach
        FROM (SELECT x.*, s.cell, {distance("x.v", "s.centre::DOUBLE[]")} AS d
              FROM ({vectors}) x, start_centres s)
        GROUP BY ALL"""


def within(nprobe: int | str) -> str:
    """Return a predicate that is true when query ``q`` probes the cell of candidate ``c``.

    Both relations must come from ``with_ranked_cells``.
    """
    return f"list_contains(list_slice(q.cells, 1, {nprobe}), c.cells[1])"


def nearest(
    queries: str,
    candidates: str,
    predicate: str = "true",
    k: str = "100",
    key: str = "clubid",
) -> str:
    """Join each query to its ``k`` nearest candidates that satisfy ``predicate``.

    Adds the candidate's ``key``, ``distance`` and ``ranking``.
    """
    return f"""
        SELECT q.*, h.* EXCLUDE (n)
        FROM {queries} q JOIN (
            SELECT *,
                (row_number() OVER (PARTITION BY n ORDER BY distance, {key}) - 1)::INT AS ranking
            FROM (SELECT q.n, c.{key}, {distance("q.v", "c.v")} AS distance
                  FROM {queries} q, {candidates} c WHERE {predicate})) h USING (n)
        WHERE ranking < {k}"""


def select_latest(subquery: str, key: str, order_by: str) -> str:
    return f"FROM ({subquery}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def normalize_id(text: str) -> str:
    """Truncate a numeric id to its integer part after applying any exponent; keep other ids as is."""
    whole, fraction, exponent = (
        rf"regexp_extract({text}, '^[+-]?([0-9]*)\.?([0-9]*)[eE]?(.*)', {i})"
        for i in (1, 2, 3)
    )
    decimal_position = f"len({whole}) + coalesce(try_cast({exponent} AS DOUBLE), 0)"
    width = f"least(greatest({decimal_position}, 0), len({text}) + 20)::INT"
    digits = (
        f"if({text}[1] = '-', '-0', '0') || rpad({whole} || {fraction}, {width}, '0')"
    )
    integer = f"if(regexp_full_match({text}, '{_NUMBER_PATTERN}'), try_cast({digits} AS BIGINT), NULL)"
    return f"coalesce({integer}::VARCHAR, {text})"


def select_parsed_lines(table: str) -> str:
    is_valid_number = f"regexp_full_match(x, '{_NUMBER_PATTERN}') AND coalesce(isfinite(try_cast(x AS FLOAT)), false)"
    return f"""
        SELECT file_name, line_no, dense_rank() OVER (ORDER BY file_name)::INT AS batch,
               fields[1] AS id, len(fields)::INT AS field_count,
               list_transform(fields[2:], lambda x: try_cast(x AS FLOAT)::DOUBLE) AS v,
               list_position(list_transform(fields[2:], lambda x: {is_valid_number}), false) - 1 AS bad,
               CASE WHEN trim(line, ' ') = '' THEN 'blank'
                    WHEN len(fields) != 65 THEN 'field_count'
                    WHEN fields[1] = '' THEN 'empty_id'
                    WHEN bad >= 0 THEN 'bad_number' END AS reason
        FROM (SELECT *, list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS fields
              FROM {table} WHERE contains(file_name, 'part-') AND file_name[1] NOT IN ('.', '_'))"""


PLAYER_ROWS = select_valid_rows("players", "roleid")
CLUB_ROWS = select_valid_rows("clubs", "clubid")
PLAYERS = deduplicate_by_id("players", "roleid")
CLUBS = deduplicate_by_id("clubs", "clubid")

REQUESTS = numbered(f"""
    SELECT DISTINCT * EXCLUDE (embedding), embedding::DOUBLE[] AS v
    FROM search_requests WHERE {is_valid_vector("embedding")}""")

LATEST_REQUESTS = select_latest(
    f"FROM ({REQUESTS}) WHERE roleid IS NOT NULL",
    "roleid",
    "sent_at DESC NULLS LAST, request_id DESC",
)

CLUB_STATES = f"""
    SELECT clubid, v, NULL AS changed_at, NULL AS update_id FROM ({CLUBS})
    UNION ALL
    SELECT DISTINCT clubid, if(kind = 'put', embedding::DOUBLE[], NULL), changed_at, update_id
    FROM club_updates WHERE kind = 'delete' OR (kind = 'put' AND {is_valid_vector("embedding")})"""

UPDATED_CLUBS = numbered(f"""
    SELECT clubid, v, update_id
    FROM ({select_latest(CLUB_STATES, "clubid", "changed_at DESC NULLS LAST, update_id DESC")})
    WHERE v IS NOT NULL""")


def index_search_ctes(
    nprobe: int, queries: str = PLAYERS, candidates: str = CLUBS
) -> dict[str, str]:
    """Return the CTEs ``p``, ``c`` and ``hits`` for an index search using ``start_centres``."""
    return {
        "p": with_ranked_cells(queries),
        "c": with_ranked_cells(candidates),
        "hits": nearest("p", "c", within(nprobe)),
    }
