"""Retrieval job that reads query and candidate catalog tables and writes a result table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwise.config import DIM, NLIST, NPROBE, K, require_choice, require_positive
from nearwise.operators.knn import ivf_knn_join
from nearwise.operators.neighbors import to_result
from nearwise.operators.vectors import check_vectors, id_column, invalid_row_reason
from nearwise.sinks import quarantine
from nearwise.sinks.csv import WRITE_MODES
from nearwise.sinks.tables import ensure_result_table, write_table
from nearwise.sources.catalog import read_vector_table


def retrieve_table(
    spark: SparkSession,
    players: str,
    clubs: str,
    output: str,
    *,
    nlist: int = NLIST,
    nprobe: int = NPROBE,
    k: int = K,
    dim: int = DIM,
    mode: str = "append",
    on_invalid: str = "quarantine",
    location: str | None = None,
) -> None:
    """Train an IVF index on the clubs and write the ``k`` nearest clubs for each player row.

    Args:
        players: Query table as ``db::table``, with an id followed by ``dim`` numeric columns.
        clubs: Candidate table, in the same format as ``players``.
        output: Result table, created if it does not exist.
        nlist: Number of IVF cells to train.
        nprobe: Number of cells to probe per player.
        mode: ``append`` or ``overwrite``. Applies to both the result and quarantine tables.
        on_invalid: ``quarantine`` writes invalid rows to the table ``<output>_quarantine`` with
            a rejection reason; ``fail`` raises ``InvalidInput`` before any result is written.
        location: Storage path for a new result table. Defaults to the database's directory.
    """
    require_positive(nlist=nlist, nprobe=nprobe, k=k, dim=dim)
    require_choice("mode", mode, WRITE_MODES)
    reject = quarantine.under_policy(
        on_invalid, quarantine.to_table(f"{output}_quarantine", mode)
    )

    queries = read_vector_table(spark, players, dim).toDF("roleid", "vector")
    candidates = read_vector_table(spark, clubs, dim).toDF("clubid", "vector")
    reject(
        _get_invalid_rows(queries, "player", dim).union(
            _get_invalid_rows(candidates, "club", dim)
        )
    )

    queries, candidates = (
        check_vectors(df, dim, "drop") for df in (queries, candidates)
    )
    result_df = to_result(ivf_knn_join(queries, candidates, k, nlist, nprobe))
    ensure_result_table(spark, output, location)
    write_table(result_df, output, mode)


def _get_invalid_rows(df: DataFrame, side: str, dim: int) -> DataFrame:
    return df.select(
        F.lit(side).alias("side"),
        id_column(df).cast("string").alias("id"),
        "vector",
        invalid_row_reason(df, dim).alias("reason"),
    ).filter("reason IS NOT NULL")
