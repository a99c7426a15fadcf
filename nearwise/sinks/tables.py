"""Catalog table sink for search results."""

from pyspark.sql import DataFrame, SparkSession

from nearwise.config import require_choice
from nearwise.sinks.csv import WRITE_MODES
from nearwise.sources.catalog import location_clause, quote_table_name


def ensure_result_table(
    spark: SparkSession, table_name: str, location: str | None = None
) -> None:
    """Create the result table if it does not exist.

    If ``location`` is set, the table is external and dropping it leaves its files in place.
    """
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {quote_table_name(table_name)} (
            roleid STRING COMMENT 'The player that was searched for',
            clubid STRING COMMENT 'A club near that player',
            ranking INT COMMENT 'The place of the club in the list, from 0',
            distance DOUBLE COMMENT 'Squared Euclidean distance between their vectors')
        USING parquet {location_clause(location) if location else ""}
        COMMENT 'The nearest clubs of each player'""")


def write_table(df: DataFrame, table_name: str, mode: str = "append") -> None:
    """Write to a table in ``append`` or ``overwrite`` mode, keeping its definition and comments."""
    require_choice("mode", mode, WRITE_MODES)
    target = quote_table_name(table_name)
    columns = df.sparkSession.table(target).columns
    df.select(columns).write.insertInto(target, overwrite=mode == "overwrite")
