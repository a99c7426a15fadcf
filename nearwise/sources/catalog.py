"""Helpers for catalog tables named ``db::table`` or ``db.table``."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from nearwise.functions.vectors import quote_identifier
from nearwise.operators.vectors import pack_vectors
from nearwise.storage.scratch import create_scratch_folder


def quote_table_name(name: str) -> str:
    """Convert a ``db::table`` or ``db.table`` name to a quoted Spark identifier."""
    parts = re.split(r"::|\.", name)
    if not all(parts):
        raise ValueError(f"{name!r} is not a table name of the form db::table")
    return ".".join(map(quote_identifier, parts))


def read_vector_table(
    spark: SparkSession, table_name: str, dim: int | None = None
) -> DataFrame:
    """Read a catalog table as vectors. The first column is the id and the rest are components."""
    return pack_vectors(spark.table(quote_table_name(table_name)), dim=dim)


def location_clause(path: str) -> str:
    """Build an escaped SQL ``LOCATION`` clause for a database or table."""
    return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, db_name: str, location: str) -> None:
    """Create a database whose tables are stored under ``location``."""
    spark.sql(
        f"CREATE DATABASE {quote_table_name(db_name)} {location_clause(location)}"
    )


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Create a database in a scratch directory, yield its name and drop it on exit."""
    db_name = f"nearwise_{uuid.uuid4().hex}"
    create_database(spark, db_name, create_scratch_folder(spark, "database"))
    try:
        yield db_name
    finally:
        spark.sql(f"DROP DATABASE {db_name} CASCADE")


def register_parquet(spark: SparkSession, table_name: str, path: str) -> None:
    """Register existing Parquet data as an external table.

    The data is not copied, and dropping the table does not delete it.
    """
    spark.catalog.createTable(quote_table_name(table_name), path=path, source="parquet")
