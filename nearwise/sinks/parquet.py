"""Parquet file sink."""

from pyspark.sql import DataFrame

# Vector components and distances rarely repeat, so dictionary encoding would only add overhead.
VECTOR_WRITE_OPTIONS = {"parquet.enable.dictionary": False}


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and return the stored copy."""
    df.write.options(**VECTOR_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
