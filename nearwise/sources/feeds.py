"""Streaming Parquet sources for the search request, club update and club visit feeds."""

from pyspark.sql import DataFrame, SparkSession

REQUEST_SCHEMA = (
    "request_id BIGINT, roleid BIGINT, realm STRING, wanted INT, embedding ARRAY<FLOAT>, "
    "sent_at TIMESTAMP, received_at TIMESTAMP"
)
UPDATE_SCHEMA = (
    "update_id BIGINT, clubid BIGINT, kind STRING, embedding ARRAY<FLOAT>, "
    "changed_at TIMESTAMP, received_at TIMESTAMP"
)
VISIT_SCHEMA = "visit_id BIGINT, roleid BIGINT, clubid BIGINT, visited_at TIMESTAMP, joined BOOLEAN"


def with_vector(feed_df: DataFrame) -> DataFrame:
    """Rename ``embedding`` to ``vector`` so the feed can be used as a vector table."""
    return feed_df.withColumnRenamed("embedding", "vector")


def stream_feed(
    spark: SparkSession, input_dir: str, schema: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return with_vector(reader.parquet(input_dir))
