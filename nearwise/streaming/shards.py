"""Streaming nearest-neighbor search over incoming player shard files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nearwise.config import BATCH_NPROBE, DIM, K, require_positive
from nearwise.operators.index import IvfIndex
from nearwise.operators.neighbors import to_batch_result
from nearwise.operators.tasks import run_concurrently
from nearwise.sinks import quarantine
from nearwise.sinks.csv import MAX_BATCH_ROWS, read_result_csv, write_csv_batches
from nearwise.sources.shards import (
    parse_lines,
    player_vectors,
    rejected_lines,
    stream_shard_lines,
    without_valid_text,
)
from nearwise.storage.files import Location
from nearwise.streaming.batches import for_each_batch


def retrieve_file_stream(
    spark: SparkSession,
    players_dir: str,
    index: IvfIndex,
    output: str,
    progress: str,
    *,
    nprobe: int = BATCH_NPROBE,
    k: int = K,
    dim: int = DIM,
    max_rows: int = MAX_BATCH_ROWS,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Write search results for each new file in ``players_dir`` to a subdirectory of ``output``.

    Each batch processes the available files without waiting for more, and is parsed once for both
    the results and the quarantine. Reprocessing a file overwrites its partition in each output, so
    the job is idempotent even if the streaming checkpoint is lost.
    """
    require_positive(
        nprobe=nprobe, k=k, max_rows=max_rows, files_per_batch=files_per_batch
    )
    Location(spark, output).make_folder()
    parsed_df = parse_lines(
        stream_shard_lines(spark, players_dir, files_per_batch), dim
    )
    parsed_df = without_valid_text(parsed_df).withColumn(
        "source", F.concat_ws(".", "file_name", "piece")
    )
    write_rejected = quarantine.to_partitions(
        quarantine.folder_for(output, "player"), "source"
    )

    def search_batch(batch_df: DataFrame) -> None:
        neighbors_df = index.search_lists(player_vectors(batch_df, "source"), k, nprobe)
        write_csv_batches(
            to_batch_result(neighbors_df, "source"),
            output,
            max_rows,
            "replace",
            "source",
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            spark,
            lambda: search_batch(batch_df),
            lambda: write_rejected(rejected_lines(batch_df)),
        )

    return [for_each_batch(parsed_df.drop("piece"), process_batch, progress, every)]


def read_streamed_results(spark: SparkSession, output: str) -> DataFrame:
    """Read the results of ``retrieve_file_stream`` with each row's source shard ``file_name``."""
    results_df = read_result_csv(spark, output, by="source STRING")
    file_name = F.regexp_replace("source", r"\.\w+\z", "").alias("file_name")
    return results_df.select(file_name, *results_df.columns[1:])
