"""Resumable nearest-neighbour search over sharded input."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwise.config import BATCH_NPROBE, DIM, K, require_positive
from nearwise.jobs.csv_retrieval import screen_lines
from nearwise.operators.index import IvfIndex
from nearwise.operators.neighbors import to_batch_result
from nearwise.operators.tasks import create_local_dataframe
from nearwise.sinks import quarantine
from nearwise.sinks.csv import (
    MAX_BATCH_ROWS,
    read_result_csv,
    set_aside,
    write_csv_batches,
)
from nearwise.sources.shards import (
    number_shards,
    player_vectors,
    read_shard_lines,
    with_batches,
)
from nearwise.storage.files import Location


class LedgerEntry(NamedTuple):
    """Commit record for a batch whose results have been fully written."""

    batch: int
    file_name: str
    valid_lines: int
    rejected_lines: int


_LEDGER_COLUMNS = (
    "batch INT, file_name STRING, valid_lines BIGINT, rejected_lines BIGINT"
)


class ShardRun:
    """Resumable job that searches player shards and writes results to ``<output>/batch=<n>``.

    A batch is committed to the ledger in ``<output>/_ledger`` only after its files are written.
    Rerunning with the same output skips committed batches and overwrites uncommitted partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        players: str,
        index: IvfIndex,
        output: str,
        *,
        nprobe: int = BATCH_NPROBE,
        k: int = K,
        dim: int = DIM,
        max_rows: int = MAX_BATCH_ROWS,
        on_invalid: str = "quarantine",
    ):
        require_positive(nprobe=nprobe, k=k, dim=dim, max_rows=max_rows)
        self.spark, self.index = spark, index
        self.nprobe = nprobe
        self.k = k
        self.dim = dim
        self.max_rows = max_rows
        quarantine_sink = quarantine.to_partitions(
            quarantine.folder_for(output, "player"), "batch"
        )
        self._reject = quarantine.under_policy(on_invalid, quarantine_sink)
        self.output = Location(spark, output)
        self.lines = read_shard_lines(spark, players)
        self.batches = number_shards(self.lines, players)
        self._ledger = self.output / "_ledger"
        self._ledger.make_folder()

    def ledger(self) -> list[LedgerEntry]:
        """Return the committed batches, raising ``ValueError`` if their shards were renumbered."""
        commits = ((self._ledger / name).read_json() for name in self._ledger.names())
        entries = [LedgerEntry(**entry) for commit in commits for entry in commit]
        for entry in entries:
            if self.batches.get(entry.file_name) != entry.batch:
                raise ValueError(
                    f"{entry.file_name} is no longer shard {entry.batch} of the input"
                )
        return entries

    def pending(self) -> list[str]:
        """Return the names of the shards not yet committed to the ledger."""
        committed = {entry.file_name for entry in self.ledger()}
        return [name for name in self.batches if name not in committed]

    def finish(self, shards_per_step: int = 1000) -> None:
        """Search and commit all pending shards. An interruption loses at most one step's work."""
        require_positive(shards_per_step=shards_per_step)
        pending = self.pending()
        for start in range(0, len(pending), shards_per_step):
            self.record(self.search(pending[start : start + shards_per_step]))

    def search(self, shards: list[str]) -> list[LedgerEntry]:
        """Search the shards in parallel, write the results and return the entries to commit."""
        batch_ids = {name: self.batches[name] for name in shards}
        lines_df = with_batches(
            self.lines.filter(F.col("file_name").isin(shards)), batch_ids
        )
        parsed_df = screen_lines(lines_df, self.dim, self._reject)
        knn_df = self.index.search_lists(
            player_vectors(parsed_df, "batch"), self.k, self.nprobe
        )
        result_df = to_batch_result(knn_df, "batch")

        # The write only overwrites partitions it has rows for, so move stale ones aside first.
        for partition in set(self.output.names()) & {
            f"batch={n}" for n in batch_ids.values()
        }:
            set_aside(self.output / partition, self.output.path)
        write_csv_batches(result_df, self.output.path, self.max_rows, mode="replace")

        counts_df = parsed_df.groupBy("batch").agg(
            F.expr("count_if(reason IS NULL)"), F.count("reason")
        )
        counts = {batch: line_counts for batch, *line_counts in counts_df.collect()}
        return [
            LedgerEntry(n, name, *counts.get(n, (0, 0)))
            for name, n in batch_ids.items()
        ]

    def record(self, entries: list[LedgerEntry]) -> None:
        """Atomically commit entries to the ledger."""
        if entries:
            commit_file = self._ledger / f"{entries[0].batch:012d}.json"
            commit_file.write_json([entry._asdict() for entry in entries])

    def totals(self) -> DataFrame:
        """Return the ledger with ``rows_written`` and ``distance_sum`` from each batch's output."""
        output_stats_df = (
            read_result_csv(self.spark, self.output.path, by="batch INT")
            .groupBy("batch")
            .agg(
                F.count("*").alias("rows_written"),
                F.sum("distance").alias("distance_sum"),
            )
        )
        ledger_df = create_local_dataframe(self.spark, self.ledger(), _LEDGER_COLUMNS)
        return ledger_df.join(output_stats_df, "batch", "left").fillna(0)
