"""Streaming jobs that incrementally maintain the index and its centres from club updates."""

import logging
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearwise.config import DIM, NLIST, require_positive
from nearwise.kernels.centres import Centres
from nearwise.operators.kmeans import (
    Iteration,
    run_lloyd_iteration,
    settle_centroids,
    train_centroids,
)
from nearwise.operators.updates import rejected_updates, winning_updates
from nearwise.operators.vectors import check_vectors, stage_table
from nearwise.sinks.quarantine import folder_for
from nearwise.storage.files import Location
from nearwise.storage.index_store import IndexStore
from nearwise.storage.models import load_centres_and_notes, save_centres
from nearwise.streaming.batches import for_each_batch, quarantine_stream

log = logging.getLogger(__name__)


def maintain_index(
    updates: DataFrame,
    store: IndexStore,
    progress: str,
    *,
    max_drift: float | None = None,
    nlist: int = NLIST,
    dim: int = DIM,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Apply puts and deletes to a stored index. This job must be the index's only writer.

    Streaming state holds each club's latest update, so stale and duplicate updates have no effect.
    Each batch is a single commit, after which the index is searchable. Rejected updates are written
    to ``<index path>_quarantine``.

    If ``max_drift`` is set, each batch's vector-to-centre distances are added to the index's
    running totals in the same commit, and then ``retrain_if_drifted`` is called.
    """

    def apply_batch(changes_df: DataFrame, _: int) -> None:
        if max_drift is None:
            store.apply(changes_df)
            return
        iteration = run_lloyd_iteration(
            changes_df.filter("vector IS NOT NULL"), store.centres()
        )
        store.apply(
            changes_df,
            **_accumulate_distance_totals(iteration, store.table.current().properties),
        )
        retrain_if_drifted(store, max_drift, nlist)

    quarantine_dir = folder_for(store.table.root.path)
    return [
        for_each_batch(
            winning_updates(updates, "clubid", dim),
            apply_batch,
            f"{progress}/index",
            every,
        ),
        quarantine_stream(
            rejected_updates(updates, dim),
            quarantine_dir,
            f"{progress}/quarantine",
            every,
        ),
    ]


def create_trained_index(
    path: str, candidates: DataFrame, nlist: int = NLIST, dim: int = DIM
) -> IndexStore:
    """Train and store an index with its baseline ``spread``. An empty index gets a single cell."""
    staged = stage_table(candidates)
    centres = train_centroids(staged, nlist) or Centres.numbered(np.zeros((1, dim)))
    baseline = _compute_drift_baseline(run_lloyd_iteration(staged.frame, centres))
    return IndexStore.create(path, staged.frame, centres, **baseline)


def retrain_if_drifted(store: IndexStore, max_drift: float, nlist: int = NLIST) -> bool:
    """Retrain the centres if the index's spread has grown by more than the fraction ``max_drift``.

    Spread is the mean distance from clubs to their centres. It is tracked with running totals over
    ingested vectors, so no data is scanned until drift is detected. Training warm-starts from the
    current centres unless there are too few, and the new centres are committed only if they reduce
    the spread. Readers keep using the old version until that commit.
    """
    version = store.table.current()
    stats = defaultdict(float, version.properties)
    if stats["distances"] <= (1 + max_drift) * stats["spread"] * stats["vectors"]:
        return False
    inverted_lists_df = store.lists(version)
    centres = store.centres(version)
    clubs = stage_table(
        inverted_lists_df.select(inverted_lists_df.columns[0], "vector")
    )
    current_fit = run_lloyd_iteration(clubs.frame, centres)
    if len(centres) < min(nlist, clubs.rows):
        centres = train_centroids(clubs, nlist)
    else:
        centres = settle_centroids(clubs.frame, current_fit.moved)
    new_fit = run_lloyd_iteration(clubs.frame, centres)
    if new_fit.objective >= current_fit.objective:
        store.table.set_properties(**_compute_drift_baseline(current_fit))
        return False
    store.reassign(centres, **_compute_drift_baseline(new_fit))
    log.info(
        "retraining cut the spread by %.1f%%",
        100 - 100 * new_fit.objective / current_fit.objective,
    )
    return True


def _accumulate_distance_totals(iteration: Iteration, previous_totals: dict) -> dict:
    increments = {
        "vectors": int(iteration.counts.sum()),
        "distances": iteration.objective,
    }
    return {
        name: previous_totals.get(name, 0) + value for name, value in increments.items()
    }


def _compute_drift_baseline(iteration: Iteration) -> dict:
    totals = _accumulate_distance_totals(iteration, {})
    return {**totals, "spread": totals["distances"] / max(totals["vectors"], 1)}


def train_streaming_centres(
    updates: DataFrame,
    start: Centres,
    folder: str,
    progress: str,
    *,
    iterations: int = 3,
    dim: int = DIM,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Run streaming k-means, keeping each centre at the running mean of its assigned put vectors.

    Earlier batches contribute only through per-cell means and counts. These are saved in
    ``folder`` by batch id, so a replayed batch is detected and skipped.
    """
    require_positive(iterations=iterations)
    spark = updates.sparkSession
    puts_df = check_vectors(
        updates.filter("kind = 'put'").select("update_id", "vector"), dim, "drop"
    )

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = f"{folder}/{batch_id:012d}.parquet"
        if Location(spark, path).exists():
            return
        previous_centres, previous_counts = load_latest_centres(spark, folder, start)
        centres = previous_centres
        for _ in range(iterations):
            iteration = run_lloyd_iteration(batch_df, centres)
            counts = previous_counts + iteration.counts
            weights = (iteration.counts / np.maximum(counts, 1))[:, None]
            weighted_means = (
                1 - weights
            ) * previous_centres.vectors + weights * iteration.moved.vectors
            centres = Centres(start.cells, weighted_means)
        save_centres(spark, centres, path, counts=counts.tolist())

    return [
        for_each_batch(
            puts_df.dropDuplicates(["update_id"]), train_on_batch, progress, every
        )
    ]


def load_latest_centres(
    spark: SparkSession, folder: str, start: Centres
) -> tuple[Centres, np.ndarray]:
    """Load the latest centres and per-cell vector counts saved by ``train_streaming_centres``."""
    latest = Location(spark, folder).last()
    if latest is None:
        return start, np.zeros(len(start), np.int64)
    centres, metadata = load_centres_and_notes(spark, latest.path)
    return centres, np.array(metadata["counts"], np.int64)
