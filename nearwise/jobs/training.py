"""Resumable k-means training with per-iteration checkpoints."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from nearwise.config import require_positive
from nearwise.kernels.centres import Centres
from nearwise.operators.kmeans import run_lloyd_iteration
from nearwise.operators.vectors import StagedTable, stage_table
from nearwise.storage.files import Location
from nearwise.storage.models import load_centres_and_notes, save_centres


class IterationMetrics(NamedTuple):
    """Metrics for one k-means iteration, measured before the centroid update."""

    iteration: int
    objective: float
    moved_rows: int
    empty_cells: int
    largest_cell: int


def train_until_converged(
    table: DataFrame | StagedTable,
    initial_centres: Centres,
    checkpoint_dir: str,
    max_iterations: int = 25,
    convergence_ratio: float = 0.999,
) -> tuple[Centres, list[IterationMetrics]]:
    """Run k-means until the objective is at least ``convergence_ratio`` times its previous value.

    Each iteration's centroids and metrics are saved as one file in ``checkpoint_dir``. Rerunning
    resumes from the latest checkpoint there. Returns the final centroids and the metrics history.
    """
    require_positive(max_iterations=max_iterations)
    staged = stage_table(table)
    spark = staged.frame.sparkSession
    previous_centres = None
    centres = initial_centres
    history = []
    for name in Location(spark, checkpoint_dir).names():
        saved_centres, metadata = load_centres_and_notes(
            spark, f"{checkpoint_dir}/{name}"
        )
        previous_centres, centres = centres, saved_centres
        history.append(IterationMetrics(**metadata))

    def converged() -> bool:
        return (
            len(history) > 1
            and history[-1].objective >= convergence_ratio * history[-2].objective
        )

    while (
        staged.rows
        and len(initial_centres)
        and len(history) < max_iterations
        and not converged()
    ):
        result = run_lloyd_iteration(staged.frame, centres, previous_centres)
        metrics = IterationMetrics(
            iteration=len(history) + 1,
            objective=result.objective,
            moved_rows=result.reassigned,
            empty_cells=int((result.counts == 0).sum()),
            largest_cell=int(result.counts.max()),
        )
        previous_centres, centres = centres, result.moved
        save_centres(
            spark,
            centres,
            f"{checkpoint_dir}/{metrics.iteration:06d}.parquet",
            **metrics._asdict(),
        )
        history.append(metrics)
    return centres, history
