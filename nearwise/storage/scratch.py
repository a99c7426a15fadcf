"""Scratch storage for intermediate data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from nearwise.config import temporary_spark_conf
from nearwise.storage.files import CheckpointFolder, Location, TemporaryFolder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scoped_checkpoints: ContextVar[list[CheckpointFolder] | None] = ContextVar(
    "checkpoints", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    Only local mode may leave both unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_root = Location(spark, f"file://{tempfile.gettempdir()}")
        checkpoint_dir = TemporaryFolder(temp_root, "nearwise").path
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def is_mounted(spark: SparkSession) -> bool:
    """Return whether there is a checkpoint directory that every node can open as a local path."""
    try:
        checkpoint_dir = get_checkpoint_dir(spark)
    except RuntimeError:
        return False
    return Location(spark, checkpoint_dir).mounted_path() is not None


class Workspace(TemporaryFolder):
    """Holds intermediate tables under the checkpoint directory and deletes them on context exit."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(Location(spark, get_checkpoint_dir(spark)), label)

    def store(
        self, frame: DataFrame, options: dict[str, str] | None = None
    ) -> DataFrame:
        """Materialize a DataFrame as compressed Parquet and clean up its upstream shuffle files.

        ``options`` are passed to Spark's Parquet writer.
        """
        path = (self / uuid.uuid4().hex).path
        with temporary_spark_conf(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
            frame.write.options(**options or {}).parquet(path, compression="zstd")
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    def store_with_totals(
        self, frame: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        """Store a DataFrame and compute named aggregates in one pass. Null results become 0."""
        return _materialize_with_totals(self.store, frame, aggregates)


class CheckpointGroup:
    """Tracks checkpoints so they can be deleted together instead of accumulating."""

    def __init__(self) -> None:
        self._folders: list[CheckpointFolder] = []

    @contextmanager
    def gathering(self) -> Iterator[None]:
        """Track the checkpoints created by the current thread inside the ``with`` block."""
        token = _scoped_checkpoints.set(self._folders)
        try:
            yield
        finally:
            _scoped_checkpoints.reset(token)

    def release(self) -> None:
        """Delete the tracked checkpoints, invalidating any DataFrames that read them."""
        while self._folders:
            self._folders.pop().release()


@contextmanager
def checkpoint_scope() -> Iterator[None]:
    """Delete the checkpoints created inside the ``with`` block on exit."""
    group = CheckpointGroup()
    try:
        with group.gathering():
            yield
    finally:
        group.release()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    return Workspace(spark, label).path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so its rows and partitions stay fixed."""
    get_checkpoint_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if (folders := _scoped_checkpoints.get()) is not None:
        folders.append(CheckpointFolder(checkpointed_df))
    return checkpointed_df


def checkpoint_with_totals(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute named aggregates in one pass. Null results become 0."""
    return _materialize_with_totals(checkpoint, frame, aggregates)


def _materialize_with_totals(
    materialize: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    aggregates: dict[str, Column],
) -> tuple[DataFrame, dict]:
    observation = Observation()
    columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(frame.observe(observation, *columns))
    return materialized_df, {
        name: total or 0 for name, total in observation.get.items()
    }
