"""Default parameters, size limits and SparkSession helpers."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

DIM = 64
K = 100
NLIST = 100
NPROBE = 10
BATCH_NPROBE = 4
SEED = 42

# Every task holds all centroids in memory, so the number of cells is capped.
MAX_CELLS = 65_536

# Streaming state grows with the ids seen, so store it off-heap with changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class Limits:
    """Size thresholds for partitioning work, configured via ``spark.nearwise.<field>``."""

    broadcast_bytes: int = 128 << 20
    """Maximum measured index size to broadcast. Larger indexes are searched in tiles."""
    tile_queries: int = 65_536
    """Approximate number of queries per tile."""
    tile_candidates: int = 131_072
    """Approximate number of candidates per tile."""
    unindexed_rows: int = 16_384
    """Maximum candidate count for which an exact search skips centroid training."""
    task_rows: int = 1_000_000
    """Maximum number of rows with the same key to process in a single task."""
    sweep_queries: int = 1024
    """Minimum query count at which tiles are scanned per query band instead of shuffled."""
    lane_candidates: int = 16_000_000
    """Approximate maximum number of candidates read per task in a band scan."""

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        """Read the limits from the session config, falling back to the defaults."""
        values = (
            spark.conf.get(f"spark.nearwise.{f.name}", str(f.default))
            for f in fields(cls)
        )
        return cls(*map(int, values))


def require_positive(**params: int) -> None:
    """Raise ``ValueError`` if any keyword argument is less than 1."""
    for name, value in params.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def require_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **STATE_STORE_CONFIG,
        **(conf or {}),
    }
    builder = SparkSession.builder.appName("nearwise").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_spark_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark config values within a ``with`` block and restore them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    changed_keys = [key for key in values if original_values[key] != values[key]]
    for key in changed_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_values[key])


def create_streaming_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Derive a session with a RocksDB state store and, by default, one state partition per core.

    Spark fixes the state partition count to the shuffle partition count when a stream first starts.
    Unlike in a batch job, they cannot be coalesced, and each writes several files per micro-batch.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.nearwise.") or spark.conf.isModifiable(key):
            session.conf.set(key, value)
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    for key, value in {
        **STATE_STORE_CONFIG,
        "spark.sql.shuffle.partitions": partitions,
    }.items():
        session.conf.set(key, value)
    return session
