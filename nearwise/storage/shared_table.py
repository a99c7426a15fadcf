"""An Arrow table shared in full with every Python worker."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import SparkSession

from nearwise.storage.scratch import Workspace, is_mounted

# Up to this size, a per-worker copy is small relative to the worker's own memory footprint.
MAX_BROADCAST_BYTES = 4 << 20


class SharedTable:
    """Distributes a bounded-size table to tasks, which capture ``read`` in a closure and call it.

    Each Python worker loads its own copy of a broadcast, and an executor runs several workers per
    core. If the checkpoint directory is mounted, larger tables are memory-mapped from a file there
    instead, so each node holds one copy. The file is deleted on ``release`` or application exit.
    """

    read: Callable[[], pa.Table]
    release: Callable[[], None]

    def __init__(self, spark: SparkSession, table: pa.Table):
        if table.nbytes > MAX_BROADCAST_BYTES and is_mounted(spark):
            workspace = Workspace(spark, "shared-table")
            path = (workspace / "table.arrow").mounted_path()
            with pa.OSFile(path, "wb") as file, pa.ipc.new_file(
                file, table.schema
            ) as writer:
                writer.write_table(table)
            self.read = partial(_read_memory_mapped, path)
            self.release = workspace.release
        else:
            broadcast = spark.sparkContext.broadcast(table)
            self.read = lambda: broadcast.value
            self.release = broadcast.destroy


def _read_memory_mapped(path: str) -> pa.Table:
    return pa.ipc.open_file(pa.memory_map(path)).read_all()
