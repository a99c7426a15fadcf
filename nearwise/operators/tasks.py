"""Helpers for partitioning DataFrames, processing Arrow batches and aggregating task results."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearwise.kernels.arrays import to_numpy
from nearwise.kernels.work import split_batches

# Spark's size estimate is used only for partitioning, never for broadcast decisions.
_BYTES_PER_TASK = 8 << 20
_MAX_WAVES = 8
_REDUCERS = {"sum": (np.add, F.sum, 0.0), "min": (np.minimum, F.min, np.inf)}


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_tasks_per_core(df: DataFrame) -> int:
    """Estimate the number of tasks per core from the DataFrame's size."""
    return estimate_size_bytes(df) // (_BYTES_PER_TASK * core_count(df)) + 1


def core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work.

    Spark sizes partitions by bytes, so a small DataFrame would otherwise use only a few cores.
    A large DataFrame already has enough partitions and is not shuffled.
    """
    tasks_per_core = _estimate_tasks_per_core(df)
    return (
        df.repartition(tasks_per_core * core_count(df))
        if tasks_per_core <= _MAX_WAVES
        else df
    )


def cluster_by(df: DataFrame, column: str) -> DataFrame:
    """Cluster rows by ``column`` for a partitioned write, splitting skewed partitions."""
    if _estimate_tasks_per_core(df) == 1:
        return df.repartition(core_count(df), column)
    return df.hint("rebalance", column)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple:
    """Run independent steps concurrently to keep all cores busy, and return results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return tuple(future.result() for future in futures)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it requires no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_batch_columns(
    df: DataFrame,
    columns_ddl: str,
    compute: Callable[[pa.RecordBatch], list],
    values_per_row: int = 1,
) -> DataFrame:
    """Append columns computed per Arrow batch, sizing batches for ``values_per_row`` working values."""
    schema = StructType([*df.schema.fields, *StructType.fromDDL(columns_ddl).fields])
    column_names = schema.fieldNames()

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, values_per_row):
            yield pa.record_batch([*batch.columns, *compute(batch)], column_names)

    return df.mapInArrow(append_columns, schema)


def reduce_summaries(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
    how: str = "sum",
) -> np.ndarray:
    """Return the element-wise ``sum`` or ``min`` of the arrays yielded by ``summarize``.

    Each task reduces its own arrays and Spark aggregates the partial results by element, so the
    driver collects only one array of ``shape`` regardless of the number of tasks.
    """
    numpy_reducer, spark_agg, identity = _REDUCERS[how]

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = reduce(
            numpy_reducer, summarize(batches), np.full(shape, identity)
        ).ravel()
        indices = np.flatnonzero(values != identity)
        yield pa.record_batch({"place": indices, "value": values[indices]})

    partials = df.mapInArrow(reduce_partition, "place long, value double")
    reduced = partials.groupBy("place").agg(spark_agg("value").alias("value")).toArrow()
    result = np.full(shape, identity)
    result.flat[to_numpy(reduced["place"])] = to_numpy(reduced["value"])
    return result
