"""Assign vectors to the cells of their nearest centres, without shuffling the vectors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwise.config import MAX_CELLS, require_positive
from nearwise.kernels.arrays import rows_to_lists, to_matrix, to_numpy
from nearwise.kernels.centres import Centres
from nearwise.kernels.metrics import SQUARED_L2, Metric
from nearwise.operators.tasks import with_batch_columns


def centres_from_frame(df: DataFrame) -> Centres:
    """Load centres from a DataFrame with a unique cell id and a vector column, in that order."""
    rows = df.take(MAX_CELLS + 1)
    if len(rows) > MAX_CELLS:
        raise ValueError(f"an index may have at most {MAX_CELLS} cells")
    vectors_by_cell = {row[0]: row[1] for row in rows}
    if len(vectors_by_cell) != len(rows) or None in vectors_by_cell:
        raise ValueError("every centre needs a cell number of its own")
    cells = sorted(vectors_by_cell)
    vectors = pa.array(
        [vectors_by_cell[cell] for cell in cells], pa.list_(pa.float64())
    )
    return Centres(
        np.array(cells, np.int64), to_matrix(vectors, len(rows[0][1]) if rows else 0)
    )


def cell_frame(
    spark: SparkSession, centres: Centres, **columns: np.ndarray
) -> DataFrame:
    """Build a DataFrame with one row per cell and one column per array of values or vectors."""
    values = {
        name: rows_to_lists(x) if x.ndim == 2 else x for name, x in columns.items()
    }
    return spark.createDataFrame(pa.table({"cell": centres.cells, **values}))


def cell_totals(df: DataFrame, centres: Centres, agg_expr: Column) -> np.ndarray:
    """Compute an integer aggregate per ``cell``, in centre order. Empty cells get 0."""
    cells, values = map(to_numpy, df.groupBy("cell").agg(agg_expr).toArrow().columns)
    totals = np.zeros(len(centres), np.int64)
    totals[centres.slots(cells)] = values
    return totals


def with_cell_columns(
    df: DataFrame,
    centres: Centres,
    columns_ddl: str,
    compute_fn: Callable[[pa.RecordBatch], list],
    num_nearest: int = 1,
) -> DataFrame:
    """Append columns computed from each row's ``num_nearest`` nearest centres.

    Returns no rows if there are no centres.
    """
    input_df = df if len(centres) else df.filter(F.lit(False))
    return with_batch_columns(
        input_df, columns_ddl, compute_fn, min(num_nearest, len(centres))
    )


def assign_cells(
    df: DataFrame, centres: Centres, metric: Metric = SQUARED_L2
) -> DataFrame:
    """Add each row's ``cell`` and ``centre_distance``, breaking ties by lowest cell id."""

    def find_nearest_cell(batch: pa.RecordBatch) -> list:
        slots, distances = centres.nearest(metric.candidate_points(batch, centres.dim))
        return [centres.cells[slots[:, 0]], distances[:, 0]]

    return with_cell_columns(
        df, centres, "cell long, centre_distance double", find_nearest_cell
    )


def with_probe_order(
    df: DataFrame, centres: Centres, nprobe: int, metric: Metric = SQUARED_L2
) -> DataFrame:
    """Add ``cells`` and ``centre_distances`` arrays for each row's ``nprobe`` nearest centres."""
    require_positive(nprobe=nprobe)

    def find_nearest_cells(batch: pa.RecordBatch) -> list:
        points = metric.query_points(batch, centres.dim)
        slots, distances = centres.nearest(points, nprobe, metric.for_centres())
        return [rows_to_lists(centres.cells[slots]), rows_to_lists(distances)]

    columns_ddl = "cells array<long>, centre_distances array<double>"
    return with_cell_columns(df, centres, columns_ddl, find_nearest_cells, nprobe)


def probe_cells(df: DataFrame, centres: Centres, nprobe: int) -> DataFrame:
    """Explode to one row per probed cell: ``probe`` (0-based), ``cell``, ``centre_distance``."""
    return (
        with_probe_order(df, centres, nprobe)
        .select("*", F.posexplode("cells").alias("probe", "cell"))
        .withColumn("centre_distance", F.expr("centre_distances[probe]"))
        .drop("cells", "centre_distances")
    )
