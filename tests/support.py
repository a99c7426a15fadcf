"""Shared test helpers."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

FORCE_SPLIT_LIMITS = {
    "broadcast_bytes": 0,
    "tile_queries": 150,
    "tile_candidates": 40,
    "unindexed_rows": 20,
    "task_rows": 100,
}


@contextmanager
def override_spark_conf(spark, values):
    """Set Spark session config values and unset them on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def limits(spark, **values):
    return override_spark_conf(
        spark, {f"spark.nearwise.{name}": value for name, value in values.items()}
    )


def rows(df) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is None, x) for x in row]
    )


def vector_table(spark, id_col, vectors, ids=None):
    """Create a DataFrame of vectors from a matrix. IDs default to the row indices."""
    vectors = np.asarray(vectors, np.float32)
    ids = np.arange(len(vectors)) if ids is None else ids
    vector_array = pa.array(vectors.tolist(), pa.list_(pa.float32()))
    return spark.createDataFrame(pa.table({id_col: ids, "vector": vector_array}))


def squared_distances(queries, candidates) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, summing dimensions in order in float64."""
    queries, candidates = np.asarray(queries, np.float64), np.asarray(
        candidates, np.float64
    )
    return sum(np.subtract.outer(q, c) ** 2 for q, c in zip(queries.T, candidates.T))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query with each Parquet file in `data_dir` as a view named after the file."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(conn.sql(sql).arrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and float64 rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_timestamp(field.type):
            expected_col = expected_col.cast(field.type)
        assert actual_col.type == expected_col.type, field.name
        if pa.types.is_float64(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=1e-14, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name
