"""Fixed-size uniform sampling that is deterministic regardless of partitioning.

A sample consists of the rows with the lowest hashes. Rows whose hash is too high to qualify are
filtered out before the shuffle, so only a small multiple of the sample size is shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwise.config import SEED, require_positive
from nearwise.operators.vectors import StagedTable, id_column, stage_table

OVERSAMPLING_FACTOR = 3.0


def sample_rows(
    table: DataFrame | StagedTable, size: int, seed: int = SEED
) -> StagedTable:
    """Sample ``size`` rows from a table with unique ids, or return all rows if it has fewer."""
    require_positive(size=size)
    df, row_count = (
        (table.frame, table.rows)
        if isinstance(table, StagedTable)
        else (table, table.count())
    )
    if row_count <= size:
        return stage_table(table)
    row_hash = _uniform_hash(seed, id_column(df))
    oversampled_df = df.filter(
        row_hash <= OVERSAMPLING_FACTOR * (size + 30) / row_count
    )
    return stage_table(oversampled_df.orderBy(row_hash, id_column(df)).limit(size))


def _uniform_hash(seed: int, *columns: Column) -> Column:
    """Hash the seed and columns to a deterministic, uniform value between 0 and 1."""
    return F.xxhash64(F.lit(seed), *columns) / 2.0**64 + 0.5
