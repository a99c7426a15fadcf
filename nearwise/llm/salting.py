"""Salted aggregations and joins for attaching group-level values to rows with skewed keys.

Each row is assigned one of ``NUM_SALTS`` salts. The aggregation, which Spark partially computes
before the shuffle, also records the salts used by each key, so the key's aggregates are replicated
only for those salts. Rows are then joined on key and salt. Hot keys do not need to be identified in
advance, and adaptive query execution can split any partition that is still too large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One salt per bit of a long, so a key's salts fit in a single bitmask.
NUM_SALTS = 64


def compute_salt(*columns: str) -> Column:
    """Compute a row's salt by hashing ``columns``, which together should be nearly unique."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS)).cast("int")


def salted_aggregate(
    salted_df: DataFrame,
    key: list[str],
    having: Column | None = None,
    **aggregates: Column
) -> DataFrame:
    """Aggregate by ``key``, filter by ``having``, and emit one row per ``salt`` the key uses."""
    aggregated_df = salted_df.groupBy(key).agg(
        F.expr("bit_or(shiftleft(1L, salt))").alias("salts"),
        (F.lit(True) if having is None else having).alias("wanted"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))).alias("salt")
    replicated_df = aggregated_df.filter("wanted").select("*", all_salts)
    return replicated_df.filter("getbit(salts, salt) = 1").select(
        *key, "salt", *aggregates
    )


def get_duplicate_rows(
    rows: DataFrame, key: list[str], salt_by: list[str], **aggregates: Column
) -> DataFrame:
    """Return all rows with a duplicate ``key``, joined with their group's ``aggregates``.

    ``rows`` is scanned twice, so it should be materialised or cheap to recompute.
    """
    salted_df = rows.withColumn("salt", compute_salt(*salt_by))
    duplicate_keys_df = salted_aggregate(salted_df, key, F.count("*") > 1, **aggregates)
    return salted_df.join(duplicate_keys_df.hint("shuffle_hash"), [*key, "salt"]).drop(
        "salt"
    )


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted join to a lookup table with one row per ``key``. ``rows`` is scanned twice."""
    salted_df = rows.withColumn("salt", compute_salt(*salt_by))
    replicated_df = salted_aggregate(salted_df, [key]).join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")
