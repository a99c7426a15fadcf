"""Joins that handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwise.config import Limits
from nearwise.functions.vectors import squared_l2
from nearwise.operators.vectors import StagedTable, stage_table

# Hot keys are broadcast, so only the most frequent ones are salted. Any other key then accounts
# for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | StagedTable,
    how: str,
    salt_by: list[str],
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table on its first column. ``how`` is ``inner`` or ``left``.

    The lookup table's size is measured, because Spark badly underestimates arrays and search
    output. It is broadcast if it fits in ``Limits.broadcast_bytes``. Otherwise both sides are
    shuffled: facts with a hot key (which may be null) are salted by the hash of ``salt_by``, and
    only the lookup rows for that key are replicated for each salt value.

    Hot keys are detected on ``keys``, a cheap-to-compute DataFrame with roughly the same key
    distribution as the facts. If it is omitted, the facts are checkpointed and used instead.
    """
    lookup = stage_table(lookup)
    join_key, *lookup_cols = lookup.frame.columns
    if lookup.fits_broadcast():
        return facts.join(F.broadcast(lookup.frame), join_key, how).select(
            *facts.columns, *lookup_cols
        )

    if keys is None:
        keys = facts = stage_table(facts).frame
    hot_keys = F.broadcast(find_hot_keys(keys, join_key))
    num_splits = F.coalesce("_splits", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, F.col(join_key).eqNullSafe(F.col("_hot")), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_splits")

    salted_facts = add_salt(facts, F.pmod(F.xxhash64(*salt_by), num_splits))
    salted_lookup = add_salt(
        lookup.frame, F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return salted_facts.join(
        salted_lookup.hint("merge"), [join_key, "_salt"], how
    ).select(*facts.columns, *lookup_cols)


def find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    """Return the keys that exceed the per-task row limit, with the ``_splits`` each one needs."""
    num_splits = F.ceil(F.count("*") / Limits.of(facts.sparkSession).task_rows).alias(
        "_splits"
    )
    hot_keys = (
        facts.groupBy(F.col(key).alias("_hot")).agg(num_splits).filter("_splits > 1")
    )
    return hot_keys.orderBy(F.desc("_splits"), "_hot").limit(MAX_HOT_KEYS)


def attach_vectors(
    pairs: DataFrame, queries: DataFrame, candidates: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``query_vector`` and ``candidate_vector`` onto pairs of query and candidate ids.

    Both vector tables must have one row per id.
    """
    joined = pairs
    for df, vector_col in ((queries, "query_vector"), (candidates, "candidate_vector")):
        vectors = df.select(df.columns[0], F.col("vector").alias(vector_col))
        joined = lookup_join(joined, vectors, how, salt_by=pairs.columns, keys=pairs)
    return joined


def score_pairs(
    pairs: DataFrame,
    left: str = "query_vector",
    right: str = "candidate_vector",
    dim: int | None = None,
) -> DataFrame:
    """Replace two vector columns with their squared L2 ``distance`` (null if either is null)."""
    return pairs.withColumn("distance", squared_l2(left, right, dim)).drop(left, right)
