"""Reshape and enrich search results.

Results are either *neighbor lists* (one row per query with an ordered array of hits) or flattened
*hits* (one ranked row per query-candidate pair). Operations on lists need no shuffle and remain
correct with duplicate query ids.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from nearwise.config import require_positive
from nearwise.functions.vectors import with_optimization_barrier, quote_identifier
from nearwise.kernels.arrays import rank_within_groups, to_lists, to_numpy
from nearwise.operators.joins import lookup_join
from nearwise.operators.vectors import stage_table
from nearwise.storage.scratch import checkpoint

RESULT_SCHEMA = StructType(
    [
        StructField("roleid", StringType()),
        StructField("clubid", StringType()),
        StructField("ranking", IntegerType()),
        StructField("distance", DoubleType()),
    ]
)


def get_hit_fields(neighbors_df: DataFrame, column: str = "neighbors") -> list[str]:
    """Return the hit struct's field names: candidate id, passthrough columns and metric value."""
    return neighbors_df.schema[column].dataType.elementType.names


def flatten_neighbors(neighbors_df: DataFrame, column: str = "neighbors") -> DataFrame:
    """Explode to one row per hit: query columns, candidate id, ``ranking`` and other hit fields.

    Names present on both sides are prefixed with ``query_`` and ``candidate_``.
    """
    query_cols = neighbors_df.drop(column).columns
    hit_fields = get_hit_fields(neighbors_df, column)

    def build_alias(name: str, prefix: str) -> str:
        is_ambiguous = name in query_cols and name in hit_fields
        return f"{quote_identifier(name)} AS {quote_identifier(prefix + name if is_ambiguous else name)}"

    id_expr, *other_exprs = (
        f"_hit.{build_alias(name, 'candidate_')}" for name in hit_fields
    )
    exploded_df = neighbors_df.selectExpr(
        "*", f"posexplode({quote_identifier(column)}) AS (ranking, _hit)"
    )
    return exploded_df.selectExpr(
        *(build_alias(name, "query_") for name in query_cols),
        id_expr,
        "ranking",
        *other_exprs,
    )


def pad_neighbors(
    neighbors_df: DataFrame, k: int, column: str = "neighbors"
) -> DataFrame:
    """Return exactly ``k`` ranked rows per list, padding with nulls rather than sentinel values."""
    require_positive(k=k)
    null_hit = F.lit(None).cast(neighbors_df.schema[column].dataType.elementType)
    padded = F.concat(
        F.slice(column, 1, k), F.array_repeat(null_hit, k - F.size(column))
    )
    return flatten_neighbors(neighbors_df.withColumn(column, padded), column)


def drop_self_matches(neighbors_df: DataFrame, k: int) -> DataFrame:
    """Remove the query's own id from lists of ``k + 1`` distinct ids and keep the top ``k``."""
    id_field = get_hit_fields(neighbors_df)[0]
    other_hits = F.filter(
        "neighbors",
        lambda hit: hit[id_field] != F.col(quote_identifier(neighbors_df.columns[0])),
    )
    return neighbors_df.withColumn(
        "neighbors", with_optimization_barrier(F.slice(other_hits, 1, k))
    )


def attach_candidates(
    neighbors_df: DataFrame, candidates_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Flatten the lists and left join ``columns`` from a table uniquely keyed by its first column.

    No hits are added or dropped; unmatched hits get nulls.
    """
    lookup_table = stage_table(candidates_df.select(candidates_df.columns[0], *columns))
    # A shuffle lookup reads the hits twice. Checkpoint before exploding, while they are much smaller.
    hits_df = flatten_neighbors(
        neighbors_df if lookup_table.fits_broadcast() else checkpoint(neighbors_df)
    )
    return lookup_join(
        hits_df, lookup_table, "left", salt_by=hits_df.columns[:1], keys=hits_df
    )


def drop_candidates(neighbors_df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Flatten the lists, drop the ids in a single-column table and renumber ``ranking``.

    The original rank is kept as ``stored_ranking``. If the excluded ids can be broadcast, each list
    is filtered without a shuffle. Otherwise, the first column of ``neighbors_df`` must be unique.
    """
    excluded = stage_table(excluded.dropna())
    hits_df = flatten_neighbors(neighbors_df)
    if excluded.fits_broadcast():
        id_field, *other_fields = get_hit_fields(neighbors_df)
        positions = _positions_excluding_ids(
            F.col("neighbors")[id_field], excluded.frame
        )
        filtered_df = neighbors_df.select(
            "*", F.posexplode(positions).alias("ranking", "stored_ranking")
        )
        hit = F.col("neighbors")[F.col("stored_ranking")]
        filtered_df = filtered_df.withColumns(
            {name: hit[name] for name in (id_field, *other_fields)}
        )
    else:
        exclusion_flags = replace(
            excluded, frame=excluded.frame.withColumn("_unwanted", F.lit(True))
        )
        flagged_df = lookup_join(
            hits_df, exclusion_flags, "left", salt_by=hits_df.columns, keys=hits_df
        )
        filtered_df = flagged_df.filter("_unwanted IS NULL").withColumnRenamed(
            "ranking", "stored_ranking"
        )
        row_number = F.row_number().over(
            Window.partitionBy(hits_df.columns[0]).orderBy("stored_ranking")
        )
        filtered_df = filtered_df.withColumn("ranking", row_number - 1)
    return filtered_df.select(*hits_df.columns, "stored_ranking")


def _positions_excluding_ids(ids: Column, excluded_df: DataFrame) -> Column:
    """Return the array positions of ids not in ``excluded_df``, which must fit in a broadcast."""
    excluded_ids = np.unique(to_numpy(excluded_df.toArrow().column(0)))
    excluded_ids = excluded_df.sparkSession.sparkContext.broadcast(excluded_ids)

    def find_positions(id_lists: pa.Array) -> pa.Array:
        flat_ids = to_numpy(id_lists.flatten())
        parent_indices = to_numpy(id_lists.value_parent_indices())
        keep_mask = excluded_ids.value.searchsorted(
            flat_ids
        ) == excluded_ids.value.searchsorted(flat_ids, "right")
        lengths = np.bincount(parent_indices[keep_mask], minlength=len(id_lists))
        return to_lists(
            rank_within_groups(parent_indices)[keep_mask].astype(np.int32), lengths
        )

    return F.arrow_udf(find_positions, "array<int>")(ids)


def diff_neighbor_lists(
    neighbors_df: DataFrame, old_col: str, new_col: str
) -> DataFrame:
    """Return hits found in only one of two list columns, with ``movement`` set to entered or left."""
    id_field = get_hit_fields(neighbors_df, old_col)[0]
    query_cols = [
        name for name in neighbors_df.columns if name not in (old_col, new_col)
    ]
    stacked_df = neighbors_df.selectExpr(
        *query_cols,
        f"""stack(2, 'entered', {new_col}, {new_col}.{id_field}, {old_col}.{id_field},
                     'left', {old_col}, {old_col}.{id_field}, {new_col}.{id_field})
            AS (movement, _hits, _ids, _others)""",
    )
    changed_df = stacked_df.selectExpr(
        "*", "explode(array_except(_ids, _others)) AS _id"
    )
    ranked_df = changed_df.selectExpr(
        "*", "int(array_position(_ids, _id)) - 1 AS ranking"
    )
    hits_df = ranked_df.selectExpr("*", "_hits[ranking] AS _hit")
    return hits_df.select(*query_cols, "movement", "ranking", "_hit.*")


def to_result(
    hits_df: DataFrame,
    id_aliases: tuple[str, str] = ("roleid", "clubid"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert hits to the output schema: both ids as strings, ``ranking``, ``distance``, ``keep``.

    The ids are read from the first column and the one before ``ranking``, as in all search results.
    """
    id_cols = hits_df.columns[0], hits_df.columns[hits_df.columns.index("ranking") - 1]
    return hits_df.select(
        *(
            F.col(quote_identifier(column)).cast("string").alias(name)
            for column, name in zip(id_cols, id_aliases)
        ),
        F.col("ranking").cast("int"),
        F.col("distance").cast("double"),
        *keep,
    )


def to_batch_result(neighbors_df: DataFrame, partition_col: str) -> DataFrame:
    """Flatten the lists and apply ``to_result`` for a write partitioned by ``partition_col``.

    A search spreads batches across tasks, so every task would write one file per batch. Rebalancing
    first avoids these small files; Spark still splits any batch that is too large for one task.
    """
    return to_result(
        flatten_neighbors(neighbors_df.hint("rebalance", partition_col)),
        keep=[partition_col],
    )
