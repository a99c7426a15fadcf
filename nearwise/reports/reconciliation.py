"""Reconciliation of the vectors stored for each id in two sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.functions.vectors import squared_l2
from nearwise.operators.joins import lookup_join
from nearwise.operators.knn import exact_knn_join
from nearwise.operators.vectors import id_column
from nearwise.storage.scratch import checkpoint, checkpoint_with_totals

TOLERANCE = 1e-10
# Ids with more distinct vectors than this use an index search instead of pairwise comparison.
MAX_PAIRWISE_VECTORS = 32


def reconcile(
    files: DataFrame,
    table: DataFrame,
    dim: int,
    max_pairwise: int = MAX_PAIRWISE_VECTORS,
) -> DataFrame:
    """Compare two vector tables, returning ``(id, line_count, row_count, gap, status)`` per id.

    Ids are cast to strings. ``gap`` is the maximum distance from any of the id's vectors to its
    nearest counterpart in the other source, or null if either source lacks the id. ``status`` is
    ``same``, ``differs``, ``files_only`` or ``table_only``.
    """

    def tag_source(df: DataFrame, from_files: int) -> DataFrame:
        flags = F.lit(from_files).alias("line_count"), F.lit(1 - from_files).alias(
            "row_count"
        )
        return df.select(id_column(df).cast("string").alias("id"), "vector", *flags)

    sums = [F.sum(name).alias(name) for name in ("line_count", "row_count")]
    combined = tag_source(files, 1).union(tag_source(table, 0))
    vectors = checkpoint(combined.groupBy("id", "vector").agg(*sums))
    in_both = F.expr("line_count > 0 AND row_count > 0")
    needs_index = in_both & (F.col("vectors") > max_pairwise)
    id_stats, totals = checkpoint_with_totals(
        vectors.groupBy("id").agg(*sums, F.count("*").alias("vectors")),
        crowded=F.count_if(needs_index),
    )

    def get_vectors(ids: DataFrame) -> DataFrame:
        return lookup_join(
            vectors, ids.select("id"), "inner", salt_by=["vector"], keys=vectors
        )

    gaps = _nearest_distances_pairwise(
        get_vectors(
            id_stats.filter(in_both & F.col("vectors").between(2, max_pairwise))
        ),
        dim,
    )
    if totals["crowded"]:
        gaps = gaps.union(
            _nearest_distances_by_search(get_vectors(id_stats.filter(needs_index)))
        )
    max_gaps = gaps.groupBy("id").agg(F.max("distance").alias("gap"))
    comparison = id_stats.join(max_gaps, "id", "left")
    comparison = comparison.withColumn(
        "gap", F.when(in_both, F.coalesce("gap", F.lit(0.0)))
    )
    status = f"""
        CASE WHEN row_count = 0 THEN 'files_only'
             WHEN line_count = 0 THEN 'table_only'
             WHEN gap <= {TOLERANCE} THEN 'same'
             ELSE 'differs'
        END AS status"""
    return comparison.selectExpr("id", "line_count", "row_count", "gap", status)


def _nearest_distances_pairwise(vectors: DataFrame, dim: int) -> DataFrame:
    """Return each vector's ``distance`` to the nearest one with the same id in the other source.

    Compares all pairs within an id, so it is only suitable for ids with few vectors.
    """
    lines = vectors.filter("line_count > 0").selectExpr("id", "vector AS line")
    rows = vectors.filter("row_count > 0").selectExpr("id", "vector AS row")
    pairs = lines.join(rows.hint("merge"), "id").withColumn(
        "d", squared_l2("line", "row", dim)
    )
    exploded = pairs.selectExpr("id", "d", "posexplode(array(line, row))")
    return (
        exploded.groupBy("id", "pos", "col")
        .agg(F.min("d").alias("distance"))
        .drop("pos", "col")
    )


def _nearest_distances_by_search(vectors: DataFrame) -> DataFrame:
    """Return each vector's ``distance`` to the nearest one with the same id in the other source.

    Uses an exact k-NN join, so it supports any number of vectors per id.
    """
    keyed = vectors.select(F.lit(0).alias("place"), "*")
    lines, rows = (
        keyed.filter(F.col(name) > 0) for name in ("line_count", "row_count")
    )
    forward_hits, reverse_hits = (
        exact_knn_join(queries.select("id", "vector"), candidates, 1, same="id")
        for queries, candidates in ((lines, rows), (rows, lines))
    )
    return forward_hits.union(reverse_hits).select("id", "distance")
