"""Data quality checks to run on the input before a search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwise.functions.ids import normalized_id
from nearwise.functions.vectors import is_valid_vector, is_zero
from nearwise.operators.joins import lookup_join
from nearwise.operators.vectors import explode_components, id_column
from nearwise.sources.shards import line_id
from nearwise.storage.scratch import checkpoint


def count_id_variants(lines: DataFrame) -> DataFrame:
    """Map each ``raw_id`` in the shard lines to its normalized ``roleid``.

    ``spellings`` is the number of distinct raw ids that normalize to the same ``roleid``.
    """
    raw_ids = lines.select(line_id().alias("raw_id")).filter("raw_id != ''")
    line_counts = raw_ids.groupBy("raw_id").agg(F.count("*").alias("line_count"))
    roleid = normalized_id("raw_id").alias("roleid")
    id_map = checkpoint(line_counts.select("raw_id", roleid, "line_count"))
    collisions = (
        id_map.groupBy("roleid")
        .agg(F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return lookup_join(
        id_map, collisions, "left", salt_by=["raw_id"], keys=id_map
    ).fillna(1)


def find_suspect_ids(df: DataFrame, dim: int) -> DataFrame:
    """Return ids that are null or duplicated, or that have invalid or zero vectors.

    These cause dropped rows, duplicate results or ties in a search.
    """
    valid_vector = F.when(is_valid_vector("vector", dim), F.col("vector"))
    vector_counts = df.groupBy(
        id_column(df).alias("id"), valid_vector.alias("vector")
    ).count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    id_stats = vector_counts.groupBy("id").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(F.col("vector").isNull()).alias("damaged_rows"),
        count_rows_where(is_zero("vector")).alias("zero_rows"),
        F.count("vector").alias("distinct_vectors"),
    )
    return id_stats.filter(
        "id IS NULL OR row_count > 1 OR damaged_rows > 0 OR zero_rows > 0"
    )


def component_profile(df: DataFrame, dim: int) -> DataFrame:
    """Return each component's null and non-finite counts, and statistics of its finite values."""
    values = explode_components(df.select("vector")).selectExpr(
        "*", "if(abs(value) < float('Infinity'), double(value), NULL) AS finite"
    )
    profile = values.groupBy("component").agg(
        F.expr("count_if(value IS NULL) AS null_count"),
        F.expr("count(value) - count(finite) AS nonfinite_count"),
        F.count("finite").alias("finite_count"),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
        F.avg("finite").alias("mean_value"),
        F.stddev_pop("finite").alias("std_value"),
    )
    components = df.sparkSession.range(dim).selectExpr("int(id) AS component")
    count_cols = ["null_count", "nonfinite_count", "finite_count"]
    return components.join(profile, "component", "left").fillna(0, count_cols)
