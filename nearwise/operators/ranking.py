"""Rank rows within groups, including skewed groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearwise.config import require_positive
from nearwise.storage.scratch import checkpoint

Order = Sequence[Column | str]


def top_k(df: DataFrame, k: int, by: Sequence[str], order: Order) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a zero-based ``ranking``.

    Spark's window group limit optimization keeps ``k`` rows per group in each task before the
    shuffle, but only if the filter is on the unmodified row number and ``k`` is within its
    threshold. Larger values of ``k`` fall back to distributed ranking.
    """
    require_positive(k=k)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank_within(df, by, order).filter(F.col("ranking") < k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_df = df.withColumn("ranking", row_number).filter(F.col("ranking") <= k)
    return top_df.withColumn("ranking", F.col("ranking") - 1)


def rank_within(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Add a zero-based ``ranking`` within each group, or across all rows if ``by`` is empty."""
    ranked_df = add_preceding_counts(df, by, order, ranking=F.lit(True))
    return ranked_df.withColumn("ranking", F.col("ranking").cast("int"))


def add_preceding_counts(
    df: DataFrame, by: Sequence[str], order: Order, **conditions: Column
) -> DataFrame:
    """Add a column per condition that counts the preceding rows in the group that satisfy it.

    A plain window would sort an entire group in one task. Instead, rows are range partitioned by
    ``(by, order)`` so that a large group spans many tasks. Running counts are computed per partition
    and offset by the group's totals from earlier partitions. ``df`` is read twice.
    """
    flags = {name: condition.cast("long") for name, condition in conditions.items()}
    group_key = F.struct(*by) if by else F.lit(0)
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order).withColumns(
            {**flags, "_group": group_key, "_range": F.spark_partition_id()}
        )
    )
    segment_keys = ["_group", "_range"]

    def build_prefix_sums(window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in flags
        }

    totals_df = partitioned_df.groupBy(segment_keys).agg(
        *(F.sum(name).alias(name) for name in flags)
    )
    offsets_df = totals_df.withColumns(
        build_prefix_sums(Window.partitionBy("_group").orderBy("_range"))
    )
    offsets_df = offsets_df.select(*segment_keys, F.struct(*flags).alias("_carried"))
    # Only a partition's first group can have an offset, so at most one row per partition is broadcast.
    offsets_df = F.broadcast(
        offsets_df.filter(" OR ".join(f"_carried.{name} > 0" for name in flags))
    )
    counts = {name: F.expr(f"{name} + coalesce(_carried.{name}, 0)") for name in flags}
    return (
        partitioned_df.withColumns(
            build_prefix_sums(Window.partitionBy(segment_keys).orderBy(*order))
        )
        .join(offsets_df, segment_keys, "left")
        .withColumns(counts)
        .drop(*segment_keys, "_carried")
    )
