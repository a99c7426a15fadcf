"""Plans that evaluate retrieval quality."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwise.config import BATCH_NPROBE, NPROBE, K
from nearwise.operators.joins import lookup_join
from nearwise.operators.knn import exact_knn_join
from nearwise.operators.neighbors import to_result
from nearwise.operators.recall import reach_by_nprobe, recall_curves
from nearwise.operators.sampling import sample_rows
from nearwise.operators.tasks import create_local_dataframe
from nearwise.operators.vectors import id_column
from nearwise.reports import cells, results
from nearwise.sinks.csv import read_result_csv, write_csv
from nearwise.sources.dataset import Dataset
from nearwise.storage.scratch import checkpoint, create_scratch_folder

RECALL_SAMPLE_SIZE = 10_000


def recall_by_nprobe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute recall and search cost for every probe count, to help tune ``nprobe``."""
    data = Dataset(spark, sf_dir)
    players = checkpoint(data.players())
    index = data.club_index()
    curves = recall_curves(players, index, [10, K])
    recalls = create_local_dataframe(
        spark,
        [
            (nprobe, *map(_nan_to_none, values))
            for nprobe, values in enumerate(curves.T, 1)
        ],
        "nprobe INT, recall_at_10 DOUBLE, recall_at_100 DOUBLE",
    )
    cost_cols = ["pair_count", "short_lists"]
    joined = recalls.join(reach_by_nprobe(players, index, K), "nprobe", "left").fillna(
        0, cost_cols
    )
    return joined.select("nprobe", *cost_cols, "recall_at_10", "recall_at_100")


def recall_by_cell(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute recall per cell to show where a four-probe search misses true neighbours."""
    data = Dataset(spark, sf_dir)
    return cells.recall_by_cell(data.players(), data.club_index(), K, BATCH_NPROBE)


def estimate_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate recall at both default probe counts from one sample of players against all clubs."""
    data = Dataset(spark, sf_dir)
    sample = sample_rows(data.players(), RECALL_SAMPLE_SIZE)
    curve = recall_curves(sample.frame, data.club_index(), [K])[0]
    rows = [
        (nprobe, sample.rows, _nan_to_none(curve[:nprobe][-1]) if len(curve) else None)
        for nprobe in (BATCH_NPROBE, NPROBE)
    ]
    return create_local_dataframe(
        spark, rows, "nprobe INT, sample_size BIGINT, recall DOUBLE"
    )


def audit_result_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write search results to CSV, then reconcile the output with the input players."""
    data = Dataset(spark, sf_dir)
    output_dir = create_scratch_folder(spark, "results")
    hits = data.club_row_index().search(data.player_rows(), nprobe=BATCH_NPROBE)
    write_csv(to_result(hits), output_dir)
    output_df = read_result_csv(spark, output_dir).withColumn(
        "roleid", F.col("roleid").cast("bigint")
    )
    players = data.table("players")
    return results.audit_lists(
        players.select(id_column(players).alias("roleid")), output_df, K
    )


def club_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each club is retrieved, to find clubs that are overexposed or never shown."""
    data = Dataset(spark, sf_dir)
    index = data.club_index()
    return results.club_exposure(index.search(data.players()), index.lists)


def distance_quantiles_by_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute distance quantiles per rank, to help choose ``k`` or a distance threshold."""
    data = Dataset(spark, sf_dir)
    return results.distance_by_rank(data.club_index().search(data.players()))


def worst_served_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 players who are farthest from their nearest club."""
    data = Dataset(spark, sf_dir)
    return results.farthest_hits(
        exact_knn_join(data.players(), data.clubs(), k=1), count=100
    )


def join_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hit rate at k: how often a club a player joined is in that player's top-k results."""
    data = Dataset(spark, sf_dir)
    index = data.club_index()
    pairs = (
        data.table("club_visits").filter("joined").select("roleid", "clubid").distinct()
    )
    memberships = lookup_join(
        pairs, index.lists.select("clubid"), "inner", salt_by=["roleid"], keys=pairs
    )
    club_members = data.players().join(
        memberships.select("roleid").distinct(), "roleid", "semi"
    )
    return results.join_hit_rate(
        index.search_lists(club_members), memberships, cuts=[1, 10, 50, 100]
    )


def _nan_to_none(share: float) -> float | None:
    return None if np.isnan(share) else float(share)
