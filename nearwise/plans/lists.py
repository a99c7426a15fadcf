"""Post-processing and publishing of player neighbor lists for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession

from nearwise.config import BATCH_NPROBE, DIM, K
from nearwise.jobs.refresh import publish_lists
from nearwise.operators import matching, neighbors
from nearwise.operators.diversity import diversify
from nearwise.sources.dataset import Dataset
from nearwise.storage.scratch import checkpoint, create_scratch_folder


def pad_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search with ``nprobe=1`` and pad the results with nulls to 100 rows per player row."""
    dataset = Dataset(spark, sf_dir)
    neighbor_lists = dataset.club_row_index().search_lists(
        dataset.player_rows(), nprobe=1
    )
    return neighbors.pad_neighbors(neighbor_lists, K)


def attach_club_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each hit with its club's external code, name and realm."""
    dataset = Dataset(spark, sf_dir)
    profile_cols = ["club_code", "club_name", "realm"]
    profiles = dataset.table("club_profiles").select("clubid", *profile_cols)
    neighbor_lists = dataset.club_index().search_lists(dataset.players())
    return neighbors.attach_candidates(neighbor_lists, profiles, profile_cols)


def publish_neighbor_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish one record per player for serving, and summarise the stored records."""
    return _publish_and_read_lists(Dataset(spark, sf_dir)).selectExpr(
        "roleid",
        "size(neighbors) AS hit_count",
        "array_join(CAST(neighbors.clubid AS ARRAY<STRING>), ',') AS clubids",
        "get(neighbors, 0).distance AS first_distance",
        "try_element_at(neighbors, -1).distance AS last_distance",
    )


def flatten_neighbor_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the published lists into ranked rows, excluding clubs with no free seats."""
    dataset = Dataset(spark, sf_dir)
    full_clubs = (
        dataset.table("club_profiles").filter("free_seats <= 0").select("clubid")
    )
    return neighbors.drop_candidates(_publish_and_read_lists(dataset), full_clubs)


def assign_seats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each player to at most one club, nearest pairs first, subject to club capacity."""
    dataset = Dataset(spark, sf_dir)
    players = checkpoint(dataset.players())
    neighbor_lists = dataset.club_index().search_lists(
        players, nprobe=BATCH_NPROBE, carry=["cell"]
    )
    capacities = dataset.table("club_profiles").select("clubid", "free_seats")
    assignments = matching.assign_seats(neighbor_lists, capacities)
    return players.select("roleid").join(assignments.hint("merge"), "roleid", "left")


def diversify_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select ten clubs from each player's list, balancing proximity and diversity."""
    dataset = Dataset(spark, sf_dir)
    return diversify(
        dataset.club_index().search_lists(dataset.players(), carry=["vector"]), DIM
    )


def _publish_and_read_lists(dataset: Dataset) -> DataFrame:
    neighbor_lists = dataset.club_index().search_lists(
        dataset.players(), nprobe=BATCH_NPROBE
    )
    table = publish_lists(neighbor_lists, create_scratch_folder(dataset.spark, "lists"))
    return table.read().select("roleid", "neighbors")
