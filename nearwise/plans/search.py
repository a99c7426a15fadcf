"""Nearest-neighbor search plans for different inputs, metrics and candidate filters."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearwise.config import BATCH_NPROBE, DIM, K, Limits
from nearwise.functions.vectors import is_zero
from nearwise.kernels.metrics import COSINE, INNER_PRODUCT
from nearwise.operators import knn
from nearwise.operators.cells import assign_cells
from nearwise.operators.index import IvfIndex
from nearwise.operators.neighbors import flatten_neighbors, drop_self_matches
from nearwise.operators.quantization import CompressedIndex
from nearwise.operators.rescoring import rescore
from nearwise.operators.tasks import repartition_if_small
from nearwise.operators.updates import vector_history
from nearwise.operators.vectors import check_vectors, pack_vectors, stage_table
from nearwise.sources.dataset import Dataset
from nearwise.storage.index_store import IndexStore
from nearwise.storage.scratch import create_scratch_folder

# The recall estimate is somewhat optimistic on large tables, so leave a margin above 0.9.
EXPECTED_RECALL = 0.98


def exact_knn_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact 100 nearest club rows per player row, the ground truth for ANN search."""
    dataset = Dataset(spark, sf_dir)
    return knn.exact_knn_join(dataset.player_rows(), dataset.club_rows())


def search_saved_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save an index built with the predefined centroids, then reload and search it."""
    dataset = Dataset(spark, sf_dir)
    index_dir = create_scratch_folder(spark, "index")
    IndexStore.create(index_dir, dataset.club_rows(), dataset.start_centres())
    return IndexStore(spark, index_dir).open(DIM).search(dataset.player_rows())


def search_in_tiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ten-probe search with the tiling used when the clubs are too large to broadcast."""
    dataset = Dataset(spark, sf_dir)
    centroids = dataset.start_centres()
    limits = replace(Limits.of(spark), broadcast_bytes=0)
    index = IvfIndex(
        centroids, assign_cells(dataset.club_rows(), centroids), limits=limits
    )
    return index.search(dataset.player_rows())


def self_knn_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run an exact k-NN self-join on a table of array vectors, including self-matches."""
    embeddings = pack_vectors(
        Dataset(spark, sf_dir).table("embeddings"), "vec_id", ["embedding"]
    )
    vectors = check_vectors(embeddings, DIM, "drop")
    hits = knn.exact_knn_join(
        vectors.toDF("query_id", "vector"), vectors.toDF("candidate_id", "vector")
    )
    return hits.select("query_id", "ranking", "candidate_id", "distance")


def search_until_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search with four probes, doubling ``nprobe`` only for players with too few candidates."""
    dataset = Dataset(spark, sf_dir)
    index = dataset.club_index()
    players = index.with_probes_to_fill(
        repartition_if_small(dataset.players()), K, BATCH_NPROBE
    )
    hits = index.search(players, nprobe=F.col("probes"))
    return hits.select("roleid", "clubid", "ranking", "distance", "probes")


def filtered_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's exact nearest clubs among those in its realm with a free seat."""
    dataset = Dataset(spark, sf_dir)
    open_clubs = (
        dataset.table("club_profiles")
        .filter("free_seats > 0")
        .select("clubid", "realm")
    )
    clubs = dataset.clubs().join(open_clubs.hint("merge"), "clubid")
    hits = knn.exact_knn_join(dataset.requests("realm"), clubs, same="realm")
    return hits.select("request_id", "ranking", "clubid", "distance")


def search_unvisited_clubs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each player's nearest unvisited clubs within the probed cells."""
    dataset = Dataset(spark, sf_dir)
    visited_pairs = dataset.table("club_visits").select("roleid", "clubid")
    return dataset.club_index().search(dataset.players(), excluded=visited_pairs)


def search_as_of_request(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each historical request's exact nearest clubs as of the time it was received."""
    dataset = Dataset(spark, sf_dir)
    history = vector_history(dataset.clubs(), dataset.updates(), DIM)
    hits = knn.as_of_knn_join(dataset.requests("received_at"), history, "received_at")
    return hits.select("request_id", "ranking", "clubid", "distance")


def nearest_players_per_club(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each club's exact 100 nearest players, for recruiting."""
    dataset = Dataset(spark, sf_dir)
    hits = knn.exact_knn_join(dataset.clubs(), dataset.players())
    return hits.select("clubid", "ranking", "roleid", "distance")


def similar_clubs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each club's nearest other clubs in the index, flagging mutual neighbors."""
    index = Dataset(spark, sf_dir).club_index(id_name="similar_id")
    clubs = index.lists.selectExpr("similar_id AS clubid", "vector")
    hits = flatten_neighbors(drop_self_matches(index.search_lists(clubs, K + 1), K))
    window = Window.partitionBy(
        F.least("clubid", "similar_id"), F.greatest("clubid", "similar_id")
    )
    is_mutual = (F.count("*").over(window) == 2).alias("mutual")
    return hits.select("clubid", "ranking", "similar_id", "distance", is_mutual)


def similar_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each player's approximate 100 nearest players, excluding self-matches."""
    players = stage_table(Dataset(spark, sf_dir).players())
    candidates = replace(players, frame=players.frame.toDF("similar_id", "vector"))
    hits = knn.knn_join_at_recall(
        players, candidates, K, EXPECTED_RECALL, skip_self=True
    )
    return hits.select("roleid", "ranking", "similar_id", "distance")


def mutual_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return player-club pairs where each is among the other's exact 100 nearest neighbors."""
    dataset = Dataset(spark, sf_dir)
    matches = knn.mutual_knn_join(dataset.players(), dataset.clubs())
    return matches.toDF(
        "roleid", "clubid", "club_ranking", "player_ranking", "distance"
    )


def radius_match_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the clubs within two fixed distance thresholds of each player, with no top-k limit."""
    dataset = Dataset(spark, sf_dir)
    index = IvfIndex.for_exact_search(dataset.clubs())
    return index.count_within(
        dataset.players(), {"close_clubs": 0.25, "near_clubs": 0.5}
    )


def cosine_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each player's top 100 clubs by cosine similarity.

    Zero vectors are excluded because their cosine similarity is undefined.
    """
    dataset = Dataset(spark, sf_dir)
    players, clubs = (
        df.filter(~is_zero("vector")) for df in (dataset.players(), dataset.clubs())
    )
    hits = knn.exact_knn_join(players, clubs, metric=COSINE)
    return hits.select("roleid", "ranking", "clubid", "similarity")


def inner_product_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each player's approximate top 100 clubs by inner product."""
    dataset = Dataset(spark, sf_dir)
    hits = knn.knn_join_at_recall(
        dataset.players(), dataset.clubs(), K, EXPECTED_RECALL, INNER_PRODUCT
    )
    return hits.select("roleid", "ranking", "clubid", "score")


def compressed_index_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank clubs by their stored 16-byte quantized codes, then add each hit's exact distance."""
    dataset = Dataset(spark, sf_dir)
    clubs = stage_table(dataset.clubs())
    compressed = CompressedIndex.create(create_scratch_folder(spark, "codes"), clubs)
    lists = compressed.search_lists(
        dataset.players().withColumn("query_vector", F.col("vector"))
    )
    rescored = rescore(lists, compressed.index, clubs)
    return rescored.select("roleid", "ranking", "clubid", "code_distance", "distance")
