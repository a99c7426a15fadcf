"""Tests for the IVF index and the k-NN joins built on it."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nearwise import (
    COSINE,
    INNER_PRODUCT,
    Centres,
    IvfIndex,
    Limits,
    exact_knn_join,
    ivf_knn_join,
)
from nearwise.kernels.metrics import SquaredL2
from nearwise.operators.cells import assign_cells
from nearwise.operators.knn import mutual_knn_join
from nearwise.operators.neighbors import pad_neighbors
from nearwise.operators.tiled_search import TiledSearch
from tests.support import limits, physical_plan, rows, squared_distances, vector_table

CENTRES = Centres.numbered(np.array([[1, 1], [9, 1]]))
CLUBS = {10: (0, 0), 11: (2, 0), 12: (1, 3), 20: (8, 0), 21: (10, 0), 22: (9, 3)}
PLAYERS = {1: (0, 0), 2: (1, 0), 3: (5, 0), 4: (9, 4)}
EXACT_NEIGHBORS = {
    1: [(10, 0), (11, 4), (12, 10)],
    2: [(10, 1), (11, 1), (12, 9)],
    3: [(11, 9), (20, 9), (10, 25)],
    4: [(22, 1), (20, 17), (21, 17)],
}


@pytest.fixture
def players(spark):
    return vector_table(spark, "roleid", list(PLAYERS.values()), list(PLAYERS))


@pytest.fixture
def clubs(spark):
    return vector_table(spark, "clubid", list(CLUBS.values()), list(CLUBS))


def as_dict(neighbor_lists):
    return {
        row[0]: [tuple(hit) for hit in row.neighbors]
        for row in neighbor_lists.collect()
    }


def test_single_probe_misses_a_neighbor_and_excess_probes_find_all(
    strategy, players, clubs
):
    index = IvfIndex.from_centres(clubs, CENTRES)
    # Player 3 is equidistant from both centroids, so it probes the lower cell and misses club 20.
    assert as_dict(index.search_lists(players, 3, 1)) == {
        **EXACT_NEIGHBORS,
        3: [(11, 9), (10, 25), (12, 25)],
    }
    assert as_dict(index.search_lists(players, 3, 5)) == EXACT_NEIGHBORS


def test_short_lists_are_padded_with_nulls(players, clubs):
    lists = IvfIndex.from_centres(clubs.filter("clubid < 20"), CENTRES).search_lists(
        players, 4, 1
    )
    padded = rows(pad_neighbors(lists, 4))
    assert padded[:4] == [
        (1, 10, 0, 0),
        (1, 11, 1, 4),
        (1, 12, 2, 10),
        (1, None, 3, None),
    ]
    assert padded[12:] == [(4, None, ranking, None) for ranking in range(4)]


def test_duplicate_query_and_candidate_ids_are_preserved(spark, clubs):
    players = vector_table(spark, "roleid", [(0, 0), (9, 4)], [1, 1])
    hits = exact_knn_join(players, clubs.union(clubs.filter("clubid = 10")), k=2)
    assert rows(hits) == [(1, 10, 0, 0), (1, 10, 1, 0), (1, 20, 1, 17), (1, 22, 0, 1)]


def test_conflicting_id_column_names_are_prefixed(players, clubs):
    hits = exact_knn_join(players.toDF("id", "vector"), clubs.toDF("id", "vector"), k=1)
    assert hits.columns == ["query_id", "candidate_id", "ranking", "distance"]


def test_empty_query_table_returns_no_rows(strategy, players, clubs):
    hits = IvfIndex.from_centres(clubs, CENTRES).search(players.limit(0))
    assert (hits.columns, hits.count()) == (
        ["roleid", "clubid", "ranking", "distance"],
        0,
    )


def test_nlist_is_capped_at_candidate_count(players, clubs):
    index = IvfIndex.build(clubs, nlist=7)
    assert index.cell_sizes.tolist() == [1] * 6
    assert as_dict(index.search_lists(players, 3, 6)) == EXACT_NEIGHBORS


@pytest.mark.parametrize("option", ["k", "nlist", "nprobe"])
def test_non_positive_options_are_rejected(players, clubs, option):
    with pytest.raises(ValueError, match=option):
        ivf_knn_join(players, clubs, **{option: 0})


@pytest.mark.parametrize("vector", [(1,), (1, 2, 3), (1, float("nan"))])
def test_search_raises_on_invalid_query_vector(spark, clubs, vector):
    with pytest.raises(PySparkException, match="exactly 2 finite components"):
        exact_knn_join(vector_table(spark, "roleid", [vector]), clubs).collect()


def test_search_filters_can_be_combined(strategy, spark, players, clubs):
    noon = datetime(2025, 3, 1, 12)
    clubs = clubs.withColumns(
        {
            "realm": F.expr(
                "CASE clubid WHEN 10 THEN 'b' WHEN 22 THEN NULL ELSE 'a' END"
            ),
            "valid_from": F.when(F.col("clubid") == 12, noon),
            "valid_to": F.when(F.col("clubid") == 11, noon),
        }
    )
    players = players.withColumns(
        {"realm": F.expr("if(roleid < 4, 'a', NULL)"), "at": F.lit(noon)}
    )
    excluded = spark.createDataFrame(
        [(2, 12), (2, 12), (3, None), (None, 20)], "roleid long, clubid long"
    )
    options = {
        "same": "realm",
        "valid_at": "at",
        "excluded": excluded,
        "carry": ["cell"],
    }
    index = IvfIndex.from_centres(clubs, CENTRES)
    lists = index.search_lists(players, k=F.col("roleid"), nprobe=None, **options)
    assert as_dict(lists) == {
        1: [(12, 0, 10)],
        2: [(20, 1, 49), (21, 1, 81)],
        3: [(20, 1, 9), (12, 0, 25), (21, 1, 25)],
        4: [],
    }


def test_similarities_rank_highest_first(strategy, spark):
    players = vector_table(spark, "roleid", [(1, 0)])
    clubs = vector_table(spark, "clubid", [(-1, 0), (3, 4), (2, 0), (1, 0)])
    cosine = exact_knn_join(players, clubs, metric=COSINE).orderBy("ranking")
    ranked = [(hit.clubid, hit.similarity) for hit in cosine.collect()]
    assert ranked == [(2, 1), (3, 1), (1, 0.6), (0, -1)]
    products = exact_knn_join(players, clubs, metric=INNER_PRODUCT).orderBy("ranking")
    assert [(x.clubid, x.score) for x in products.collect()] == [
        (1, 3),
        (2, 2),
        (3, 1),
        (0, -1),
    ]


def test_duplicate_rows_are_split_across_bounded_tiles(spark):
    class SizeLimitedL2(SquaredL2):
        def read(self, column, dim):
            if len(column) > 100:
                raise MemoryError(f"a tile holds {len(column)} candidates")
            return super().read(column, dim)

    clubs = vector_table(spark, "clubid", [(1, 1)] * 600 + [(0, 0)], [7] * 600 + [8])
    tile_limits = Limits(broadcast_bytes=0, tile_queries=20, tile_candidates=50)
    index = IvfIndex(
        CENTRES, assign_cells(clubs, CENTRES), SizeLimitedL2(), tile_limits
    )
    lists = index.search_lists(
        vector_table(spark, "roleid", [(0, 0)] * 60, [1] * 60), k=400
    )
    assert rows(lists) == [(1, [(8, 0)] + [(7, 2)] * 399)] * 60


def test_excess_duplicates_in_skewed_cell_are_pruned_before_shuffle(spark):
    centres = Centres.numbered(np.arange(0, 60, 10)[:, None])
    clubs = vector_table(
        spark, "clubid", [[2]] * 500 + [[1], [3], [11]], range(503, 0, -1)
    )
    tile_limits = Limits(broadcast_bytes=0, tile_candidates=50)
    index = IvfIndex(centres, assign_cells(clubs, centres), limits=tile_limits)
    tiles = TiledSearch(
        index.lists, centres, index.metric, tile_limits
    ).without_surplus_copies(3)
    assert tiles.sizes.tolist() == [5, 1, 0, 0, 0, 0]
    lists = index.search_lists(vector_table(spark, "roleid", [[2], [9]]), k=3)
    assert as_dict(lists) == {
        0: [(4, 0), (5, 0), (6, 0)],
        1: [(1, 4), (2, 36), (4, 49)],
    }


def test_measured_index_size_selects_broadcast_or_tiled_search(spark, players, clubs):
    long_ids = clubs.withColumn("clubid", F.expr("repeat(clubid, 100)"))
    with limits(spark, broadcast_bytes=1000):
        small, large = (
            physical_plan(exact_knn_join(players, x, k=1)) for x in (clubs, long_ids)
        )
    assert "CoGroups" not in small and "CoGroups" in large
    assert "Cartesian" not in small + large and "NestedLoop" not in small + large


@pytest.mark.parametrize("sizes", [{}, {"broadcast_bytes": 0, "sweep_queries": 1}])
def test_mutual_knn_join_handles_ties_and_filters_before_shuffle(spark, sizes):
    left, right = (
        np.random.default_rng(count).integers(0, 4, (count, 2)) for count in (200, 50)
    )
    distances = squared_distances(left, right)
    ranks, reverse_ranks = (
        distances.argsort(axis, stable=True).argsort(axis) for axis in (1, 0)
    )
    pairs = zip(*np.nonzero((ranks < 5) & (reverse_ranks < 5)))
    with limits(spark, **sizes):
        tables = vector_table(spark, "roleid", left), vector_table(
            spark, "clubid", right
        )
        hits = mutual_knn_join(*tables, 5)
    plan = physical_plan(hits)
    assert rows(hits) == [
        (*pair, ranks[pair], reverse_ranks[pair], distances[pair]) for pair in pairs
    ]
    assert "BroadcastExchange" not in plan
    assert plan.index("Exchange") < plan.index("Filter") < plan.index("MapInArrow")


def test_exact_index_materializes_cell_assignments(spark, clubs):
    with limits(spark, unindexed_rows=2):
        index = IvfIndex.for_exact_search(clubs)
    assert len(index.centres) > 1 and "MapInArrow" not in physical_plan(index.lists)
