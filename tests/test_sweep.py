"""Tests for sweep search, used for large query sets when the index is not broadcast."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearwise import COSINE, INNER_PRODUCT, SQUARED_L2, Centres, IvfIndex, Limits
from nearwise.operators.cells import assign_cells
from tests.support import physical_plan, rows, squared_distances, vector_table

RNG = np.random.default_rng(5)
# A small range of component values produces many ties and duplicate vectors.
QUERIES, CANDIDATES = (RNG.integers(1, 9, (count, 3)) for count in (7000, 300))
CENTRES = Centres.numbered(RNG.uniform(0, 9, (12, 3)))


def make_index(spark, metric=SQUARED_L2, **overrides):
    clubs = vector_table(spark, "clubid", CANDIDATES).selectExpr(
        "*",
        "nullif(clubid % 4, 3) AS realm",
        "timestamp_seconds(nullif(clubid % 3, 0)) AS valid_from",
        "timestamp_seconds(nullif(clubid % 5, 0)) AS valid_to",
    )
    return IvfIndex(
        CENTRES, assign_cells(clubs, CENTRES, metric), metric, Limits(**overrides)
    )


@pytest.fixture(scope="module")
def players(spark):
    columns = "nullif(roleid % 5, 4) AS realm", "timestamp_seconds(roleid % 4) AS at"
    return vector_table(spark, "roleid", QUERIES).selectExpr("*", *columns)


@pytest.fixture(scope="module")
def swept(spark):
    return make_index(spark, broadcast_bytes=0)


@pytest.fixture(scope="module")
def held(spark):
    return make_index(spark)


def test_point_in_time_sweep_matches_broadcast_without_shuffle(players, swept, held):
    options = {"same": "realm", "valid_at": "at", "carry": ["cell"]}
    actual, expected = (
        index.search_lists(players, 5, None, **options) for index in (swept, held)
    )
    assert "Exchange" not in physical_plan(actual)
    assert actual.dtypes == expected.dtypes and rows(actual) == rows(expected)


def test_unmatched_queries_return_empty_neighbor_lists(players, swept):
    lists = swept.search_lists(
        players.withColumn("realm", F.lit(9).cast("long")), same="realm"
    )
    assert rows(lists.select("neighbors")) == [([],)] * len(QUERIES)


@pytest.mark.parametrize("metric", [COSINE, INNER_PRODUCT], ids=["cosine", "product"])
def test_neighbor_lists_are_merged_across_shards(spark, players, metric):
    sharded = make_index(spark, metric, broadcast_bytes=0, lane_candidates=200)
    actual, expected = (
        x.search_lists(players, 4, None) for x in (sharded, make_index(spark, metric))
    )
    assert rows(actual) == rows(expected)


def test_probed_sweep_matches_broadcast_without_cogroup(players, swept, held):
    actual, expected = (index.search_lists(players, 3, 10) for index in (swept, held))
    assert "CoGroups" not in physical_plan(actual) and rows(actual) == rows(expected)


def test_sweep_supports_per_query_k_and_nprobe(players, swept, held):
    k = F.expr("roleid % 7 + 1")
    nprobe = F.expr("roleid % 13 + 1")
    actual, expected = (
        index.search_lists(players, k, nprobe) for index in (swept, held)
    )
    assert "Exchange" not in physical_plan(actual) and rows(actual) == rows(expected)


def test_exact_sweep_matches_brute_force_without_shuffle(players, swept):
    actual = swept.search_lists(players, 30, None).select("roleid", "neighbors.clubid")
    expected = squared_distances(QUERIES, CANDIDATES).argsort(axis=1, kind="stable")[
        :, :30
    ]
    assert "Exchange" not in physical_plan(actual) and rows(actual) == [
        *enumerate(expected.tolist())
    ]


def test_count_within_matches_brute_force_without_cogroup(players, swept):
    actual = swept.count_within(players, {"near": 6}).select("roleid", "near")
    counts = (squared_distances(QUERIES, CANDIDATES) <= 6).sum(axis=1)
    assert "CoGroups" not in physical_plan(actual) and rows(actual) == [
        *enumerate(counts.tolist())
    ]
