"""Tests for physical plans and for tables too large to compare row by row."""

from datetime import datetime, timedelta
from math import ceil

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearwise import INNER_PRODUCT, SQUARED_L2, IvfIndex, ivf_knn_join
from nearwise.operators.knn import bucket_by_period
from nearwise.operators.moments import compute_principal_axes
from nearwise.operators.probing import measure_scatter
from nearwise.plans import common_sql as sql
from nearwise.plans import evaluation, lists, search
from nearwise.reports.reconciliation import reconcile
from nearwise.sources.dataset import Dataset
from tests import brute_force
from tests.support import physical_plan, rows, squared_distances, vector_table


@pytest.fixture(scope="module")
def large(data_dir):
    return data_dir / "sf0.1"


@pytest.fixture(scope="module")
def players(large):
    return brute_force.load_vectors(large, sql.PLAYERS, "roleid")


@pytest.fixture(scope="module")
def clubs(large):
    return brute_force.load_vectors(large, sql.CLUBS, "clubid")


def sample_hit_values(hits, players, column):
    """Return ``column`` for all 100 hits of every 40th player, and those players' vectors."""
    table = hits.select("roleid", "ranking", column).toArrow()
    table = table.sort_by([("roleid", "ascending"), ("ranking", "ascending")])
    return (
        table[column].to_numpy().reshape(len(players[0]), 100)[::40],
        players[1][::40],
    )


def test_similar_players_search_has_high_recall(spark, large, players):
    distances, queries = sample_hit_values(
        search.similar_players(spark, large), players, "distance"
    )
    thresholds = np.sort(squared_distances(queries, players[1]))[:, 100:101]
    assert (distances <= thresholds).mean() >= 0.9


def test_inner_product_search_has_high_recall(spark, large, players, clubs):
    scores, queries = sample_hit_values(
        search.inner_product_search(spark, large), players, "score"
    )
    assert (scores >= np.sort(queries @ clubs[1].T)[:, -100:-99] - 1e-12).mean() >= 0.9


def test_compressed_search_distances_are_close_to_exact(spark, large, players, clubs):
    hits = search.compressed_index_search(spark, large)
    distances, queries = sample_hit_values(hits, players, "distance")
    assert (
        distances.sum()
        <= 1.05 * np.sort(squared_distances(queries, clubs[1]))[:, :100].sum()
    )


@pytest.mark.parametrize(
    "metric", [SQUARED_L2, INNER_PRODUCT], ids=["distance", "product"]
)
def test_adaptive_nprobe_is_small_and_varies_per_query(spark, players, metric):
    index = IvfIndex.build(vector_table(spark, "id", players[1]), None, metric)
    probes = measure_scatter(index).probes(
        players[1][::40], 100, 0.95, metric is INNER_PRODUCT
    )
    assert probes.mean() < len(index.centres) / 4 and len(set(probes)) > 5


def test_sampled_recall_approximates_overall_recall(spark, large, players, clubs):
    assert len(players[0]) > evaluation.RECALL_SAMPLE_SIZE
    queries = players[1][::8]
    centres = brute_force.start_centres(large)[1]
    ground_truth = squared_distances(queries, clubs[1]).argsort(axis=1, kind="stable")[
        :, :100
    ]
    min_probes = np.take_along_axis(
        brute_force.probes_needed(queries, clubs[1], centres), ground_truth, axis=1
    )
    size = evaluation.RECALL_SAMPLE_SIZE
    recalls = {n: (min_probes <= n).mean() for n in (4, 10)}
    expected = [
        (n, size, pytest.approx(recall, abs=0.015)) for n, recall in recalls.items()
    ]
    assert rows(evaluation.estimate_recall(spark, large)) == expected


def test_single_outlier_changes_the_principal_axis(spark):
    vectors = np.random.default_rng(1).normal(size=(30_000, 3)) * [3, 1, 1] + 5
    vectors[12_345, 2] = 1e4
    axes = compute_principal_axes(vector_table(spark, "id", vectors), 3)[0]
    np.testing.assert_allclose(abs(axes), [[0, 1, 0], [0, 0, 1], [1, 0, 0]], atol=0.02)


@pytest.mark.parametrize(("k", "nprobe"), [(7, 10), (100, 9)])
def test_retrieval_check_fails_on_wrong_k_or_nprobe(spark, data_dir, k, nprobe):
    dataset = Dataset(spark, data_dir / "sf0.01")
    hits = ivf_knn_join(
        dataset.player_rows(), dataset.club_rows(), k, nprobe=nprobe
    ).toArrow()
    with pytest.raises(AssertionError):
        brute_force.check_table_retrieval(hits, dataset.folder)


def test_stored_lists_are_flattened_without_a_shuffle(spark, data_dir):
    assert "Exchange" not in physical_plan(
        lists.flatten_neighbor_lists(spark, data_dir / "sf0.01")
    )


def test_bucket_by_period_splits_versions_evenly_without_duplicates(spark):
    times = [
        None,
        *(datetime(2025, 3, 1) + timedelta(hours=n) for n in range(400)),
        None,
    ]
    schema = "valid_from timestamp, valid_to timestamp"
    versions, period_of = bucket_by_period(
        spark.createDataFrame(zip(times, times[1:]), schema), 8
    )
    sizes = [size for _, size in rows(versions.groupBy("period").count())]
    assert sum(sizes) == 401 and max(sizes) <= 51
    dated = versions.filter("valid_from IS NOT NULL")
    assert dated.filter(period_of(F.col("valid_from")) != F.col("period")).isEmpty()


def test_id_with_many_vectors_is_reconciled_by_knn_search(spark, strategy):
    rng = np.random.default_rng(2)
    left, right = (rng.normal(size=(count, 2)).astype(np.float32) for count in (60, 50))
    distances = squared_distances(left, right)
    sources = (vector_table(spark, "id", x, [7] * len(x)) for x in (left, right))
    squared_hausdorff = max(distances.min(axis=0).max(), distances.min(axis=1).max())
    assert rows(reconcile(*sources, 2)) == [("7", 60, 50, squared_hausdorff, "differs")]
