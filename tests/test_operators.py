"""Tests for vector tables, training, ranking, joins, seat assignment and models."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from nearwise import Centres, IvfIndex
from nearwise.functions.vectors import squared_l2
from nearwise.jobs.training import train_until_converged
from nearwise.operators.balancing import balanced_cells
from nearwise.operators.join_models import DistanceCalibration, PairScorer
from nearwise.operators.joins import find_hot_keys, lookup_join
from nearwise.operators.kmeans import run_lloyd_iteration, train_centroids
from nearwise.operators.matching import assign_seats
from nearwise.operators.neighbors import flatten_neighbors
from nearwise.operators.quantization import CompressedIndex
from nearwise.operators.ranking import rank_within, top_k
from nearwise.operators.sampling import sample_rows
from nearwise.operators.vectors import check_vectors, normalize_ids, pack_vectors
from tests.support import (
    limits,
    physical_plan,
    rows,
    override_spark_conf,
    squared_distances,
    vector_table,
)


def test_columns_are_packed_by_position_regardless_of_name(spark):
    df = spark.createDataFrame([(7, 1, 0.5)], ["a.b", "z`", "a"])
    assert rows(pack_vectors(df)) == [(7, [1.0, 0.5])]
    assert rows(pack_vectors(df, "z`", ["a", "a.b"])) == [(1, [0.5, 7.0])]


@pytest.mark.parametrize(
    "columns", ["id long", "id long, a float", "id long, a float, b string"]
)
def test_pack_vectors_rejects_invalid_schemas(spark, columns):
    with pytest.raises(ValueError):
        pack_vectors(spark.createDataFrame([], columns), dim=2)


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        ((None, [1.0, 2.0]), "no_id"),
        ((2, None), "no_vector"),
        ((2, [1.0]), "wrong_length"),
        ((2, [1.0, None]), "bad_component"),
        ((2, [1.0, float("nan")]), "bad_component"),
        ((2, [-float("inf"), 1.0]), "bad_component"),
    ],
)
def test_check_vectors_drops_or_raises_on_invalid_rows(spark, row, reason):
    df = spark.createDataFrame([(1, [0.0, 3.0]), row], "id long, vector array<float>")
    assert rows(check_vectors(df, 2, "drop")) == [(1, [0.0, 3.0])]
    with pytest.raises(PySparkException, match=reason):
        check_vectors(df, 2).count()


def test_ids_are_truncated_without_precision_loss(spark):
    expected = {
        "12.0": "12",
        "-12.7": "-12",
        "1.2e3": "1200",
        "007": "7",
        "-0.5": "0",
        "9007199254740993.9": "9007199254740993",
        "0." + "9" * 60: "0",
        "-9223372036854775808.5": "-9223372036854775808",
        "+9223372036854775808": "+9223372036854775808",
        "1e400": "1e400",
        "abc": "abc",
    }
    df = spark.createDataFrame(
        [(text, text) for text in expected], "raw string, id string"
    )
    normalized = normalize_ids(df, "id")
    assert (
        dict(normalized.collect())
        == dict(normalize_ids(normalized, "id").collect())
        == expected
    )


def test_squared_l2_is_bit_identical_with_and_without_dim(spark):
    vectors = np.random.default_rng(0).normal(size=(20, 64)).astype(np.float32)
    pairs = vector_table(spark, "id", vectors).withColumn("other", F.reverse("vector"))
    scored = pairs.select(
        "id", squared_l2("vector", "other"), squared_l2("vector", "other", 64)
    )
    expected = np.diag(squared_distances(vectors, vectors[:, ::-1]))
    assert rows(scored) == [
        (n, distance, distance) for n, distance in enumerate(expected)
    ]


def test_sampling_is_uniform_and_independent_of_partitioning(spark):
    first, second = (
        rows(sample_rows(spark.range(0, 50_000, 1, n), 500).frame) for n in (1, 9)
    )
    assert first == second and len(set(first)) == 500
    assert np.mean(first) == pytest.approx(25_000, rel=0.1)


def test_lloyd_iteration_breaks_ties_by_lowest_cell_and_keeps_empty_centroids(spark):
    centres = Centres(np.array([-3, 4, 9]), np.array([[0.0], [4.0], [50.0]]))
    result = run_lloyd_iteration(vector_table(spark, "id", [[1], [2], [7]]), centres)
    assert result.moved.vectors.tolist() == [[1.5], [7.0], [50.0]]
    assert (result.counts.tolist(), result.objective) == ([2, 1, 0], 14)


def test_training_does_not_depend_on_partitioning(spark):
    df = vector_table(spark, "id", np.random.default_rng(2).normal(size=(900, 3)))
    expected, actual = (train_centroids(df.repartition(n), 4).vectors for n in (1, 7))
    np.testing.assert_allclose(expected, actual, rtol=1e-12)


def test_training_finds_rare_vectors_among_duplicates(spark):
    df = vector_table(spark, "id", [[0]] * 3000 + [[5], [9]], [1] * 3000 + [2, 3])
    assert sorted(train_centroids(df, 3).vectors.ravel()) == [0, 5, 9]


def test_training_assigns_extreme_outlier_its_own_centroid(spark):
    vectors = np.append(
        np.random.default_rng(3).normal(size=(20_000, 1)), [[1e9]], axis=0
    )
    assert train_centroids(vector_table(spark, "id", vectors), 4).vectors.max() == 1e9


def test_resumed_training_matches_uninterrupted_run(spark, tmp_path):
    vectors = np.random.default_rng(4).integers(50, size=(60, 2))
    df = vector_table(spark, "id", vectors)
    initial_centres = Centres.numbered(vectors[:4])
    centres, trace = train_until_converged(df, initial_centres, f"{tmp_path}/whole")
    train_until_converged(df, initial_centres, f"{tmp_path}/stopped", max_iterations=2)
    resumed, resumed_trace = train_until_converged(
        df, initial_centres, f"{tmp_path}/stopped"
    )
    assert len(trace) > 2 and resumed_trace == trace
    assert np.array_equal(resumed.vectors, centres.vectors)


def test_balanced_cells_fills_exact_capacity_and_rejects_overflow(spark):
    vectors = np.random.default_rng(5).normal(size=(120, 2))
    vectors[:50] = 1.0
    df = vector_table(spark, "id", vectors)
    assignments = rows(balanced_cells(df, nlist=6, capacity=20).select("id", "cell"))
    assert [row[0] for row in assignments] == list(range(120))
    assert Counter(row[1] for row in assignments) == dict.fromkeys(range(6), 20)
    with pytest.raises(ValueError, match="cannot hold"):
        balanced_cells(df, nlist=6, capacity=19)


@pytest.fixture
def skewed(spark):
    """Return 600 rows, a third with key 0 and a third with a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 + 1 END AS key"
    return spark.range(600).selectExpr("id", key_expr, "hash(id) % 7 AS score")


def test_distributed_ranking_matches_window_function(spark, skewed):
    order = [F.desc("score"), "id"]
    expected = skewed.withColumn(
        "ranking", F.row_number().over(Window.partitionBy("key").orderBy(order)) - 1
    )
    no_coalesce = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with override_spark_conf(
        spark, {**no_coalesce, "spark.sql.optimizer.windowGroupLimitThreshold": 50}
    ):
        assert rows(rank_within(skewed, ["key"], order)) == rows(expected)
        for k in (3, 150):
            assert rows(top_k(skewed, k, ["key"], order)) == rows(
                expected.filter(f"ranking < {k}")
            )


def test_top_k_applies_group_limit_before_shuffle(skewed):
    assert (
        physical_plan(top_k(skewed, 3, ["key"], ["id"])).count("WindowGroupLimit") == 2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_shuffle_lookup_join_salts_hot_keys_and_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    with limits(spark, task_rows=50, broadcast_bytes=0):
        assert rows(find_hot_keys(skewed, "key")) == [(0, 4), (None, 4)]
        joined = lookup_join(skewed, lookup_df, how, salt_by=["id"])
    assert rows(joined) == rows(
        skewed.join(lookup_df, "key", how).select(joined.columns)
    )


@pytest.mark.parametrize("task_rows", [150, 1_000_000])
def test_assign_seats_matches_greedy_assignment_with_duplicate_vectors(
    spark, task_rows
):
    rng = np.random.default_rng(6)
    players = rng.integers(12, size=(300, 2))
    clubs = rng.integers(12, size=(60, 2))
    players[:100] = 6
    seats = dict(enumerate(rng.integers(-1, 6, size=55).tolist()))
    index = IvfIndex.for_exact_search(vector_table(spark, "clubid", clubs))
    lists = index.search_lists(vector_table(spark, "roleid", players), 15, None)

    expected, remaining_seats = {}, Counter(seats)
    for hit in (
        flatten_neighbors(lists).orderBy("distance", "roleid", "clubid").collect()
    ):
        if hit.roleid not in expected and remaining_seats[hit.clubid] > 0:
            expected[hit.roleid] = tuple(hit)
            remaining_seats[hit.clubid] -= 1
    with limits(spark, task_rows=task_rows):
        actual = assign_seats(
            lists, spark.createDataFrame(seats.items(), "clubid long, seats int")
        )
    assert rows(actual) == sorted(expected.values())


def test_compressed_index_has_compact_codes_and_high_recall(spark, tmp_path):
    rng = np.random.default_rng(8)
    basis = rng.normal(size=(10, 30))
    players = rng.normal(size=(30, 10)) @ basis
    clubs = rng.normal(size=(3000, 10)) @ basis
    CompressedIndex.create(
        f"{tmp_path}/index", vector_table(spark, "clubid", clubs), code_bytes=8
    )
    index = CompressedIndex(spark, f"{tmp_path}/index")
    assert {len(row.code) for row in index.codes.collect()} == {8}
    ground_truth = squared_distances(players, clubs).argsort(axis=1)[:, :10]
    assert index.codes.select("cell").distinct().count() > 40
    lists = index.search_lists(vector_table(spark, "roleid", players), 10)
    hits = flatten_neighbors(lists).collect()
    assert (
        sum(hit.clubid in ground_truth[hit.roleid] for hit in hits)
        >= 0.85 * ground_truth.size
    )


def fit_calibration(spark, visits):
    return DistanceCalibration.fit(
        spark.createDataFrame(visits, "distance double, joined boolean")
    )


def test_calibration_matches_observed_join_rates_at_two_distances(spark):
    visits = (
        [(0.0, True)] * 3
        + [(0.0, False), (2.0, True), (9.0, None)]
        + [(2.0, False)] * 3
    )
    fitted = fit_calibration(spark, visits)
    assert (fitted.a, fitted.b) == pytest.approx((np.log(3), -np.log(3)), rel=1e-10)


@pytest.mark.parametrize(
    "visits",
    [
        [],
        [(1.0, True), (2.0, True)],
        [(1.0, True), (1.0, False)],
        [(1.0, True), (2.0, False)],
        [(1.0, False), (2.0, False), (2.0, True), (3.0, True)],
    ],
)
def test_calibration_has_no_fit_unless_classes_overlap(spark, visits):
    assert fit_calibration(spark, visits) == DistanceCalibration(None, None)


def test_scorer_learns_the_predictive_feature(spark):
    clubs = np.random.default_rng(9).normal(size=(400, 3)) * [1, 1, 0]
    visits = vector_table(spark, "id", clubs).selectExpr(
        "array(0F, 0F, 0F) AS query_vector",
        "vector AS candidate_vector",
        "abs(vector[0]) < 0.5 AS joined",
    )
    signal_weight, noise_weight, constant_weight, *_ = PairScorer.fit(visits, 3).weights
    assert signal_weight < -5 * abs(noise_weight) and constant_weight == 0
