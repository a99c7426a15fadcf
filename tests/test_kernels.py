"""Search kernels match brute force for scaled, shifted and tied vectors."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nearwise.kernels.arrays import rows_to_lists
from nearwise.kernels.blocks import Block, build_block_layout
from nearwise.kernels.centres import Centres, Router
from nearwise.kernels.merging import merge_lists
from nearwise.kernels.metrics import COSINE, INNER_PRODUCT, SQUARED_L2
from nearwise.kernels.work import WorkColumns, split_batches
from tests.support import squared_distances

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@st.composite
def search_cases(draw):
    """Generate queries, candidates and centroids on a grid so ties and duplicates are common."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    dim = draw(st.sampled_from([1, 2, 7, 64]))
    grid = draw(st.sampled_from([2, 5, 1000]))
    counts = [draw(st.integers(1, max_count)) for max_count in (20, 150, 12)]
    shift = draw(st.sampled_from([0.0, 0.1, 1e6]))
    points = rng.integers(-grid, grid, (sum(counts), dim)) + shift
    points = points * draw(st.sampled_from([1e-30, 0.1, 1, 1e9, 1e25]))
    points[rng.integers(len(points))] *= draw(st.sampled_from([0, 1, 1e6]))
    return np.split(points.astype(np.float32), np.cumsum(counts)[:2])


def make_block(candidates, centres, metric):
    centres = Centres.numbered(metric.place(centres))
    points = metric.place(candidates)
    cells = centres.nearest(points)[0][:, 0]
    table = pa.table(
        {"id": range(len(points)), "vector": rows_to_lists(candidates), "cell": cells}
    )
    router = Router(centres, metric, centres.clearances(points, cells))
    reversed_table = table.take(np.arange(len(points))[::-1])
    return Block(
        build_block_layout(reversed_table, centres, metric), centres, metric, router
    )


def make_query_batch(queries, k=None, nprobe=None):
    params = {WorkColumns.K: k, WorkColumns.NPROBE: nprobe}
    constants = {
        name: np.full(len(queries), value) for name, value in params.items() if value
    }
    return pa.record_batch({"vector": rows_to_lists(queries), **constants})


def best(costs, k, sign=1):
    ranked = (
        sorted((cost, n) for n, cost in enumerate(row) if np.isfinite(cost))
        for row in costs
    )
    return [[(n, sign * cost) for cost, n in row[:k]] for row in ranked]


def to_hit_tuples(neighbor_lists):
    return [
        [tuple(hit.values()) for hit in hits] for hits in neighbor_lists.to_pylist()
    ]


def pairwise_dot_products(left, right):
    return sum(
        np.multiply.outer(a, b, dtype=np.float64) for a, b in zip(left.T, right.T)
    )


@hypothesis_settings
@given(search_cases(), st.integers(1, 40))
def test_exact_search(case, k):
    queries, candidates, centres = case
    lists = make_block(candidates, centres, SQUARED_L2).nearest(
        make_query_batch(queries, k), ["id"]
    )
    assert to_hit_tuples(lists) == best(squared_distances(queries, candidates), k)


@hypothesis_settings
@given(search_cases(), st.integers(1, 40), st.integers(1, 6))
def test_probed_search(case, k, nprobe):
    queries, candidates, centres = case
    cells = squared_distances(candidates, centres).argmin(axis=1)
    probes = squared_distances(queries, centres).argsort(axis=1, kind="stable")[
        :, :nprobe
    ]
    is_probed = (probes[:, :, None] == cells).any(axis=1)
    batch = make_query_batch(queries, k, nprobe)
    lists = make_block(candidates, centres, SQUARED_L2).nearest(batch, ["id"])
    distances = np.where(is_probed, squared_distances(queries, candidates), np.inf)
    assert to_hit_tuples(lists) == best(distances, k)


@hypothesis_settings
@given(search_cases(), st.integers(1, 40))
def test_inner_product_search(case, k):
    queries, candidates, centres = case
    lists = make_block(candidates, centres, INNER_PRODUCT).nearest(
        make_query_batch(queries, k), ["id"]
    )
    assert to_hit_tuples(lists) == best(
        -pairwise_dot_products(queries, candidates), k, sign=-1
    )


@hypothesis_settings
@given(search_cases(), st.integers(1, 40))
def test_cosine_search(case, k):
    queries, candidates, centres = (
        np.where(x.any(axis=1, keepdims=True), x, 1) for x in case
    )
    norms = np.outer(
        *(np.sqrt(np.diag(pairwise_dot_products(x, x))) for x in (queries, candidates))
    )
    lists = make_block(candidates, centres, COSINE).nearest(
        make_query_batch(queries, k), ["id"]
    )
    assert to_hit_tuples(lists) == best(
        -pairwise_dot_products(queries, candidates) / norms, k, sign=-1
    )


@hypothesis_settings
@given(search_cases())
def test_count_within_radius_is_inclusive(case):
    queries, candidates, centres = case
    distances = squared_distances(queries, candidates)
    radii = [0.0, distances[0, 0], np.nextafter(distances[0, 0], 0)]
    counts = make_block(candidates, centres, SQUARED_L2).count_within(
        make_query_batch(queries), radii
    )
    assert np.array_equal(
        counts, [(distances <= radius).sum(axis=1) for radius in radii]
    )


def test_search_is_exact_when_distance_estimates_are_indistinguishable():
    rng = np.random.default_rng(3)
    queries, candidates = (
        (1e6 + rng.integers(9, size=(n, 4))).astype(np.float32) for n in (300, 9000)
    )
    lists = make_block(candidates, candidates[:2], SQUARED_L2).nearest(
        make_query_batch(queries, 5), ["id"]
    )
    distances = squared_distances(queries, candidates)
    expected = distances.argsort(axis=1, kind="stable")[:, :5]
    assert to_hit_tuples(lists) == [
        list(zip(ids, row[ids])) for ids, row in zip(expected, distances)
    ]


def test_partial_lists_are_merged_across_batches():
    hits_type = pa.list_(pa.struct([("id", pa.string()), ("distance", pa.float64())]))
    partial = pa.array(
        [[("z", 2)], [("b", 2), ("c", 3)], [("y", 1)], [], [], [("a", 7)]], hits_type
    )
    table = pa.table(
        {
            WorkColumns.ROW: [5, 5, 5, 6, 9, 9],
            WorkColumns.K: [2, None, None, 2, 3, None],
            "neighbors": partial,
        }
    )
    for batch_size in (1, 2, 6):
        merged = pa.Table.from_batches(
            merge_lists(table.to_batches(batch_size), SQUARED_L2)
        )
        assert to_hit_tuples(merged["neighbors"]) == [
            [("y", 1), ("b", 2)],
            [],
            [("a", 7)],
        ]


def test_chunk_size_decreases_as_k_increases():
    batch = pa.record_batch({WorkColumns.K: [10, 10, 2**31 - 1, 2**31 - 1, 10]})
    assert [chunk.num_rows for chunk in split_batches([batch])] == [3, 1, 1]


def test_cell_rank_lookup_avoids_ranking_all_centroids(monkeypatch):
    rng = np.random.default_rng(3)
    original_nearest = Centres.nearest
    ranked_counts = []
    points, vectors = (
        rng.integers(0, 6, (count, 3)).astype(float) for count in (50, 300)
    )
    order = squared_distances(points, vectors).argsort(axis=1, kind="stable")

    def nearest_spy(centres, queries, count, metric):
        ranked_counts.append(len(queries) * min(count, len(centres)))
        return original_nearest(centres, queries, count, metric)

    monkeypatch.setattr(Centres, "nearest", nearest_spy)
    rows = np.repeat(np.arange(50), 4)
    ranks = np.append(rng.integers(0, 12, 199), 299)
    assert (
        Centres.numbered(vectors).places(points, rows, order[rows, ranks]) == ranks
    ).all()
    assert sum(ranked_counts) < order.size / 8


def test_large_query_batch_is_split_into_small_chunks():
    queries = np.zeros((10_000, 1), np.float32)
    probed, exact = (
        split_batches([make_query_batch(queries, 100, n)], 500) for n in (10, None)
    )
    assert [*map(len, probed)] == [2048] * 4 + [1808] and max(map(len, exact)) < 600
