"""Validate approximate plan results against brute-force NumPy baselines."""

from collections import Counter
from itertools import compress
from math import ceil

import numpy as np
import pytest
from pyspark.sql import SparkSession

from nearwise import train_centroids
from nearwise.kernels.arrays import to_matrix
from nearwise.plans import common_sql as sql
from nearwise.plans.indexing_sql import REFINE_CENTROIDS
from nearwise.plans.visits_sql import SCORE_PAIRS
from tests.support import run_sql, squared_distances, vector_table


def load_vectors(folder, relation, key):
    table = run_sql(f"SELECT {key} AS id, v FROM ({relation}) ORDER BY ALL", folder)
    return table["id"].to_pylist(), np.array(table["v"].to_pylist()).reshape(-1, 64)


def start_centres(folder):
    return load_vectors(
        folder, "SELECT cell, centre::DOUBLE[] AS v FROM start_centres", "cell"
    )


def extract_centres(result, count_column):
    """Extract cell IDs, centroids and counts from a table with one row per cell and component."""
    pdf = result.to_pandas().sort_values(["cell", "component"])
    assert pdf.component.tolist() == list(range(64)) * (len(pdf) // 64)
    assert np.isfinite(pdf.value).all()
    cells = pdf.iloc[::64]
    centroids = pdf.value.to_numpy().reshape(-1, 64)
    return cells.cell.tolist(), centroids, cells[count_column].to_numpy()


def compute_inertia(vectors, centroids):
    return squared_distances(vectors, centroids).min(axis=1, initial=np.inf).sum()


def check_full_lists(
    result, query_ids, candidate_ids, key, sort_column, costs, k, sign=1
):
    """Check that each query has k distinct ranked candidates; return actual and optimal costs."""
    query_column = result.column_names[0]
    pdf = result.to_pandas().sort_values([query_column, "ranking"])
    assert pdf.iloc[:, 0].tolist() == np.repeat(query_ids, k).tolist()
    assert pdf.ranking.tolist() == list(range(k)) * len(query_ids)
    assert not pdf.duplicated([query_column, key]).any()
    sorted_pdf = pdf.assign(cost=sign * pdf[sort_column]).sort_values(
        [query_column, "cost", key]
    )
    assert sorted_pdf.index.equals(pdf.index)
    candidate_indices = np.searchsorted(candidate_ids, pdf[key]).reshape(
        len(query_ids), k
    )
    actual = np.take_along_axis(costs, candidate_indices, axis=1)
    np.testing.assert_allclose(
        sign * pdf.iloc[:, -1], actual.ravel(), rtol=1e-11, atol=1e-14
    )
    return actual, np.sort(costs, axis=1)[:, :k]


def fit_centres(clubs, nlist=100):
    """Train centroids with the library. Training is deterministic for a given set of clubs."""
    ids, vectors = clubs
    return train_centroids(
        vector_table(SparkSession.active(), "id", vectors, ids), nlist
    ).vectors


def probes_needed(queries, candidates, centroids):
    """Return the minimum nprobe at which each query reaches each candidate."""
    order = squared_distances(queries, centroids).argsort(axis=1, kind="stable")
    return (
        1
        + order.argsort(axis=1)[
            :, squared_distances(candidates, centroids).argmin(axis=1)
        ]
    )


def reachable_neighbors(queries, clubs, centroids, nprobe):
    """Return all ``(distance, clubid)`` pairs in each query's probed cells, nearest first."""
    ids, candidates = clubs
    reachable = probes_needed(queries, candidates, centroids) <= nprobe
    pairs = zip(squared_distances(queries, candidates).tolist(), reachable)
    return [sorted(compress(zip(distances, ids), mask)) for distances, mask in pairs]


def check_search_recall(result, players, clubs, nprobe, recall):
    """Check that the neighbor lists are complete and mean recall is at least ``recall``."""
    actual = Counter(
        ("/".join(map(str, player)), str(clubid), ranking, distance)
        for *player, clubid, ranking, distance in zip(*result.to_pydict().values())
    )
    if not (players[0] and clubs[0]):
        assert not actual
        return
    neighbors = reachable_neighbors(players[1], clubs, fit_centres(clubs), nprobe)
    expected = Counter(
        (str(player), str(clubid), ranking, distance)
        for player, hits in zip(players[0], neighbors)
        for ranking, (distance, clubid) in enumerate(hits[:100])
    )
    assert not actual - expected and not expected - actual
    k = min(ceil(len(clubs[0]) / 50), 100)
    cutoffs = np.sort(squared_distances(players[1], clubs[1]))[:, k - 1]
    hit_counts = [
        sum(hit[0] <= cutoff for hit in hits[:k])
        for hits, cutoff in zip(neighbors, cutoffs)
    ]
    assert np.mean(hit_counts) >= recall * k


def load_shard_vectors(folder, table, key):
    return load_vectors(
        folder, f"FROM ({sql.select_parsed_lines(table)}) WHERE reason IS NULL", key
    )


def check_csv_retrieval(result, folder):
    players = load_shard_vectors(folder, "player_lines", sql.normalize_id("id"))
    check_search_recall(
        result, players, load_shard_vectors(folder, "club_lines", "id"), 10, recall=0.85
    )


def check_batch_retrieval(result, folder):
    players = load_shard_vectors(
        folder, "player_lines", f"batch || '/' || {sql.normalize_id('id')}"
    )
    check_search_recall(
        result, players, load_shard_vectors(folder, "club_lines", "id"), 4, recall=0.6
    )


def check_table_retrieval(result, folder):
    players = load_vectors(folder, sql.PLAYER_ROWS, "roleid")
    clubs = load_vectors(folder, sql.CLUB_ROWS, "clubid")
    check_search_recall(result, players, clubs, 10, recall=0.85)


def check_journal(result, folder):
    select_list = "batch, file_name, count(*) - count(reason), count(reason)"
    shards_sql = f"SELECT {select_list} FROM ({sql.select_parsed_lines('player_lines')}) GROUP BY ALL ORDER BY 1"
    batches, players = load_shard_vectors(folder, "player_lines", "batch")
    clubs = load_shard_vectors(folder, "club_lines", "id")
    neighbors = (
        reachable_neighbors(players, clubs, fit_centres(clubs), 4) if clubs[0] else []
    )
    expected, attempt = [], 1
    for batch, name, valid, rejected in zip(
        *run_sql(shards_sql, folder).to_pydict().values()
    ):
        if attempt == 1 and not valid:
            expected.append((1, batch, name, "failed", 0, rejected, 0, 0))
            attempt = 2
        batch_hits = [
            hits[:100]
            for batch_id, hits in zip(batches, neighbors)
            if batch_id == batch and hits
        ]
        stored_totals = sum(map(len, batch_hits)), pytest.approx(
            sum(hits[0][0] for hits in batch_hits)
        )
        expected.append(
            (attempt, batch, name, "stored", valid, rejected, *stored_totals)
        )
    actual = sorted(zip(*result.to_pydict().values()))
    assert [row[:-1] for row in actual] == expected and all(
        row[-1] >= 0 for row in actual
    )
    assert sum(row[-2] for row in actual) <= 1.1 * compute_inertia(players, clubs[1])


def check_trained_centres(result, folder):
    clubs = load_vectors(folder, sql.CLUB_ROWS, "clubid")[1]
    cells, centroids, counts = extract_centres(result, "club_count")
    assert cells == list(range(min(100, len(clubs))))
    if cells:
        nearest = squared_distances(clubs, centroids).argmin(axis=1)
        assert counts.tolist() == np.bincount(nearest, minlength=len(cells)).tolist()
    refined = extract_centres(run_sql(REFINE_CENTROIDS, folder), "club_count")[1]
    assert compute_inertia(clubs, centroids) <= 1.1 * compute_inertia(clubs, refined)


def check_streamed_centres(result, folder):
    upserts_sql = f"""
        SELECT DISTINCT update_id, v FROM ({sql.CLUB_STATES})
        WHERE update_id IS NOT NULL AND v IS NOT NULL"""
    vectors, (initial_cells, initial_centroids) = load_vectors(
        folder, upserts_sql, "update_id"
    )[1], start_centres(folder)
    cells, centroids, counts = extract_centres(result, "vector_count")
    assert (cells, counts.sum()) == (initial_cells, len(vectors))
    assert (centroids[counts == 0] == initial_centroids[counts == 0]).all()
    np.testing.assert_allclose(counts @ centroids, vectors.sum(axis=0), atol=1e-8)
    assert compute_inertia(vectors, centroids) <= 0.8 * compute_inertia(
        vectors, initial_centroids
    )


def check_balanced_cells(result, folder):
    ids, clubs = load_vectors(folder, sql.CLUBS, "clubid")
    pdf = result.to_pandas().sort_values("clubid", ignore_index=True)
    assert pdf.clubid.tolist() == ids
    for cell, members in pdf.groupby("cell"):
        assert 0 <= cell < 100 and len(members) <= ceil(len(ids) / 80)
        cell_vectors = clubs[members.index]
        expected = squared_distances(
            cell_vectors, cell_vectors.mean(axis=0, keepdims=True)
        )[:, 0]
        np.testing.assert_allclose(members.distance, expected, rtol=1e-9, atol=1e-14)
    assert pdf.distance.sum() <= 0.85 * compute_inertia(clubs, start_centres(folder)[1])


def check_tuning(result, folder):
    """Check that each trial reports its true recall at the lowest nprobe that meets the target."""
    pdf = result.to_pandas()
    players = load_vectors(folder, sql.PLAYERS, "roleid")[1]
    clubs = load_vectors(folder, sql.CLUBS, "clubid")
    if not (len(players) and clubs[0]):
        assert pdf.empty
        return
    ground_truth = squared_distances(players, clubs[1]).argsort(axis=1, kind="stable")[
        :, :100
    ]
    for trial in pdf.itertuples():
        min_probes = probes_needed(players, clubs[1], fit_centres(clubs, trial.nlist))
        min_probes = np.take_along_axis(min_probes, ground_truth, axis=1)
        assert (min_probes < trial.nprobe).mean() < 0.9 <= trial.recall
        assert trial.recall == pytest.approx((min_probes <= trial.nprobe).mean())
    total_seconds = pdf.build_seconds + pdf.search_seconds
    assert total_seconds[pdf.chosen].tolist() == [total_seconds.min()]


def check_similar_players(result, folder):
    ids, players = load_vectors(folder, sql.PLAYERS, "roleid")
    distances = squared_distances(players, players)
    np.fill_diagonal(distances, np.inf)
    k = min(100, max(len(ids) - 1, 0))
    actual, optimal = check_full_lists(
        result, ids, ids, "similar_id", "distance", distances, k
    )
    assert (actual <= optimal[:, -1:]).sum() >= 0.9 * actual.size


def check_inner_product(result, folder):
    roleids, players = load_vectors(folder, sql.PLAYERS, "roleid")
    clubids, clubs = load_vectors(folder, sql.CLUBS, "clubid")
    costs = -players @ clubs.T
    k = min(100, len(clubs))
    actual, optimal = check_full_lists(
        result, roleids, clubids, "clubid", "score", costs, k, sign=-1
    )
    assert (actual <= optimal[:, -1:]).sum() >= 0.9 * actual.size


def check_compressed_search(result, folder):
    roleids, players = load_vectors(folder, sql.PLAYERS, "roleid")
    clubids, clubs = load_vectors(folder, sql.CLUBS, "clubid")
    distances = squared_distances(players, clubs)
    k = min(100, len(clubs))
    actual, optimal = check_full_lists(
        result, roleids, clubids, "clubid", "code_distance", distances, k
    )
    assert actual.sum() <= 1.2 * optimal.sum()
    pdf = result.to_pandas()
    assert (pdf.code_distance - pdf.distance).abs().sum() <= 0.25 * actual.sum()


def check_seats(result, folder):
    hits_sql = sql.build_query(
        """SELECT roleid, clubid, ranking, distance, coalesce(free_seats, 0)
           FROM hits LEFT JOIN club_profiles USING (clubid) ORDER BY distance, roleid, clubid""",
        **sql.index_search_ctes(4),
    )
    expected = dict.fromkeys(
        load_vectors(folder, sql.PLAYERS, "roleid")[0], (None,) * 3
    )
    seats_taken = Counter()
    for roleid, clubid, ranking, distance, capacity in zip(
        *run_sql(hits_sql, folder).to_pydict().values()
    ):
        if expected[roleid][0] is None and seats_taken[clubid] < capacity:
            expected[roleid] = clubid, ranking, distance
            seats_taken[clubid] += 1
    assert result.num_rows == len(expected)
    assert {row[0]: row[1:] for row in zip(*result.to_pydict().values())} == expected


def check_diversity(result, folder):
    hits_sql = sql.build_query(
        "SELECT roleid, clubid, distance FROM hits ORDER BY roleid, ranking",
        **sql.index_search_ctes(10),
    )
    clubids, clubs = load_vectors(folder, sql.CLUBS, "clubid")
    club_distances = squared_distances(clubs, clubs)
    expected = []
    for roleid, hits in run_sql(hits_sql, folder).to_pandas().groupby("roleid"):
        ids, distances, selected = hits.clubid.tolist(), hits.distance.to_numpy(), [0]
        pairwise_distances = club_distances[
            np.ix_(*[np.searchsorted(clubids, ids)] * 2)
        ]
        expected.append((roleid, 0, ids[0], 0, distances[0], None))
        for rank in range(1, min(10, len(ids))):
            diversity = pairwise_distances[selected].min(axis=0)
            _, n = min(
                (cost, n)
                for n, cost in enumerate(distances - diversity / 2)
                if n not in selected
            )
            expected.append((roleid, rank, ids[n], n, distances[n], diversity[n]))
            selected.append(n)
    assert sorted(zip(*result.to_pydict().values())) == expected


def check_quantiles(result, folder):
    hits = run_sql(
        sql.build_query(
            "SELECT ranking, distance FROM hits", **sql.index_search_ctes(10)
        ),
        folder,
    )
    distances_by_rank = dict(list(hits.to_pandas().groupby("ranking").distance))
    assert sorted(result["ranking"].to_pylist()) == sorted(distances_by_rank)
    for row in result.to_pandas().itertuples():
        values = distances_by_rank[row.ranking]
        assert row.entry_count == len(values)
        assert (row.min_distance, row.max_distance) == (min(values), max(values))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values == value).any()
            assert (values < value).mean() <= quantile + 0.005
            assert (values <= value).mean() >= quantile - 0.005


def load_scored_visits(folder, condition="true"):
    visits_sql = f"""
        SELECT DISTINCT s.*, joined::DOUBLE AS joined
        FROM ({SCORE_PAIRS}) s JOIN club_visits USING (visit_id)
        WHERE distance IS NOT NULL AND {condition} ORDER BY visit_id"""
    return run_sql(visits_sql, folder).to_pandas()


def check_calibration(result, folder):
    """Check the maximum-likelihood fit: residuals are orthogonal to the intercept and distance."""
    pdf = result.to_pandas().sort_values("visit_id", ignore_index=True)
    visits = load_scored_visits(folder)
    assert pdf[["visit_id", "distance"]].equals(visits[["visit_id", "distance"]])
    if visits.empty:
        return
    residuals = visits.joined - pdf.probability
    assert residuals.mean() == pytest.approx(0, abs=1e-10)
    assert (residuals * visits.distance).mean() == pytest.approx(0, abs=1e-10)
    log_odds = np.log(pdf.probability / (1 - pdf.probability))
    linear_fit = np.polyval(np.polyfit(pdf.distance, log_odds, 1), pdf.distance)
    np.testing.assert_allclose(log_odds, linear_fit, atol=1e-9)


def check_rerank(result, folder):
    pdf = result.to_pandas().sort_values("visit_id", ignore_index=True)
    visits = load_scored_visits(
        folder, "epoch(visited_at) >= epoch(TIMESTAMP '2025-03-22')"
    )
    assert pdf.iloc[:, :4].equals(visits.iloc[:, :4])
    assert pdf.score.between(0, 1).all()
    assert (pdf.groupby(["roleid", "clubid"]).score.nunique() == 1).all()
    sorted_pdf = pdf.sort_values(["score", "visit_id"], ascending=[False, True])
    assert (
        sorted_pdf.ranking.tolist() == sorted_pdf.groupby("roleid").cumcount().tolist()
    )

    def compute_auc(scores):
        ranks = scores[visits.joined.notna()].rank()
        positives = visits.joined.sum()
        return (ranks[visits.joined == 1].mean() - (positives + 1) / 2) / (
            len(ranks) - positives
        )

    if visits.joined.count() >= 1000:
        assert compute_auc(pdf.score) >= compute_auc(-pdf.distance) + 0.01


def check_live_answers(result, folder, store):
    """Check each response against its reported index version and that retraining lowers inertia."""
    versions = [store.table.version(n + 1) for n in range(store.table.current().number)]
    centroids = [store.centres(version).vectors for version in versions]
    snapshots = [
        store.lists(version).orderBy("clubid").toArrow() for version in versions
    ]
    clubs = [(x["clubid"].to_pylist(), to_matrix(x["vector"], 64)) for x in snapshots]
    for indexed_clubs, relation in (
        (clubs[0], sql.CLUBS),
        (clubs[-1], sql.UPDATED_CLUBS),
    ):
        np.testing.assert_equal(indexed_clubs, load_vectors(folder, relation, "clubid"))
    retrain_indices = [
        n
        for n in range(1, len(versions))
        if not np.array_equal(centroids[n], centroids[n - 1])
    ]
    assert retrain_indices
    for n in retrain_indices:
        assert compute_inertia(clubs[n][1], centroids[n]) < compute_inertia(
            clubs[n][1], centroids[n - 1]
        )

    pdf = result.to_pandas().sort_values("ranking")
    responses = dict(list(pdf.groupby("request_id")))
    assert pdf.index_version.max() == len(versions)
    requests_sql = f"FROM ({sql.REQUESTS}) WHERE coalesce(wanted, 100) > 0"
    for request in run_sql(requests_sql, folder).to_pylist():
        hits = responses.pop(request["request_id"], pdf[:0])
        n = max(hits.index_version, default=1) - 1
        (neighbors,) = reachable_neighbors(
            np.array([request["v"]]), clubs[n], centroids[n], 10
        )
        expected = list(enumerate(neighbors[: request["wanted"] or 100]))
        assert list(zip(hits.ranking, zip(hits.distance, hits.clubid))) == expected
    assert not responses
