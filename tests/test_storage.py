"""Stored tables and indexes, and the batch and streaming jobs that keep them current."""

import re
from datetime import datetime
from functools import partial
from pathlib import Path
from threading import Event
from unittest.mock import Mock
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from nearwise import Centres, IvfIndex
from nearwise.config import temporary_spark_conf, create_streaming_session
from nearwise.operators.cells import assign_cells
from nearwise.operators.knn import search_unbounded_k
from nearwise.operators.vectors import stage_table
from nearwise.sources.feeds import (
    REQUEST_SCHEMA,
    UPDATE_SCHEMA,
    stream_feed,
)
from nearwise.storage.scratch import get_checkpoint_dir
from nearwise.streaming import attribution, batches
from nearwise.streaming import requests as request_streams
from nearwise.streaming import updates as update_streams
from nearwise.streaming.batches import await_all
from tests.support import limits, physical_plan, rows, vector_table

CENTRES = Centres.numbered(np.array([[0.0], [10.0]]))


def day(number):
    return datetime(2025, 3, number)


def create_updates_df(spark, *updates):
    """Updates from ``(update_id, clubid, kind, vector, day)``."""
    records = [(*update[:4], day(update[4]), day(28)) for update in updates]
    return spark.createDataFrame(records, UPDATE_SCHEMA)


def create_requests_df(spark, *requests):
    """Requests from ``(request_id, roleid, wanted, vector, day)``."""
    records = [
        (n, roleid, None, k, v, sent and day(sent), day(28))
        for n, roleid, k, v, sent in requests
    ]
    return spark.createDataFrame(records, REQUEST_SCHEMA)


@pytest.fixture
def clubs(spark):
    return vector_table(spark, "clubid", [[1], [2], [9]], [1, 2, 3])


def test_a_cluster_must_name_its_shared_folder():
    cluster = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    cluster.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster)
    cluster.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_dir(cluster) == "hdfs:///shared"


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Add rows to a feed and run a job. With ``crash``, a first try fails after its write."""
    real, crashing = batches.for_each_batch, []

    def for_each_batch(stream, handle, *options):
        def handle_then_crash(batch, number):
            handle(batch, number)
            if crashing:
                raise RuntimeError(crashing.pop())

        return real(stream, handle_then_crash, *options)

    for module in (attribution, batches, request_streams, update_streams):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch)

    def run(records, job, *arguments, crash=False, **options):
        records.coalesce(1).write.parquet(f"{tmp_path}/inbox", mode="append")
        stream = stream_feed(spark, f"{tmp_path}/inbox", records.schema)
        arguments = stream, *arguments, f"{tmp_path}/progress"
        if crash:
            crashing.append("stopped before the batch was committed")
            with pytest.raises(StreamingQueryException, match="stopped before"):
                await_all(job(*arguments, dim=1, **options))
        await_all(job(*arguments, dim=1, **options))

    return run


def test_requests_are_answered_once_across_copies_and_a_crash(
    spark, clubs, deliver, tmp_path
):
    index = IvfIndex.from_centres(clubs, CENTRES)
    job = request_streams.answer_requests, index, f"{tmp_path}/answers"
    first = (1, None, 2, [1.0], 1)
    deliver(create_requests_df(spark, first, (2, 5, 0, [1.0], 1)), *job)
    deliver(
        create_requests_df(spark, first, (3, 5, 1, [8.0], 1), (4, 5, 1, None, 1)),
        *job,
        crash=True,
    )
    answers = spark.read.parquet(f"{tmp_path}/answers").select(
        "request_id", "ranking", "clubid"
    )
    assert rows(answers) == [(1, 0, 1), (1, 1, 2), (3, 0, 3)]
    rejected = spark.read.parquet(f"{tmp_path}/answers_quarantine").select(
        "request_id", "reason"
    )
    assert rows(rejected) == [(2, "none_wanted"), (4, "no_vector")]


def test_a_drifted_index_is_retrained_and_deleted_clubs_stay_deleted(
    spark, clubs, deliver, tmp_path
):
    store = update_streams.create_trained_index(
        f"{tmp_path}/index", clubs, nlist=2, dim=1
    )
    job = (update_streams.maintain_index, store)
    options = {"max_drift": 1.0, "nlist": 2}
    trained = store.table.current().properties
    serving = store.open()
    deliver(create_updates_df(spark, (1, 1, "delete", None, 5)), *job, **options)
    assert store.table.current().properties == trained

    drifting = create_updates_df(
        spark, (2, 1, "put", [1.0], 4), (3, 4, "put", [99.0], 6)
    )
    deliver(drifting, *job, **options, crash=True)
    assert sorted(store.centres().vectors.ravel()) == [5.5, 99.0]
    player = vector_table(spark, "roleid", [[98]])
    found = (
        rows(index.search(player).select("clubid")) for index in (serving, store.open())
    )
    assert list(found) == [[(1,), (2,), (3,)], [(2,), (3,), (4,)]]


def test_centres_that_are_no_better_are_not_swapped_in(
    spark, clubs, tmp_path, monkeypatch
):
    store = update_streams.create_trained_index(
        f"{tmp_path}/index", clubs, nlist=2, dim=1
    )
    trained = store.table.current().properties
    store.table.set_properties(distances=99.0)
    monkeypatch.setattr(update_streams, "settle_centroids", lambda *_: CENTRES)
    assert not update_streams.retrain_if_drifted(store, 0.1, nlist=2)
    assert store.table.current().properties == trained
    monkeypatch.setattr(
        store, "lists", Mock(side_effect=AssertionError("the index was read"))
    )
    assert not update_streams.retrain_if_drifted(store, 0.1, nlist=2)


def test_requests_are_answered_while_a_retraining_is_held_open(
    spark, clubs, deliver, tmp_path, monkeypatch
):
    begun = Event()
    allowed = Event()
    settle = update_streams.settle_centroids

    def held_open(*arguments):
        begun.set()
        assert allowed.wait(120)
        return settle(*arguments)

    monkeypatch.setattr(update_streams, "settle_centroids", held_open)
    store = update_streams.create_trained_index(
        f"{tmp_path}/index", clubs, nlist=2, dim=1
    )
    create_updates_df(spark, (1, 4, "put", [99.0], 1)).write.parquet(
        f"{tmp_path}/updates"
    )
    updates = stream_feed(spark, f"{tmp_path}/updates", UPDATE_SCHEMA)
    options = {"max_drift": 0.1, "nlist": 2, "dim": 1}
    upkeep = update_streams.maintain_index(
        updates, store, f"{tmp_path}/upkeep", **options
    )
    try:
        assert begun.wait(120)
        job = request_streams.answer_requests, store.open, f"{tmp_path}/answers"
        deliver(create_requests_df(spark, (1, 5, 1, [98.0], 1)), *job)
    finally:
        allowed.set()
        await_all(upkeep)
    answers = spark.read.parquet(f"{tmp_path}/answers").select(
        "clubid", "index_version"
    )
    assert rows(answers) == [(4, 2)] and store.centres().vectors.max() == 99


def test_a_long_stream_leaves_no_checkpoints_or_broadcasts_behind(
    spark, clubs, tmp_path
):
    context, found = spark.sparkContext, []
    lists = stage_table(assign_cells(clubs, CENTRES))

    def leftovers():
        checkpoints = Path(urlsplit(context.getCheckpointDir()).path).glob("rdd-*")
        return {*checkpoints, *Path(context._temp_dir).iterdir()}

    requests = create_requests_df(spark, *((n, n, 1, [1.0], 1) for n in range(20)))
    requests.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/inbox")
    with temporary_spark_conf(
        spark, {"spark.sql.streaming.stateStore.providerClass": "unset"}
    ):
        session = create_streaming_session(spark, 1)
    stream = stream_feed(
        session, f"{tmp_path}/inbox", REQUEST_SCHEMA, bytes_per_batch=1
    )
    stream = stream.dropDuplicates(["request_id"])
    before = leftovers()

    def sink(answers, _):
        found.extend(answers.collect())

    search = partial(
        batches.search_stream, stream, lambda: IvfIndex(CENTRES, lists), 1, 1, sink
    )
    await_all([query := search(f"{tmp_path}/progress")])
    assert (
        len(found) == len(query.recentProgress) == 20 and len(leftovers() - before) <= 1
    )
    assert list(tmp_path.glob("progress/state/**/*.changelog"))


def test_a_list_beyond_one_tasks_share_is_ranked_as_rows(spark):
    players = vector_table(spark, "roleid", [[0], [0]], [3, 25])
    with limits(spark, task_rows=10):
        index = IvfIndex.from_centres(
            vector_table(spark, "clubid", np.c_[:30]), CENTRES
        )
        hits = search_unbounded_k(index, players, F.col("roleid"), 2)
    assert rows(hits) == [
        (wanted, n, n, n * n) for wanted in (3, 25) for n in range(wanted)
    ]
    assert "Window" in physical_plan(hits)


def test_centres_learn_from_each_update_once(spark, deliver, tmp_path):
    job = update_streams.train_streaming_centres, CENTRES, f"{tmp_path}/centres"
    first = (1, 1, "put", [1.0], 1)
    deliver(create_updates_df(spark, first, (2, 1, "delete", [9.0], 2)), *job)
    deliver(create_updates_df(spark, first, (3, 1, "put", [3.0], 1)), *job, crash=True)
    centres, counts = update_streams.load_latest_centres(
        spark, f"{tmp_path}/centres", CENTRES
    )
    assert (centres.vectors.tolist(), counts.tolist()) == ([[2.0], [10.0]], [2, 0])
    assert len(list(Path(tmp_path, "centres").glob("*.parquet"))) == 2
