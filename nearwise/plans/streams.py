"""Plans that run the streaming jobs against recorded feeds.

Each feed is replayed in several batches. A job stops after processing a replay batch and restarts
from its checkpoint for the next one.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearwise.config import create_streaming_session
from nearwise.plans.indexing import centre_components
from nearwise.plans.maintenance import served_hits
from nearwise.sources.dataset import Dataset
from nearwise.sources.feeds import (
    REQUEST_SCHEMA,
    UPDATE_SCHEMA,
    VISIT_SCHEMA,
    stream_feed,
)
from nearwise.sources.replay import replay_feed
from nearwise.storage.index_store import IndexStore
from nearwise.storage.keyed_table import KeyedTable
from nearwise.storage.scratch import create_scratch_folder
from nearwise.streaming.attribution import attribute_visits
from nearwise.streaming.batches import await_all
from nearwise.streaming.requests import (
    ANSWER_SCHEMA,
    answer_requests,
    serve_latest_lists,
    track_cell_load,
)
from nearwise.streaming.updates import (
    create_trained_index,
    train_streaming_centres,
    load_latest_centres,
    maintain_index,
)

NUM_REPLAY_BATCHES = 3
MAX_DRIFT = 0.05
_SCHEMAS = {
    "search_requests": REQUEST_SCHEMA,
    "club_updates": UPDATE_SCHEMA,
    "club_visits": VISIT_SCHEMA,
}


def stream_request_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Answer each request exactly once from a static index, with the requested number of hits."""
    dataset = Dataset(spark, sf_dir)
    output_dir = f"{create_scratch_folder(spark, 'answers')}/answers"
    index = dataset.club_index()
    _run_replay(
        dataset,
        "search_requests",
        lambda df, checkpoint_dir: answer_requests(
            df, index, output_dir, checkpoint_dir
        ),
    )
    return (
        spark.read.schema(ANSWER_SCHEMA)
        .parquet(output_dir)
        .drop("index_version", "batch")
    )


def stream_latest_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the neighbor list for each player's latest vector, despite out-of-order requests."""
    dataset = Dataset(spark, sf_dir)
    table = KeyedTable(spark, create_scratch_folder(spark, "lists"))
    index = dataset.club_index()
    _run_replay(
        dataset,
        "search_requests",
        lambda df, checkpoint_dir: serve_latest_lists(df, index, table, checkpoint_dir),
    )
    return served_hits(table)


def stream_index_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a stream of upserts and deletes to the stored club index."""
    dataset = Dataset(spark, sf_dir)
    index_dir = f"{create_scratch_folder(spark, 'index')}/index"
    store = IndexStore.create(index_dir, dataset.clubs(), dataset.start_centres())
    _run_replay(
        dataset,
        "club_updates",
        lambda df, checkpoint_dir: maintain_index(df, store, checkpoint_dir),
    )
    return store.lists().selectExpr(
        "clubid", "cell", "centre_distance AS distance", "update_id"
    )


def stream_hourly_cell_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate requests by hour and cell to detect hot cells and drift from the centroids."""
    dataset = Dataset(spark, sf_dir)
    table = KeyedTable(spark, create_scratch_folder(spark, "load"))
    centroids = dataset.start_centres()
    _run_replay(
        dataset,
        "search_requests",
        lambda df, checkpoint_dir: track_cell_load(
            df, centroids, table, checkpoint_dir
        ),
    )
    return table.read().selectExpr("slot.*", "* EXCEPT (slot)")


def stream_train_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the predefined centroids from a stream of club vectors."""
    dataset = Dataset(spark, sf_dir)
    model_dir = create_scratch_folder(spark, "centres")
    initial_centroids = dataset.start_centres()
    _run_replay(
        dataset,
        "club_updates",
        lambda df, checkpoint_dir: train_streaming_centres(
            df, initial_centroids, model_dir, checkpoint_dir
        ),
    )
    centroids, counts = load_latest_centres(spark, model_dir, initial_centroids)
    return centre_components(spark, centroids, vector_count=counts)


def stream_rebuild_on_drift(
    spark: SparkSession, sf_dir: str, work: str | None = None
) -> DataFrame:
    """Serve requests from an index that a second stream updates and retrains on drift.

    Both jobs run continuously, so requests arrive during updates and training. Each request
    micro-batch reads the latest commit of ``<work>/index`` and records it as ``index_version``.
    Only the final replay batch of requests waits for all updates to be applied.
    """
    dataset = Dataset(spark, sf_dir)
    work = work or create_scratch_folder(spark, "live")
    store = create_trained_index(f"{work}/index", dataset.clubs())
    updates, update_batches = _create_replay_stream(dataset, "club_updates")
    requests, request_batches = _create_replay_stream(dataset, "search_requests")
    trigger = {"every": "100 milliseconds"}
    update_queries = maintain_index(
        updates, store, f"{work}/upkeep", max_drift=MAX_DRIFT, **trigger
    )
    serving_queries = answer_requests(
        requests, store.open, f"{work}/answers", f"{work}/serving", **trigger
    )
    try:
        for batch_index in update_batches:
            for query in (
                update_queries if batch_index == NUM_REPLAY_BATCHES - 1 else []
            ):
                query.processAllAvailable()
            next(request_batches)
            for query in serving_queries:
                query.processAllAvailable()
    finally:
        for query in update_queries + serving_queries:
            query.stop()
    return spark.read.schema(ANSWER_SCHEMA).parquet(f"{work}/answers")


def stream_visit_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each visit to the player's latest request that returned the club.

    The attribution window is the 24 hours before the visit.
    """
    dataset = Dataset(spark, sf_dir)
    table = KeyedTable(spark, create_scratch_folder(spark, "credits"))
    index = dataset.club_index()
    checkpoint_dir = create_scratch_folder(spark, "progress")
    requests, request_batches = _create_replay_stream(dataset, "search_requests")
    visits, visit_batches = _create_replay_stream(dataset, "club_visits")
    for _ in zip(request_batches, visit_batches):
        await_all(attribute_visits(requests, visits, index, table, checkpoint_dir))
    return table.read()


def _create_replay_stream(
    dataset: Dataset, feed_name: str
) -> tuple[DataFrame, Iterator[int]]:
    input_dir = create_scratch_folder(dataset.spark, "inbox")
    stream = stream_feed(
        create_streaming_session(dataset.spark), input_dir, _SCHEMAS[feed_name]
    )
    return stream, replay_feed(dataset.table(feed_name), input_dir, NUM_REPLAY_BATCHES)


def _run_replay(
    dataset: Dataset,
    feed_name: str,
    start_job: Callable[[DataFrame, str], list[StreamingQuery]],
) -> None:
    checkpoint_dir = create_scratch_folder(dataset.spark, "progress")
    stream, batches = _create_replay_stream(dataset, feed_name)
    for _ in batches:
        await_all(start_job(stream, checkpoint_dir))
