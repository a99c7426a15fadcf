"""Shared micro-batch and query helpers for the streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nearwise.operators.index import IvfIndex
from nearwise.operators.vectors import stage_table
from nearwise.storage.scratch import checkpoint_scope

BatchHandler = Callable[[DataFrame, int], object]
"""Callback that takes a micro-batch and its batch id. A batch may be replayed after a failure."""


def for_each_batch(
    stream: DataFrame, handle: BatchHandler, progress: str, every: str | None = None
) -> StreamingQuery:
    """Call ``handle`` with the new or updated rows of each non-empty micro-batch.

    DataFrame checkpoints created while processing a batch are deleted when it finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with checkpoint_scope():
            # Fully materialize the batch once so upstream stateful operators commit their state.
            staged = stage_table(batch_df)
            if staged.rows:
                handle(staged.frame, batch_id)

    return (
        _create_stream_writer(stream, progress, every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def search_stream(
    queries: DataFrame,
    index: IvfIndex | Callable[[], IvfIndex],
    k: int | Column,
    nprobe: int,
    sink: BatchHandler,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Search the index for each micro-batch of queries and pass the neighbor lists to ``sink``.

    See ``make_index_provider`` for the accepted forms of ``index``.
    """
    get_index = make_index_provider(index)

    def search_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink(get_index().search_lists(batch_df, k, nprobe), batch_id)

    return for_each_batch(queries, search_batch, progress, every)


def make_index_provider(
    index: IvfIndex | Callable[[], IvfIndex],
) -> Callable[[], IvfIndex]:
    """Return a function that supplies each batch's index, given a fixed index or a factory.

    The stream owns the indexes returned by a factory and releases each one when it is replaced.
    """
    current_index: IvfIndex | None = None

    def get_index() -> IvfIndex:
        nonlocal current_index
        previous_index, current_index = current_index, (
            index() if callable(index) else index
        )
        if previous_index not in (None, current_index):
            previous_index.release()
        return current_index

    return get_index


def quarantine_stream(
    rejected_df: DataFrame, output_dir: str, progress: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream of rejected rows to a Parquet directory with exactly-once semantics."""
    return _create_stream_writer(rejected_df, progress, every).start(
        output_dir, format="parquet"
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _create_stream_writer(
    stream: DataFrame, progress: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", progress)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
