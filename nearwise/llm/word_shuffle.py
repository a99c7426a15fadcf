"""Corpus tokenisation that encodes each distinct word only once.

1. Each *block* of documents is split into words and dictionary-encoded. Its *layout* row stores the
   dictionary index of the word at each position.
2. The block's distinct words are hash-partitioned and shuffled as one *message* per bucket, so each
   word is shuffled once per block regardless of its frequency.
3. The task for a bucket encodes each word once and emits a response with token ids per message.
4. The responses are joined back to the block's layout to reassemble the ids in document order.

Messages and layouts are compressed because one row per word would be larger than the corpus itself.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearwise.kernels.arrays import to_lists, to_numpy
from nearwise.llm.documents import repartition_if_small, select_texts
from nearwise.llm.text import iter_chunks, hash_runs, lengths_to_offsets
from nearwise.operators.tasks import shuffle_partitions

BLOCK_BYTES = 8 << 20
# More buckets than this would leave too few words per message.
MAX_BUCKETS = 8192

SplitFn = Callable[[pa.Array], pa.ListArray]
"""Splits each text into a list of words."""
Encoder = Callable[[list[bytes]], list[bytes]]
"""Encodes each UTF-8 word as token ids, packed as little-endian 32-bit integers."""
FinalizeFn = Callable[[pa.Array, np.ndarray, np.ndarray], dict]
"""Builds the output columns from ``doc_id`` values, token counts and flattened token ids."""

_SHUFFLE_SCHEMA = (
    "route long NOT NULL, block long, sizes binary, content binary, "
    "buckets binary, doc_ids array<long>"
)


def encode_by_distinct_words(
    docs: DataFrame,
    split: SplitFn,
    make_encoder: Callable[[], Encoder],
    finish: FinalizeFn,
    output_schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenise each text and apply ``finish`` to build the columns of ``output_schema`` (DDL)."""
    schema = StructType.fromDDL(_SHUFFLE_SCHEMA)
    num_buckets = min(MAX_BUCKETS, 4 * shuffle_partitions(docs))
    explode = partial(
        _explode_words,
        split=split,
        buckets=num_buckets,
        size=block_bytes,
        schema=to_arrow_schema(schema),
    )
    # Sort so that a retried task deterministically produces the same blocks.
    texts_df = repartition_if_small(select_texts(docs)).sortWithinPartitions(
        "doc_id", "text"
    )
    # Messages are partitioned by bucket (encoded as a negative key) and layouts by block id. Both
    # sides of the join reuse this shuffle, so texts are split once and layouts are shuffled once.
    shuffled_df = texts_df.mapInArrow(with_memory_release(explode), schema).repartition(
        "route"
    )
    responses_df = shuffled_df.mapInArrow(
        partial(_encode_word_messages, make_encoder=make_encoder),
        "route long, bucket long, sizes binary, content binary",
    )
    responses_col = F.collect_list(F.struct("bucket", "sizes", "content")).alias(
        "answers"
    )
    joined_df = shuffled_df.join(
        responses_df.groupBy("route").agg(responses_col).hint("merge"), "route"
    )
    return joined_df.mapInArrow(
        with_memory_release(partial(_reassemble, finish=finish)), output_schema
    )


def with_memory_release(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap ``task`` to release unused Arrow memory afterwards, so idle workers do not retain it."""

    def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return wrapper


def _compress_ints(values: np.ndarray) -> bytes:
    """Split 32-bit integers into byte planes and compress them with Zstandard."""
    planes = values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return np.stack(planes, axis=1).view("<i4").ravel()


def _get_string_buffers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a newly built (unsliced) Arrow string array."""
    _, offsets, content = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
    return np.frombuffer(content, np.uint8, offsets[-1]), offsets


def _explode_words(
    batches: Iterator[pa.RecordBatch],
    split: SplitFn,
    buckets: int,
    size: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for chunk_index, chunk in enumerate(iter_chunks(batches, size)):
        block_id = TaskContext.get().partitionId() << 32 | chunk_index
        word_lists = split(chunk["text"])
        encoded = word_lists.flatten().dictionary_encode()
        word_indices = to_numpy(encoded.indices)
        # Give frequent words the smallest indices, which compress best.
        frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
        content, offsets = _get_string_buffers(encoded.dictionary)
        bucket_ids = (hash_runs(content, np.diff(offsets)) % buckets).astype(np.int16)[
            frequency_order
        ]
        layout = {
            "route": block_id,
            "block": block_id,
            "sizes": _compress_ints(to_numpy(word_lists.value_lengths())),
            "content": _compress_ints(
                _invert_permutation(frequency_order)[word_indices]
            ),
            "buckets": _compress_ints(bucket_ids),
            "doc_ids": chunk["doc_id"].to_pylist(),
        }
        words = encoded.dictionary.take(
            frequency_order[np.argsort(bucket_ids, kind="stable")]
        )
        yield pa.RecordBatch.from_pylist(
            [layout, *_build_word_messages(block_id, words, bucket_ids)], schema
        )


def _build_word_messages(
    block_id: int, words: pa.Array, bucket_ids: np.ndarray
) -> Iterator[dict]:
    """Yield one message per non-empty bucket. ``words`` must be sorted by bucket.

    A block with no words still yields one empty message.
    """
    content, offsets = _get_string_buffers(words)
    bounds = lengths_to_offsets(np.bincount(bucket_ids, minlength=1)).tolist()
    for bucket, (start, stop) in enumerate(pairwise(bounds)):
        if stop > start or not len(words):
            yield {
                "route": -1 - bucket,
                "block": block_id,
                "sizes": _compress_ints(np.diff(offsets[start : stop + 1])),
                "content": zstandard.compress(
                    content[offsets[start] : offsets[stop]], 1
                ),
            }


def _encode_word_messages(
    batches: Iterator[pa.RecordBatch], make_encoder: Callable[[], Encoder]
) -> Iterator[pa.RecordBatch]:
    encode, cache = make_encoder(), {}

    def encode_message(message: dict) -> tuple[bytes, bytes]:
        offsets = lengths_to_offsets(_decompress_ints(message["sizes"])).tolist()
        content = zstandard.decompress(message["content"])
        words = [content[start:stop] for start, stop in pairwise(offsets)]
        uncached_words = [word for word in words if word not in cache]
        cache.update(zip(uncached_words, encode(uncached_words)))
        token_ids = [cache[word] for word in words]
        token_counts = np.fromiter(map(len, token_ids), np.uint32, len(token_ids)) // 4
        return _compress_ints(token_counts), _compress_ints(
            np.frombuffer(b"".join(token_ids), "<u4")
        )

    for batch in batches:
        messages = batch.filter(to_numpy(batch["route"]) < 0).sort_by("route")
        if len(messages):
            sizes, content = zip(
                *map(encode_message, messages.select(["sizes", "content"]).to_pylist())
            )
            bucket_ids = -1 - to_numpy(messages["route"])
            yield pa.record_batch(
                {
                    "route": messages["block"],
                    "bucket": bucket_ids,
                    "sizes": sizes,
                    "content": content,
                }
            )


def _reassemble(
    batches: Iterator[pa.RecordBatch], finish: FinalizeFn
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            responses = sorted(
                block["answers"], key=lambda response: response["bucket"]
            )
            sizes, token_ids = (
                np.concatenate(
                    [_decompress_ints(response[field]) for response in responses]
                )
                for field in ("sizes", "content")
            )
            bucket_order = np.argsort(
                _decompress_ints(block["buckets"]).astype(np.int16), kind="stable"
            )
            ids_by_word = to_lists(token_ids, sizes).take(
                _invert_permutation(bucket_order)
            )
            ids_by_position = ids_by_word.take(_decompress_ints(block["content"]))
            token_counts = np.diff(
                to_numpy(ids_by_position.offsets)[
                    lengths_to_offsets(_decompress_ints(block["sizes"]))
                ]
            )
            doc_ids = pa.array(block["doc_ids"], pa.int64())
            yield pa.record_batch(
                finish(doc_ids, token_counts, to_numpy(ids_by_position.flatten()))
            )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.uint32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
