"""Split tokenised documents into pieces and bin-pack them into training sequences."""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType
from tokenizers import Tokenizer

from nearwise.functions.vectors import quote_identifier
from nearwise.kernels.arrays import iter_slices, to_numpy
from nearwise.llm.complements import PackingPattern, plan_sequences
from nearwise.llm.documents import persist_result, map_chunks, select_texts
from nearwise.llm.text import (
    lengths_to_offsets,
    lengths_to_run_ids,
    positions_within_runs,
    to_python_strings,
)
from nearwise.llm.word_shuffle import Encoder, encode_by_distinct_words
from nearwise.operators.tasks import shuffle_partitions, create_local_dataframe

CAPACITY = 2048
# The capacity bounds the size of both the collected length histogram and the broadcast plan.
MAX_CAPACITY = 1 << 16

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = (
    "size long, first long, stop long, times long, sequence long, place long"
)
# Words separated by assorted whitespace, used to check whether a tokenizer is whitespace-sensitive.
_PROBE_TEXT = " It's  one\tword,\n\n42 (Two)\r\nwords\v-\fé. "


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenise each row, append ``end_id`` and split into ``(doc_id, piece, start, length, ids)``.

    ``tokenizer_file`` is a local file in the ``tokenizers`` format. No special tokens are added.
    Only documents longer than ``capacity`` tokens are split, into full pieces and a remainder.
    ``start`` is the piece's token offset in the document, and ``ids`` holds little-endian 32-bit
    integers. If the tokenizer drops whitespace, each distinct word in the corpus is tokenised once.

    A null or empty text produces one piece containing only ``end_id``. Rows are split
    independently, even if their ids are null or duplicated. Other columns are ignored. Empty input
    gives empty output.
    """
    _require_capacity(capacity)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    build_pieces = partial(_split_into_pieces, capacity=capacity, end_id=end_id)

    def make_encoder() -> Encoder:
        return partial(_encode_words, tokenizer=broadcast_tokenizer.value)

    def encode_texts(chunk: pa.RecordBatch) -> dict:
        texts = to_python_strings(chunk["text"])
        encodings = broadcast_tokenizer.value.encode_batch_fast(
            texts, add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        return build_pieces(
            chunk["doc_id"], to_numpy(ids.value_lengths()), to_numpy(ids.flatten())
        )

    if _drops_white_space(tokenizer):
        split_words = pc.ascii_split_whitespace
        return encode_by_distinct_words(
            docs, split_words, make_encoder, build_pieces, _PIECES_SCHEMA
        )
    return map_chunks(select_texts(docs), _PIECES_SCHEMA, encode_texts)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    The whole corpus is solved as one bin-packing problem (see ``complements``). Pieces of each
    ``length`` are then numbered, with salting to spread frequent lengths across tasks. A piece's
    number determines its slot in the plan.

    Lengths that are null or outside 1 to ``capacity`` are rejected. Pieces of equal length and
    duplicate rows each get their own slot. Other columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are overwritten. Empty input gives empty output.
    """
    _require_capacity(capacity)
    size = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("size")
    atomic_columns = [
        quote_identifier(field.name)
        for field in pieces.schema
        if isinstance(field.dataType, AtomicType)
    ]
    hashed_df = pieces.select(
        size, F.xxhash64(*atomic_columns).alias("draw"), F.struct("*").alias("row")
    )
    hashed_df = persist_result(hashed_df, "pieces")
    hashed_df = hashed_df.withColumn(
        "share", F.pmod("draw", F.lit(shuffle_partitions(pieces)))
    )
    salt_counts_df = hashed_df.groupBy("size", "share").count()
    patterns = plan_sequences(
        dict(hashed_df.groupBy("size").count().collect()), capacity
    )
    slots_df = create_local_dataframe(
        pieces.sparkSession, list(_iter_slots(patterns)), _SLOTS_SCHEMA
    )

    running_total = F.sum("count").over(Window.partitionBy("size").orderBy("share"))
    salt_offsets_df = salt_counts_df.select(
        "size", "share", (running_total - F.col("count")).alias("earlier")
    )
    row_number = F.row_number().over(
        Window.partitionBy("size", "share").orderBy("draw")
    )
    numbered_df = hashed_df.join(salt_offsets_df, ["size", "share"]).withColumn(
        "n", F.col("earlier") + row_number - 1
    )
    assigned_df = numbered_df.join(F.broadcast(slots_df), "size").filter(
        "first <= n AND n < stop"
    )
    row = F.col("row").withField(
        "sequence_id", F.expr("sequence + (n - first) DIV times")
    )
    row = row.withField("offset", F.expr("place + (n - first) % times * size"))
    return assigned_df.select(row.alias("row")).select("row.*")


def _require_capacity(capacity: int) -> None:
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}, not {capacity}")


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield slot rows that assign a range of piece numbers of one length to a pattern.

    Each row also holds the pieces per sequence, the first sequence id and the starting offset.
    """
    assigned_counts, sequence_id = Counter(), 0
    for lengths, num_sequences in patterns:
        offset = 0
        for size, group in groupby(lengths):
            per_sequence = len(list(group))
            yield size, assigned_counts[size], assigned_counts[
                size
            ] + per_sequence * num_sequences, per_sequence, sequence_id, offset
            assigned_counts[size] += per_sequence * num_sequences
            offset += per_sequence * size
        sequence_id += num_sequences


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    full_text_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    per_word_ids = _encode_words(
        [word.encode() for word in ["", *_PROBE_TEXT.split()]], tokenizer
    )
    return b"".join(per_word_ids) == np.array(full_text_ids, "<u4").tobytes()


def _encode_words(words: list[bytes], tokenizer: Tokenizer) -> list[bytes]:
    encoded = []
    for batch_slice in iter_slices(0, len(words), 256):
        texts = [word.decode(errors="replace") for word in words[batch_slice]]
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        ids, offsets = (
            np.array(encoding.ids, "<u4").tobytes(),
            lengths_to_offsets(4 * token_counts).tolist(),
        )
        encoded += [ids[start:stop] for start, stop in pairwise(offsets)]
    return encoded


def _split_into_pieces(
    doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray, capacity: int, end_id: int
) -> dict:
    ids = np.insert(ids, lengths_to_offsets(counts)[1:], end_id).astype(
        "<i4", copy=False
    )
    piece_counts = counts // capacity + 1
    doc_indices = lengths_to_run_ids(piece_counts)
    piece_indices = positions_within_runs(piece_counts)
    lengths = np.minimum(capacity, counts[doc_indices] + 1 - piece_indices * capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(4 * lengths).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
    }
