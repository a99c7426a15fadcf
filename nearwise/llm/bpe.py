"""Byte-level byte-pair encoding (BPE) and decoding of a corpus with a given rank table."""

import base64
import heapq
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.kernels.arrays import iter_slices, to_lists, to_numpy
from nearwise.llm.text import chunk_slices, to_python_strings
from nearwise.llm.word_shuffle import (
    BLOCK_BYTES,
    Encoder,
    encode_by_distinct_words,
    with_memory_release,
)

# GPT-2 pre-tokenization: contractions, then letters, digits or symbols after an optional space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast, so its size is limited.
MAX_TOKENS = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if not all(0 <= rank < MAX_TOKENS for rank in self.ranks.values()):
            raise ValueError(f"ranks must be from 0 to {MAX_TOKENS - 1}")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a local rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    def token_table(self) -> pa.Array:
        """Return a lookup table of token bytes indexed by id, with nulls for unused ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )


def bpe_encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode every row of ``docs`` as ``(doc_id, ids)``, without special tokens.

    Each distinct pre-token in the corpus is encoded only once; see ``word_shuffle``.

    Null and empty texts produce no ids. Rows are encoded independently, even if ``doc_id`` is null
    or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def make_encoder() -> Encoder:
        return partial(_encode_words, ranks=broadcast_ranks.value)

    def build_output(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> dict:
        return {"doc_id": doc_ids, "ids": to_lists(ids, counts)}

    split = partial(_pre_tokenize, pattern=vocabulary.pattern)
    schema = "doc_id long, ids array<int>"
    return encode_by_distinct_words(
        docs, split, make_encoder, build_output, schema, block_bytes
    )


def bpe_decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column to bytes and add the result as the ``decoded`` column.

    The token lookup table is broadcast and indexed by id, which preserves token order and avoids
    a shuffle. A list that is null, or contains a null or unknown id, decodes to null. An existing
    ``decoded`` column is replaced.
    """
    token_table = encoded.sparkSession.sparkContext.broadcast(vocabulary.token_table())

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(token_table.value))
        )
        tokens = token_table.value.take(pc.if_else(in_range, ids, None))
        tokens = to_lists(tokens, to_numpy(id_lists.value_lengths().fill_null(0)))
        return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from (
                decode_chunk(id_lists[rows])
                for rows in iter_slices(0, len(id_lists), 128)
            )

    return encoded.withColumn(
        "decoded", F.arrow_udf(with_memory_release(decode), "binary")("ids")
    )


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments are indexed by start offset. An end of 0 marks one merged into its left neighbour.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merges = [
        (get_rank(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    ]
    merges = [merge for merge in merges if merge[0] is not None]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heapq.heappush(merges, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merges, (rank, start, ends[end]))
    return [ranks[word[start : ends[start]]] for start in range(size) if ends[start]]


def _encode_words(words: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    id_lists = (merge_pairs(word, ranks) for word in words)
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists]


def _pre_tokenize(texts: pa.Array, pattern: str) -> pa.ListArray:
    compiled = regex.compile(pattern)
    list_type = pa.list_(pa.string())

    def split_text(text: str) -> list[str]:
        if compiled.groups:
            return [match[0] for match in compiled.finditer(text)]
        return compiled.findall(text, concurrent=False)

    chunks = (to_python_strings(texts[rows]) for rows in chunk_slices(texts))
    return pa.concat_arrays(
        [pa.array(list(map(split_text, chunk)), list_type) for chunk in chunks]
    )
