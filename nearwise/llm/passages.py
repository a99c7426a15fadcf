"""Deduplicate passages by hashing sliding windows (spans) of sentences."""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.config import require_positive
from nearwise.llm.documents import (
    DOCUMENT_KEY,
    map_chunks,
    remove_ranges,
    select_versioned_texts,
)
from nearwise.llm.salting import get_duplicate_rows
from nearwise.llm.text import (
    Characters,
    Words,
    fold_alphanumeric,
    hash_runs,
    hash_windows,
    hash_integers,
    lengths_to_offsets,
    positions_within_runs,
    to_python_strings,
)
from nearwise.storage.scratch import Workspace

# A 96-bit key makes collisions unlikely even with 10^13 distinct spans.
_SPAN_KEY = ["hash", "check"]
_RANGE_COLUMNS = [*DOCUMENT_KEY, "start", "end"]
_SPANS_SCHEMA = (
    "hash long, check int, doc_id long, version int, start int, end int, again boolean"
)

# Join spans in this many hash-partitioned passes, so only one pass's shuffle is on disk at a time.
_SHARES = 2

# Word separators: whitespace, sentence-ending punctuation, and terminators that need no whitespace.
_SPACE, _STOP = 1, 2
_STOPS, _ENDS = ".!?…؟।", "\n。！？"


@dataclass(frozen=True)
class SpanSize:
    """Length thresholds at which a span of sentences is unlikely to repeat by chance.

    A span needs at least ``sentences`` sentences totalling ``words`` words, or ``enough_words``
    words in any number of sentences. If sentences are so long that ``passage_words`` words contain
    no such span, a window of ``run_on_words`` of those words is used as a fallback.
    """

    sentences: int = 3
    words: int = 20
    enough_words: int = 30
    run_on_words: int = 40
    passage_words: int = 51

    def __post_init__(self) -> None:
        require_positive(**vars(self))
        if self.run_on_words > self.passage_words:
            raise ValueError("run_on_words must be at most passage_words")


def dedup_passages(docs: DataFrame, size: SpanSize = SpanSize()) -> DataFrame:
    """Remove duplicate sentence spans from ``docs`` and add a ``removed_chars`` column.

    A sentence ends at a line break, or at a full stop, question mark or exclamation mark followed
    by whitespace. From each sentence, the shortest span satisfying ``size`` is hashed in both
    directions, so a repeated sequence of sentences is fully covered. Case, spacing and punctuation
    within a sentence are ignored. The earliest occurrence in the document with the smallest id is
    kept. All other occurrences are removed, including those in the same document.

    A sentence is partially removed only where a fallback word window repeats. These windows are
    selected by content rather than position, so no verbatim copy of a ``size.passage_words``-word
    passage stays intact, even if it has no punctuation or was pasted mid-sentence.

    Null texts, empty texts and rows with a null id pass through unchanged. A fully removed text
    becomes empty. Rows with the same id count as one document and are not deduplicated against each
    other. Other columns are preserved, but an existing ``removed_chars`` column is overwritten.
    Empty input gives empty output.
    """
    texts_df = select_versioned_texts(docs).filter("doc_id IS NOT NULL")
    with Workspace(docs.sparkSession, "spans") as work:
        spans_df = work.store(
            map_chunks(
                texts_df, _SPANS_SCHEMA, partial(_extract_span_records, size=size)
            )
        )
        partition_dfs = (
            spans_df.filter(f"NOT again AND pmod(hash, {_SHARES}) = {n}")
            for n in range(_SHARES)
        )
        cross_document_dfs = [
            work.store(_find_cross_document_duplicates(partition_df))
            for partition_df in partition_dfs
        ]
        duplicate_ranges_df = reduce(
            DataFrame.union,
            cross_document_dfs,
            spans_df.filter("again").select(_RANGE_COLUMNS),
        )
        return remove_ranges(docs, duplicate_ranges_df)


def _find_cross_document_duplicates(spans_df: DataFrame) -> DataFrame:
    """Return the ranges of spans that also occur in a document with a smaller id."""
    duplicates_df = get_duplicate_rows(
        spans_df, _SPAN_KEY, ["doc_id"], owner=F.min("doc_id")
    )
    return duplicates_df.filter("doc_id > owner").select(_RANGE_COLUMNS)


def _classify_char(character: str) -> int:
    if character in _ENDS:
        return _SPACE | _STOP
    return _SPACE if character.isspace() else _STOP if character in _STOPS else 0


def _split_sentences(characters: Characters, words: Words) -> tuple[np.ndarray, ...]:
    """Return each sentence's document index, word count, start and end.

    The range includes trailing whitespace.
    """
    char_flags = characters.translate(_classify_char)
    is_sentence_end = np.bitwise_or.reduceat(char_flags, words.ends) == _SPACE | _STOP
    word_counts = np.diff(np.flatnonzero(is_sentence_end), prepend=-1)
    first_word_starts = words.starts[lengths_to_offsets(word_counts)[:-1]]
    after_space = np.concatenate([[0], np.flatnonzero((char_flags & _SPACE) != 0) + 1])
    starts = after_space[np.searchsorted(after_space, first_word_starts, "right") - 1]
    doc_indices = characters.text_of(starts)
    ends = characters.offsets[doc_indices + 1]
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return doc_indices, word_counts, starts, ends


def _min_span_lengths(word_counts: np.ndarray, size: SpanSize) -> np.ndarray:
    """Return the minimum span length, in sentences, starting at each sentence.

    If too few sentences remain to form a span, the length exceeds the number remaining.
    """
    word_offsets = lengths_to_offsets(word_counts)

    def count_sentences_needed(words: int) -> np.ndarray:
        return np.searchsorted(word_offsets, word_offsets[:-1] + words) - np.arange(
            len(word_counts)
        )

    return np.minimum(
        np.maximum(size.sentences, count_sentences_needed(size.words)),
        count_sentences_needed(size.enough_words),
    )


def _find_spans(
    doc_indices: np.ndarray, word_counts: np.ndarray, size: SpanSize
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last sentence index of each span within a single text, in order."""
    sentence_indices = np.arange(len(word_counts))
    forward_lengths = _min_span_lengths(word_counts, size)
    backward_lengths = _min_span_lengths(word_counts[::-1], size)[::-1]
    first = np.concatenate([sentence_indices, sentence_indices - backward_lengths + 1])
    last = np.concatenate([sentence_indices + forward_lengths - 1, sentence_indices])
    padded_doc_indices = np.concatenate([[-1], doc_indices, [-2]])
    in_same_doc = padded_doc_indices.take(
        first + 1, mode="clip"
    ) == padded_doc_indices.take(last + 1, mode="clip")
    packed_pairs = np.sort(first[in_same_doc] << 32 | last[in_same_doc])
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _fallback_span_starts(
    words: Words, span_starts: np.ndarray, span_stops: np.ndarray, size: SpanSize
) -> np.ndarray:
    """Return the starting word indices of fallback spans for passages with no sentence span.

    A sentence span (the word range ``span_starts:span_stops``) counts only if the passage has a
    word on either side of it, since its sentence boundaries are then the same in every copy. Every
    other passage selects the start with the minimum hash, so adjacent passages usually select the
    same one (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    num_words = len(words.hashes)
    next_span_stops = np.full(num_words + 1, num_words)
    np.minimum.at(next_span_stops, span_starts, span_stops)
    next_span_stops = np.minimum.accumulate(next_span_stops[::-1])[::-1][1:]
    text_stops = np.repeat(np.cumsum(words.per_text), words.per_text)
    uncovered_starts = np.flatnonzero(
        np.arange(num_words) + size.passage_words
        <= np.minimum(next_span_stops, text_stops)
    )
    selected_starts = uncovered_starts
    for offset in range(1, size.passage_words - size.run_on_words + 1):
        selected_starts = np.where(
            words.hashes[uncovered_starts + offset] < words.hashes[selected_starts],
            uncovered_starts + offset,
            selected_starts,
        )
    return selected_starts[np.diff(selected_starts, prepend=-1) != 0]


def _hashed_spans(characters: Characters, size: SpanSize) -> list[np.ndarray]:
    """Return each span's start, end and two hashes, sorted by start."""
    words = Words(characters, fold_alphanumeric)
    doc_indices, word_counts, starts, ends = _split_sentences(characters, words)
    first, last = _find_spans(doc_indices, word_counts, size)
    span_lengths = last - first + 1
    word_offsets = lengths_to_offsets(word_counts)
    sentence_indices = np.repeat(first, span_lengths) + positions_within_runs(
        span_lengths
    )
    sentence_spans = [starts[first], ends[last]]

    fallback_first_words = _fallback_span_starts(
        words, word_offsets[first], word_offsets[last + 1], size
    )
    fallback_ends = words.ends[fallback_first_words + size.run_on_words - 1]
    fallback_spans = [
        words.starts[fallback_first_words],
        fallback_ends + (characters.codes[fallback_ends] == ord(" ")),
    ]
    for seed in (1, 2):
        sentence_spans.append(
            hash_runs(
                hash_runs(words.hashes, word_counts, seed)[sentence_indices],
                span_lengths,
                seed,
            )
        )
        fallback_spans.append(
            hash_windows(words.hashes, fallback_first_words, size.run_on_words, seed)
        )
    columns = [
        np.concatenate(column_pair)
        for column_pair in zip(sentence_spans, fallback_spans)
    ]
    order = np.argsort(columns[0], kind="stable")
    return [column[order] for column in columns]


def _extract_span_records(chunk: pa.RecordBatch, size: SpanSize) -> dict:
    """Build one row per span. Overlapping duplicates within a text need no join and are merged."""
    characters = Characters(to_python_strings(chunk["text"]))
    starts, ends, hashes, check_hashes = _hashed_spans(characters, size)
    doc_indices = characters.text_of(starts)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(hashes + hash_integers(doc_indices), return_index=True)[1]
    ] = False

    duplicate_indices = np.flatnonzero(is_duplicate)
    output_mask = ~is_duplicate
    running_max_end = np.maximum.accumulate(
        np.concatenate([[0], ends[duplicate_indices]])
    )
    group_starts = np.flatnonzero(starts[duplicate_indices] >= running_max_end[:-1])
    ends[duplicate_indices[group_starts]] = np.maximum.reduceat(
        ends[duplicate_indices], group_starts
    )
    output_mask[duplicate_indices[group_starts]] = True
    doc_indices = doc_indices[output_mask]
    return {
        "hash": hashes[output_mask].view(np.int64),
        "check": check_hashes[output_mask].astype(np.int32),
        "doc_id": chunk["doc_id"].take(doc_indices),
        "version": chunk["version"].take(doc_indices),
        "start": (starts[output_mask] - characters.offsets[doc_indices]).astype(
            np.int32
        ),
        "end": (ends[output_mask] - characters.offsets[doc_indices]).astype(np.int32),
        "again": is_duplicate[output_mask],
    }
