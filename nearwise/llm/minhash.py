"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017). It costs about
one hash per shingle rather than one per shingle and coordinate. It still fills every coordinate for
even the smallest set, with Chernoff bounds on the fraction of coordinates where two sets agree.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearwise.config import require_positive
from nearwise.kernels.arrays import rows_to_lists, iter_slices, to_numpy
from nearwise.llm.documents import (
    DOCUMENT_KEY,
    join_document_results,
    persist_result,
    map_chunks,
    select_versioned_texts,
)
from nearwise.llm.linking import Tiling, find_similar_groups, with_group_totals
from nearwise.llm.text import (
    Characters,
    Words,
    distinct_per_run,
    hash_runs,
    hash_integers,
    lengths_to_offsets,
    lengths_to_run_ids,
    positions_within_runs,
    to_python_strings,
)
from nearwise.storage.scratch import Workspace

SKETCH_SIZE = 256
# Maximum acceptable probability that a pair exactly at the threshold shares no band.
MISS_PROBABILITY = 1e-5

_SKETCHES_SCHEMA = (
    "doc_id long, version int, size int, n_shingles long, "
    "digest_high long, digest_low long, buckets array<long>"
)
_EMPTY_BIN = np.iinfo(np.uint64).max


def near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its set
    of n-gram shingles of length ``words``, or by one shingle of all its words if it is shorter.
    Documents are linked if the Jaccard similarity of their full sets is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and that document is ``kept``.

    A text that is null or has no words has an empty set and is never linked. Rows with a null id
    are never linked either; they get a null component and are kept. Rows with duplicate ids each
    get a result based on their own text. Other columns are ignored. Empty input gives empty output.
    """
    labelled_df = _label_near_duplicates(docs, words, threshold, tiling)
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return labelled_df.select("doc_id", "n_shingles", "component_id", is_representative)


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, tiling: Tiling = Tiling()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated. All rows with a null id are retained.
    """
    labelled_df = _label_near_duplicates(docs, words, threshold, tiling)
    duplicates_df = (
        labelled_df.filter("NOT first")
        .select(*DOCUMENT_KEY, F.lit(True).alias("lost"))
        .distinct()
    )
    joined_df = join_document_results(docs, duplicates_df)
    row_number = F.row_number().over(Window.partitionBy(DOCUMENT_KEY).orderBy("lost"))
    deduplicated_df = (
        joined_df.filter("lost IS NULL")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return deduplicated_df.select("row.*").union(docs.filter("doc_id IS NULL"))


def _label_near_duplicates(
    docs: DataFrame, words: int, threshold: float, tiling: Tiling
) -> DataFrame:
    require_positive(words=words)
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    texts_df = select_versioned_texts(docs)

    def fetch_texts(candidates_df: DataFrame) -> DataFrame:
        joined_df = texts_df.join(
            candidates_df.select("node", *DOCUMENT_KEY).hint("merge"), DOCUMENT_KEY
        )
        return joined_df.select("node", "text").dropDuplicates(["node"])

    sketch_fn = partial(_sketch_chunk, words=words, band=band_width(threshold))
    compare_fn = partial(
        _compare_tile, words=words, threshold=Fraction(threshold).limit_denominator()
    )
    with Workspace(docs.sparkSession, "sketches") as work:
        sketches_df = map_chunks(texts_df, _SKETCHES_SCHEMA, sketch_fn)
        sketches_df = work.store(
            sketches_df.withColumn("node", F.monotonically_increasing_id())
        )
        items_df = sketches_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        groups_df = find_similar_groups(
            items_df, F.col("buckets"), fetch_texts, compare_fn, work, tiling
        )
        linked_df = with_group_totals(
            items_df.select("node", *DOCUMENT_KEY),
            groups_df,
            work,
            head=F.min(F.struct(*DOCUMENT_KEY)),
        )
        labelled_df = sketches_df.join(
            linked_df.select("node", "head"), "node", "left"
        ).selectExpr(
            *DOCUMENT_KEY,
            "n_shingles",
            "coalesce(head.doc_id, doc_id) AS component_id",
            "head IS NULL OR head = struct(doc_id, version) AS first",
        )
        return persist_result(labelled_df, "near-duplicates")


def band_width(threshold: float, size: int = SKETCH_SIZE) -> int:
    """Return the largest band width whose miss rate at ``threshold`` is <= ``MISS_PROBABILITY``."""
    widths = range(1, size + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (size // w) <= MISS_PROBABILITY),
        default=1,
    )


def fast_sketches(
    elements: np.ndarray, set_sizes: np.ndarray, size: int = SKETCH_SIZE
) -> np.ndarray:
    """Compute a sketch row of ``size`` coordinates for each consecutive set of hashed elements.

    In each of the first ``size`` rounds, every element is hashed to a random bin and value. A bin
    keeps the minimum value from the earliest round that fills it. Each later round assigns all
    elements to one bin in turn, so no bin stays empty. A set is skipped once its bins are full, and
    the remaining small sets are processed several rounds at a time.
    """
    bins = np.full((len(set_sizes), size), _EMPTY_BIN, np.uint64)
    set_ids = lengths_to_run_ids(set_sizes)
    rounds_done = 0
    while len(elements):
        rounds = np.arange(
            rounds_done, min(2 * size, rounds_done + max(1, rounds_done // 2))
        )[:, None]
        hashes = hash_integers(elements, rounds)
        random_bins = (((hashes & 0xFFFF) * size) >> 16).view(np.int64)
        bin_indices = (
            np.where(rounds < size, random_bins, rounds - size) + set_ids * size
        )
        values = (hashes >> 16) | (rounds.astype(np.uint64) << 48)
        np.minimum.at(bins.reshape(-1), bin_indices.ravel(), values.ravel())
        has_empty_bins = (bins.max(axis=1) == _EMPTY_BIN)[set_ids]
        elements = elements[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
        rounds_done = rounds_done + len(rounds)
    return bins


def _shingles(
    word_values: np.ndarray, word_counts: np.ndarray, words: int, combine_fn: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer for each shingle of length ``words``, and the shingle count of each text.

    Each text is zero-padded. Only the single shingle of a short text includes the padding.
    """
    padded = np.zeros(len(word_values) + len(word_counts) * words, word_values.dtype)
    padded[np.arange(len(word_values)) + lengths_to_run_ids(word_counts) * words] = (
        word_values
    )
    shingle_counts = np.where(
        word_counts > 0, np.maximum(1, word_counts - words + 1), 0
    )
    starts = np.repeat(
        lengths_to_offsets(word_counts + words)[:-1], shingle_counts
    ) + positions_within_runs(shingle_counts)
    shingles = padded[starts]
    for offset in range(1, words):
        shingles = combine_fn(shingles, padded[starts + offset])
    return shingles, shingle_counts


def _fold_ascii(character: str) -> int:
    if character in " \t\n\v\f\r":
        return 0
    return 1 + ord(character.lower() if character.isascii() else character)


def _sketch_chunk(chunk: pa.RecordBatch, words: int, band: int) -> dict:
    characters = Characters(to_python_strings(chunk["text"]))
    tokens = Words(characters, _fold_ascii)
    hashed_shingles = _shingles(
        tokens.hashes,
        tokens.per_text,
        words,
        lambda acc, word: hash_integers(acc) + word,
    )
    shingles, shingle_counts = distinct_per_run(*hashed_shingles)
    num_bands = SKETCH_SIZE // band
    sketches = fast_sketches(shingles, shingle_counts)[:, : num_bands * band]
    buckets = (
        hash_integers(sketches, np.arange(num_bands * band))
        .reshape(-1, num_bands, band)
        .sum(axis=2)
    )
    return {
        "doc_id": chunk["doc_id"],
        "version": chunk["version"],
        "size": np.diff(characters.offsets).astype(np.int32),
        "n_shingles": shingle_counts,
        "digest_high": hash_runs(shingles, shingle_counts, 1).view(np.int64),
        "digest_low": hash_runs(shingles, shingle_counts, 2).view(np.int64),
        "buckets": rows_to_lists(buckets.view(np.int64)),
    }


def _compare_tile(
    tile: pa.RecordBatch, words: int, threshold: Fraction
) -> tuple[np.ndarray, Callable]:
    """Find similar pairs in a tile. Dictionary-encoding the shingles makes the result exact."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(tile["text"]))
    is_nonempty = to_numpy(pc.binary_length(tokens.flatten())) > 0
    word_ids = _number(tokens.flatten())[is_nonempty] + 1
    word_counts = np.bincount(
        to_numpy(tokens.value_parent_indices())[is_nonempty], minlength=len(tile)
    )
    shingles, shingle_counts = _shingles(
        word_ids,
        word_counts,
        words,
        lambda acc, word: _number(pa.array(hash_integers(acc << 32 | word))),
    )
    shingles, set_sizes = distinct_per_run(shingles, shingle_counts)
    intersection = _intersection_sizes(shingles, set_sizes)
    union = set_sizes[:, None] + set_sizes - intersection
    return (
        intersection * threshold.denominator >= union * threshold.numerator,
        lambda *_: True,
    )


def _number(values: pa.Array) -> np.ndarray:
    return to_numpy(values.dictionary_encode().indices).astype(np.int64)


def _intersection_sizes(elements: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes for all pairs of different sets via incidence matrix products."""
    is_shared = np.bincount(elements) > 1
    element_mask = is_shared[elements]
    rows = lengths_to_run_ids(set_sizes)[element_mask]
    columns = (np.cumsum(is_shared) - 1)[elements[element_mask]]
    intersection = np.zeros((len(set_sizes), len(set_sizes)), np.int64)
    for column_slice in iter_slices(
        0, int(is_shared.sum()), (1 << 22) // len(set_sizes)
    ):
        in_slice = (columns >= column_slice.start) & (columns < column_slice.stop)
        incidence = np.zeros(
            (len(set_sizes), column_slice.stop - column_slice.start), np.float32
        )
        incidence[rows[in_slice], columns[in_slice] - column_slice.start] = 1
        intersection += (incidence @ incidence.T).astype(np.int32)
    return intersection
