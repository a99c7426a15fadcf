"""Remove exact and near-duplicate lines across a corpus."""

from fractions import Fraction
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.llm.documents import (
    DOCUMENT_KEY,
    map_chunks,
    remove_ranges,
    select_versioned_texts,
)
from nearwise.llm.line_buckets import find_candidate_line_groups
from nearwise.llm.line_keys import is_repetitive
from nearwise.llm.line_links import find_line_links
from nearwise.llm.linking import (
    DIGEST_COLUMNS,
    Linker,
    Tiling,
    find_similar_groups,
    with_group_totals,
)
from nearwise.llm.text import (
    Characters,
    fold_alphanumeric,
    lengths_to_offsets,
    to_python_strings,
)
from nearwise.storage.scratch import Workspace

_LINES_SCHEMA = (
    "doc_id long, version int, start int, size int, repeats boolean, text string"
)


def dedup_lines(
    docs: DataFrame,
    similarity: float = 0.85,
    miss_chance: float = 0.01,
    tiling: Tiling = Tiling(block_rows=128),
) -> DataFrame:
    """Deduplicate similar lines across ``docs`` and add a ``removed_chars`` column.

    Lines are normalized by lowercasing, removing punctuation and replacing every digit with 0.
    Two lines are linked if the edit similarity of their normalized text (1 - distance / longer
    length) is at least ``similarity``. In each connected component, only the first line of the
    document with the smallest id is kept.

    There are no false negatives for lines of up to 48 characters. Longer lines are matched on a
    shared substring followed by similar characters. Substrings are chosen so that a pair exactly at
    ``similarity``, with randomly placed edits, is missed with probability at most ``miss_chance``.
    Fewer edits or whole-word edits leave more substrings intact; evenly spaced edits leave fewer.
    A ``miss_chance`` of 0 finds every pair, but compares far more unrelated lines.

    Lines without a letter or digit are always kept. Null or empty texts and rows with a null id pass
    through unchanged, and a text whose lines are all removed becomes empty. Rows with the same id
    and text count as one document and get the same result. Other columns are preserved, but an
    existing ``removed_chars`` column is overwritten. Empty input produces empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError(f"similarity must be above 0 and at most 1, not {similarity}")
    if not 0 <= miss_chance < 1:
        raise ValueError(
            f"miss_chance must be at least 0 and below 1, not {miss_chance}"
        )
    texts = select_versioned_texts(docs).filter("doc_id IS NOT NULL")
    slack = 1 - Fraction(similarity).limit_denominator()
    linker = Linker(partial(find_line_links, slack=slack))
    digest = {name: F.xxhash64(F.lit(name), "text") for name in DIGEST_COLUMNS}
    with Workspace(docs.sparkSession, "lines") as work:
        find_candidates = partial(
            find_candidate_line_groups, slack=slack, miss_chance=miss_chance, work=work
        )
        lines = map_chunks(texts, _LINES_SCHEMA, _extract_line_records).withColumns(
            digest
        )
        lines = work.store(lines.withColumn("node", F.monotonically_increasing_id()))
        groups = find_similar_groups(
            lines, find_candidates, _select_line_texts, linker, work, tiling
        )
        position = F.struct(*DOCUMENT_KEY, "start")
        line_spans = lines.select("node", *DOCUMENT_KEY, "start", "size")
        linked = with_group_totals(line_spans, groups, work, head=F.min(position))
        duplicates = linked.filter(position != F.col("head")).withColumn(
            "end", F.expr("start + size")
        )
        return remove_ranges(docs, duplicates)


@cache
def _fold_char(character: str) -> int:
    return ord("0") if character.isdecimal() else fold_alphanumeric(character)


def normalize_lines(lines: list[str]) -> list[str]:
    """Normalize lines for comparison."""
    characters = Characters(lines)
    return _slice_normalized_lines(characters, characters.offsets)


def _slice_normalized_lines(characters: Characters, offsets: np.ndarray) -> list[str]:
    folded = characters.translate(
        lambda character: _fold_char(character) or ord(" "), np.uint32
    )
    keep_mask = folded != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    joined = folded[keep_mask].tobytes().decode("utf-32-le")
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    )
    return [
        joined[start:stop].rstrip(" ") for start, stop in pairwise(offsets.tolist())
    ]


def _extract_line_records(chunk: pa.RecordBatch) -> dict:
    characters = Characters(to_python_strings(chunk["text"]))
    offsets = characters.line_offsets()
    normalized = _slice_normalized_lines(characters, offsets)
    is_nonempty = np.array([*map(bool, normalized)])
    normalized = [*filter(None, normalized)]
    starts = offsets[:-1][is_nonempty]
    sizes = np.diff(offsets)[is_nonempty]
    doc_idx = characters.text_of(starts)
    return {
        "doc_id": chunk["doc_id"].take(doc_idx),
        "version": chunk["version"].take(doc_idx),
        "start": (starts - characters.offsets[doc_idx]).astype(np.int32),
        "size": sizes.astype(np.int32),
        "repeats": is_repetitive(normalized),
        "text": pa.array(normalized, pa.string()),
    }


def _select_line_texts(lines: DataFrame) -> DataFrame:
    return lines.select("node", "text", F.length("text").cast("long").alias("length"))
