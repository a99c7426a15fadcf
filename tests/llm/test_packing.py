"""Tests for sequence packing: plan validity, packing efficiency and exact token ID round trips."""

from collections import Counter
from itertools import product
from math import ceil
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearwise.llm import pack_pieces, tokenize_pieces
from nearwise.llm.complements import SumIndex, best_fit_decreasing, plan_sequences
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    sort_records,
    edge_case_rows,
    random_prose,
    tokenizer_path,
)
from tests.support import rows

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 9), max_size=12)


def assert_gapless(packed, capacity):
    """Assert sequences are contiguous from offset 0 and within capacity, and return their count."""
    sorted_pdf = packed.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (
        sorted_pdf.offset == end_offsets - sorted_pdf.length
    ).all() and end_offsets.max() <= capacity
    return sorted_pdf.sequence_id.nunique()


def reference_best_fit_decreasing(counts, capacity):
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_uses_each_piece_once_within_capacity(counts):
    patterns = plan_sequences(counts, 40)
    assert all(sum(lengths) <= 40 and copies > 0 for lengths, copies in patterns)
    assert (
        Counter(n for lengths, copies in patterns for n in lengths * copies) == counts
    )


@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_piece_reference(counts):
    loads = [
        sum(lengths)
        for lengths, copies in best_fit_decreasing(counts, 40)
        for _ in range(copies)
    ]
    assert sorted(loads) == reference_best_fit_decreasing(counts, 40)


@settings(deadline=None)
@given(HISTOGRAMS)
def test_sum_index_tracks_remaining_lengths(counts):
    index = SumIndex(counts, 40)
    for length in list(counts)[::2]:
        index.take((length,))
    for num_terms in (1, 2, 3):
        sums = Counter(map(sum, product(index.stock, repeat=num_terms)))
        assert index.ways[num_terms].tolist() == [sums[total] for total in range(41)]


def test_complement_packing_beats_best_fit_and_respects_piece_counts():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert sum(copies for _, copies in best_fit_decreasing(counts, 100)) == 11 * 10**9
    assert sum(copies for _, copies in plan_sequences(counts, 100)) == 9 * 10**9
    assert plan_sequences({4: 1, 3: 1, 2: 3}, 10) == [((4, 2, 2, 2), 1), ((3,), 1)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_preserves_token_ids_and_is_near_optimal(spark, name):
    random = Random(8)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = [random_prose(random, random.randint(1, 5)) for _ in range(150)]
    texts += [" a" * count for count in (62, 63, 64, 127, 128)]
    records = [*enumerate(texts), *edge_case_rows()]
    expected = []
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, chunk in enumerate(np.split(ids, range(64, len(ids), 64))):
            expected.append(
                (doc_id, piece_index, 64 * piece_index, len(chunk), chunk.tobytes())
            )

    pieces = tokenize_pieces(
        create_documents_df(spark, records, clashing=True), tokenizer_path(name), 64
    )
    packed = pack_pieces(pieces, 64)
    assert rows(packed.select(pieces.columns)) == sort_records(expected)
    min_sequences = ceil(sum(piece[3] for piece in expected) / 64)
    assert assert_gapless(packed.toPandas(), 64) <= min_sequences + 5


def test_preserves_extra_columns_and_packs_duplicate_rows_separately(spark):
    passthrough_exprs = [
        f"'x' AS {name}"
        for name in (*CONFLICTING_COLUMNS, "n", "sequence_id", "offset")
    ]
    pieces = spark.range(900).selectExpr(
        "3 AS length", "map(1, 2) AS `a.map`", *passthrough_exprs
    )
    packed = pack_pieces(pieces, 10).toPandas()
    assert len(packed) == 900 and assert_gapless(packed, 10) == 300
    assert (packed[[*CONFLICTING_COLUMNS, "n"]] == "x").all(axis=None)


@pytest.mark.parametrize("length", ["NULL", "11"])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(spark.range(1).selectExpr(f"int({length}) AS length"), 10)
