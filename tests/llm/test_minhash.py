"""Tests for MinHash near-duplicate detection, checked against pairwise Jaccard similarity."""

import re
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from nearwise.llm import drop_near_duplicates, near_duplicates
from nearwise.llm.linking import Tiling
from nearwise.llm.minhash import SKETCH_SIZE, band_width, fast_sketches
from nearwise.llm.text import hash_integers
from tests.llm.corpus import (
    brute_force_components,
    create_documents_df,
    sort_records,
    edge_case_rows,
    replace_random_words,
    words,
)
from tests.support import rows


def shingles(text, size):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(tokens[i : i + size])
        for i in range(max(1, len(tokens) - size + 1))
        if tokens
    }


def brute_force(records, size, threshold):
    records = sort_records(records)
    shingle_sets = [shingles(text, size) for _, text in records]

    def is_near_duplicate(i, j):
        a, b = shingle_sets[i], shingle_sets[j]
        both_have_ids = None not in (records[i][0], records[j][0])
        return (
            both_have_ids
            and a
            and b
            and len(a & b) >= Fraction(str(threshold)) * len(a | b)
        )

    root_ids = [
        records[label][0]
        for label in brute_force_components(len(records), is_near_duplicate)
    ]
    assignments = zip(records, shingle_sets, root_ids)
    return sort_records(
        (doc_id, len(doc_shingles), root_id, doc_id == root_id)
        for (doc_id, _), doc_shingles, root_id in assignments
    )


@pytest.fixture(scope="module")
def records():
    random = Random(2)
    base, mutated, boundary_text = (
        " ".join(words(random, size)) for size in (150, 120, 22)
    )
    texts = [
        replace_random_words(random, base, random.randint(0, 7)) for _ in range(90)
    ] + [base] * 60
    for _ in range(12):
        texts.append(mutated := replace_random_words(random, mutated, 2))
    # The truncated texts share 17 and 16 of the full text's 20 trigrams: at and below the threshold.
    texts += [
        " ".join(boundary_text.split()[:19]),
        " ".join(boundary_text.split()[4:]),
        boundary_text,
    ]
    texts += [
        "One Two",
        "one\ttwo\n",
        "one two three",
        "one",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    random.shuffle(texts)
    return [*enumerate(texts), (None, base), *edge_case_rows()]


@pytest.mark.parametrize(
    ("size", "threshold", "tiling"),
    [(3, 0.85, Tiling(hub_rows=4, block_rows=8)), (5, 0.8, Tiling())],
)
def test_components_match_brute_force(spark, records, size, threshold, tiling):
    result = near_duplicates(
        create_documents_df(spark, records, clashing=True), size, threshold, tiling
    )
    expected = brute_force(records, size, threshold)
    assert rows(result) == expected
    assert 20 < sum(row[3] for row in expected) < len(expected) - 80


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    records = [
        (3, "a b"),
        (1, "A b"),
        (1, "A b"),
        (1, "c"),
        (2, None),
        (None, "a b"),
        (4, ""),
    ]
    docs = create_documents_df(spark, records, clashing=True)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.schema == docs.schema
    expected = [(1, "A b"), (1, "c"), (2, None), (4, ""), (None, "a b")]
    assert [row[:2] for row in rows(deduplicated)] == expected


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    """Each pair of sets has a Jaccard similarity of 0.5."""
    starts = [10**6 * pair + shift for pair in range(50) for shift in (0, size // 3)]
    ranges = [np.arange(start, start + size) for start in starts]
    sketches = fast_sketches(
        hash_integers(np.concatenate(ranges)), np.full(len(ranges), size)
    )
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches >> 48 < 2 * SKETCH_SIZE).all()
    assert abs(estimates.mean() - 0.5) < 0.015 and abs(estimates - 0.5).max() < 0.12


def test_sketch_is_independent_of_other_sets_in_batch():
    elements = hash_integers(np.arange(1001))
    batch_sketches = fast_sketches(elements, np.array([1, 0, 1000]))
    assert (batch_sketches[0] == fast_sketches(elements[:1], np.array([1]))[0]).all()
    assert (
        batch_sketches[2] == fast_sketches(elements[:0:-1], np.array([1000]))[0]
    ).all()


def test_band_width_decreases_with_lower_threshold():
    assert [band_width(threshold) for threshold in (1.0, 0.85, 0.8, 0.01)] == [
        SKETCH_SIZE,
        7,
        6,
        1,
    ]


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicates(create_documents_df(spark, []), threshold=80)
