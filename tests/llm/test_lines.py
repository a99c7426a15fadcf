"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random
from unicodedata import category
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearwise.llm import dedup_lines, line_bounds, line_buckets, line_links
from nearwise.llm.documents import remove_text_ranges
from nearwise.llm.edit_distance import edit_distance, within_distance
from nearwise.llm.line_bounds import Screen
from nearwise.llm.line_keys import is_repetitive, surviving_run_length
from nearwise.llm.lines import normalize_lines
from nearwise.llm.linking import Tiling
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    brute_force_components,
    create_documents_df,
    sort_records,
    edge_case_rows,
    replace_random_words,
    random_sentence,
)
from tests.support import rows

MAX_EDIT_RATIO = Fraction(15, 100)


def levenshtein(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(other, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def normalize_line(line):
    chars = (c if category(c)[0] in "LMN" else " " for c in line)
    return " ".join(
        "".join("0" if c.isdecimal() else c.lower()[0] for c in chars).split()
    )


def is_similar(one, other):
    return 100 * edit_distance(one, other) <= 15 * max(len(one), len(other))


def add_typos(random, line, edits):
    """Apply `edits` random deletions, substitutions or insertions to the line."""
    chars = list(line)
    for pos in random.sample(range(len(line)), edits):
        chars[pos] = random.choice(["", "x", f"{line[pos]}y"])
    return "".join(chars)


def brute_force(records):
    docs = sorted({record for record in records if None not in record})
    lines = [
        (doc, n, line) for doc in docs for n, line in enumerate(doc[1].split("\n"))
    ]
    lines = [
        (doc, n, normalize_line(line)) for doc, n, line in lines if normalize_line(line)
    ]
    labels = brute_force_components(
        len(lines), lambda one, other: is_similar(lines[one][2], lines[other][2])
    )
    duplicates = {lines[i][:2] for i, label in enumerate(labels) if i != label}

    def dedup_record(record):
        kept_lines = [
            x
            for n, x in enumerate(record[1].split("\n"))
            if (record, n) not in duplicates
        ]
        return (
            record[0],
            "\n".join(kept_lines),
            len(record[1]) - len("\n".join(kept_lines)),
        )

    return sort_records(
        (*record, 0) if None in record else dedup_record(record) for record in records
    )


def test_keeps_one_line_per_connected_component(spark):
    random = Random(3)
    long_line = random_sentence(random, 120)
    footer = "Posted on 2024-01-05, all rights reserved."
    shuffled = " ".join(random.sample(long_line.split(), 120))
    texts = [
        f"{random_sentence(random)}\n{footer}\n\n***\n{long_line}",
        f"{long_line}\n***",
        shuffled,
    ]
    texts += [
        f"POSTED on 1999/12/31 - all rights reserved\r\n{random_sentence(random)}",
        footer,
    ]
    for _ in range(40):
        variant = replace_random_words(
            random, long_line, random.choice([1, 1, 2, 8, 20])
        )
        texts.append(
            "\n".join(
                random.sample([variant, footer, footer, random_sentence(random), ""], 5)
            )
        )
    records = [*enumerate(texts), (None, footer), *edge_case_rows()]

    docs = create_documents_df(spark, records, clashing=True)
    result = dedup_lines(docs, tiling=Tiling(hub_rows=4, block_rows=6))
    actual = rows(result.select("doc_id", "text", "removed_chars"))
    assert actual == brute_force(records)
    text_by_id = {doc_id: text for doc_id, text, _ in actual}
    assert [text_by_id[n] for n in range(5)] == [
        texts[0],
        "***",
        shuffled,
        texts[3].split("\n")[1],
        "",
    ]
    assert sum(len(text_by_id[n]) < 200 for n in range(5, 45)) >= 20
    assert result.columns == docs.columns
    passthrough_cols = [name for name in CONFLICTING_COLUMNS if name != "removed_chars"]
    assert rows(result.select(passthrough_cols).distinct()) == [
        ("x",) * len(passthrough_cols)
    ]


def test_removes_single_word_variant_iff_similar(spark):
    random = Random(8)
    originals = [
        random_sentence(random, length)
        for length in (7, 8, 12, 20, 50, 200)
        for _ in range(30)
    ]
    variants = [replace_random_words(random, line, 1) for line in originals]
    actual = rows(
        dedup_lines(create_documents_df(spark, [*enumerate(originals + variants)]))
    )
    normalized_pairs = zip(
        map(normalize_line, originals), map(normalize_line, variants)
    )
    similar = [
        100 * edit_distance(a, b) <= 15 * max(len(a), len(b))
        for a, b in normalized_pairs
    ]
    assert [text == "" for _, text, _ in actual] == [False] * len(originals) + similar
    assert 150 < sum(similar) < len(similar)


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_batch_normalization_matches_per_line_reference(lines):
    assert normalize_lines(lines) == [*map(normalize_line, lines)]


def test_dedup_with_scattered_edits_matches_brute_force(spark):
    random, lines = Random(9), []
    for length in (12, 20, 30, 60) * 8:
        line = random_sentence(random, length)
        words = line.split()
        del words[random.randrange(length)]
        variants = replace_random_words(random, line, length // 9), add_typos(
            random, line, len(line) // 9
        )
        lines += [line, random.choice([*variants, " ".join(words)])]
    records = [*enumerate(lines)]
    actual = rows(dedup_lines(create_documents_df(spark, records)))
    assert (
        actual == brute_force(records)
        and sum(text == "" for _, text, _ in actual) >= 28
    )


def test_zero_miss_chance_detects_evenly_spaced_edits(spark):
    random = Random(10)
    lines = [
        normalize_line(random_sentence(random, length))
        for length in (8, 14, 28, 55, 110, 300)
    ]
    # Add a copy of each line with every seventh character corrupted.
    lines += [
        "".join("x" if n % 7 == 6 else c for n, c in enumerate(line)) for line in lines
    ]
    actual = rows(
        dedup_lines(create_documents_df(spark, [*enumerate(lines)]), miss_chance=0)
    )
    assert [text == "" for _, text, _ in actual] == [False] * 6 + [True] * 6


@pytest.mark.parametrize("miss_chance", [0, 0.01, 0.3])
def test_surviving_run_length_matches_exhaustive_enumeration(miss_chance):
    longest_runs = np.array(
        [
            np.diff([-1, *positions, 27]).max() - 1
            for positions in combinations(range(27), 4)
        ]
    )
    run_length = surviving_run_length(27, 4, miss_chance)
    assert (
        (longest_runs < run_length).mean()
        <= miss_chance
        < (longest_runs <= run_length).mean()
    )


@given(st.text("ab é", max_size=40), st.text("ab é", max_size=40), st.integers(0, 20))
def test_edit_distance_matches_reference_levenshtein(one, other, limit):
    assert edit_distance(one, other) == levenshtein(one, other)
    assert within_distance(one, other, limit) == (levenshtein(one, other) <= limit)


def test_distinguishes_long_lines_with_same_small_vocabulary():
    random = Random(4)
    one, other = (
        " ".join(random.choices(["left", "right", "up"], k=20_000)) for _ in range(2)
    )
    assert not within_distance(one, other, len(one) // 20)
    assert within_distance(one, replace_random_words(random, one, 100), len(one) // 20)


def test_remove_text_ranges_handles_overlaps_and_preserves_line_breaks():
    assert remove_text_ranges("A. B. C.\nD. E.", [[6, 12], [3, 9]]) == "A.\nE."
    assert remove_text_ranges("A. B. C.", [[3, 6]]) == "A. C."
    assert remove_text_ranges("A. B.", [[3, 6]]) == "A."


@pytest.mark.parametrize("crowded_rows", [2, line_buckets.CROWDED_ROWS])
def test_dedup_of_short_lines_with_typos_matches_brute_force(
    spark, monkeypatch, crowded_rows
):
    monkeypatch.setattr(line_buckets, "CROWDED_ROWS", crowded_rows)
    random = Random(11)
    lines = ["Back to th top", "Back to the top"]
    for length in (1, 2, 3, 4, 5) * 12:
        line = normalize_line(
            f"{random.choice(['', 'More on'])} {random_sentence(random, length)}"
        )[:42]
        lines += [
            line,
            add_typos(random, line, len(line) * 15 // 100 + random.choice([0, 0, 1])),
        ]
    records = [*enumerate(lines)]
    actual = rows(
        dedup_lines(
            create_documents_df(spark, records),
            tiling=Tiling(hub_rows=12, block_rows=12),
        )
    )
    assert (
        actual == brute_force(records)
        and sum(text == "" for _, text, _ in actual) >= 35
    )


def make_bucket_entries(lines):
    cuts, _ = line_buckets.search_settings(MAX_EDIT_RATIO, 0.01)
    columns = (
        np.arange(len(lines)),
        np.array(lines, object),
        np.array([*map(len, lines)]),
    )
    shares = dict.fromkeys(cuts, range(256))
    return line_buckets.build_entries(
        *columns, is_repetitive(lines), shares, MAX_EDIT_RATIO
    )


@pytest.mark.parametrize("length", [49, 60, 100, 120, 200, 400, 780, 1540])
def test_pairs_at_threshold_become_candidates_with_few_blocking_keys(length):
    random, lines = Random(length), []
    for _ in range(2000):
        line = "".join(random.choices("abcdefghijklmnopqrstuvw ", k=length))
        lines += [line, add_typos(random, line, length * 15 // 100)]
    entries, (_, edits) = make_bucket_entries(lines), line_buckets.search_settings(
        MAX_EDIT_RATIO, 0.01
    )
    members = pa.Table.from_batches(
        line_buckets.iter_candidate_groups(entries, MAX_EDIT_RATIO, edits)
    )
    pairs = {
        (row["hub"], row["node"])
        for row in members.to_pylist()
        if row["hub"] != row["node"]
    }
    assert pairs <= {(n, n + 1) for n in range(0, 4000, 2)} and len(pairs) >= 1980
    assert len(entries) < 150 * len(lines)


def test_repetitive_line_and_copy_with_typos_become_candidates():
    random, (_, edits), num_matches = (
        Random(12),
        line_buckets.search_settings(MAX_EDIT_RATIO, 0.01),
        0,
    )
    for _ in range(200):
        line = (
            "".join(random.choices("abcdefghijklm ", k=random.randint(3, 40))) * 500
        )[:1400]
        entries = make_bucket_entries([line, add_typos(random, line, 210)])
        num_matches += any(
            map(len, line_buckets.iter_candidate_groups(entries, MAX_EDIT_RATIO, edits))
        )
    assert num_matches >= 198


def test_oversized_bucket_is_streamed(monkeypatch):
    monkeypatch.setattr(line_buckets, "TASK_ENTRIES", 10)
    entries = np.zeros(1000, line_buckets.ENTRY_DTYPE)
    consumed = []
    entries["node"] = np.arange(1000)

    def iter_batches():
        for chunk in np.split(entries, 40):
            consumed.append(chunk)
            yield pa.record_batch({"entries": [chunk.tobytes()]})

    groups = line_buckets._split_buckets(
        iter_batches(), MAX_EDIT_RATIO, edits=16, crowded_rows=5
    )
    first = next(groups)
    assert len(consumed) == 1
    members = pa.Table.from_batches([first, *groups]).to_pydict()
    assert members["hub"] == [0] * 1000 and members["node"] == [*range(1000)]


@pytest.mark.parametrize("length", [20, 64, 130, 600])
def test_prefilter_is_exact_on_small_alphabet(length):
    random, lines = Random(length), []
    while len(lines) < 1200:
        line = "".join(random.choices("abc ", k=length + random.randrange(9)))
        edits = random.randint(length // 12, length // 5)
        pos = random.randrange(length)
        shifted = line[edits // 2 : pos] + "x" * (edits // 2) + line[pos:]
        variant = random.choice(
            [add_typos(random, line, edits), shifted, line[edits:], line[:-edits]]
        )
        if 100 * abs(len(line) - len(variant)) <= 15 * max(len(line), len(variant)):
            lines += sorted([line, variant], key=len, reverse=True)
    passed = Screen(lines, MAX_EDIT_RATIO).may_be_similar(
        np.arange(0, 1200, 2), np.arange(1, 1200, 2)
    )
    assert (
        passed.tolist() == [*map(is_similar, lines[::2], lines[1::2])]
        and not passed.all()
    )


def test_skips_alignment_for_long_lines_sharing_only_a_prefix(monkeypatch):
    # Synthetic spam: a shared prefix followed by one repeated word.
    words = ["".join(letters) for letters in combinations("abcdefghij", 2)]
    lines = [f"{'read on ' * 20}{f'{word} ' * 1000}" for word in words]
    lines.append(lines[0].replace("ab", "xy", 100))
    nodes = np.arange(len(lines))
    lengths = [*map(len, lines)]
    tile = pa.record_batch(
        {"node": nodes, "component": nodes, "text": lines, "length": lengths}
    )
    monkeypatch.setattr(
        line_bounds,
        "_fill_strip",
        fill_strip_spy := Mock(wraps=line_bounds._fill_strip),
    )
    monkeypatch.setattr(
        line_links, "within_distance", distance_spy := Mock(wraps=within_distance)
    )
    assert [*line_links.find_line_links([tile], MAX_EDIT_RATIO)] == [(len(words), 0)]
    assert (fill_strip_spy.call_count, distance_spy.call_count) == (0, 1)


def test_prefilter_exits_early_with_one_similar_pair(monkeypatch):
    random = Random(13)
    lines = ["".join(random.choices("abcd", k=2000)) for _ in range(200)]
    monkeypatch.setattr(
        line_bounds,
        "_fill_strip",
        fill_strip_spy := Mock(wraps=line_bounds._fill_strip),
    )
    passed = Screen(lines, MAX_EDIT_RATIO).may_be_similar(
        np.zeros(200, int), np.arange(200)
    )
    assert passed.tolist() == [True] + [False] * 199 and fill_strip_spy.call_count <= 12


@settings(deadline=None)
@given(
    st.text("ab é", min_size=1),
    st.text("ab é", min_size=1),
    st.sampled_from([1, 40, 300]),
)
def test_ngram_counts_give_lower_bound_on_edit_distance(one, other, repeats):
    lines = [one * repeats, other * repeats]
    for counts in Screen(lines, MAX_EDIT_RATIO).counts:
        assert counts.least_edits(
            np.array([0, 1]), np.array([1, 0])
        ).max() <= edit_distance(*lines)


def test_rejects_unrelated_continuations_with_few_alignments(monkeypatch):
    continuations = np.random.default_rng(14).integers(-(2**63), 2**63, (2, 2000, 3))
    align_spy = Mock(wraps=line_bounds._distance_to_a_start)
    monkeypatch.setattr(line_bounds, "_distance_to_a_start", align_spy)
    assert not line_bounds.continuations_match(
        *continuations, np.full(2000, 200), np.full(2000, 16)
    ).any()
    assert sum(len(call.args[2]) for call in align_spy.call_args_list) < 20


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvw "])
def test_continuations_match_iff_alignment_is_within_edit_limit(letters):
    random, lines = Random(15), []
    for _ in range(3000):
        line = "".join(random.choices(letters, k=random.randint(2, 80)))
        lines += [line, add_typos(random, line, random.randrange(len(line) // 2))]
    circular_lines = line_bounds.CircularLines(lines, line_bounds.SEQUEL)
    edits = np.arange(3000) % 17
    continuations = line_bounds.extract_continuations(
        circular_lines, circular_lines.offsets[:-1]
    )
    lengths = circular_lines.sizes[1::2]
    left = continuations[::2]
    right = continuations[1::2]
    expected = (
        line_bounds._distance_to_a_start(left.T, right.T, np.minimum(lengths, 48))
        <= edits
    )
    assert (
        line_bounds.continuations_match(left, right, lengths, edits).tolist()
        == expected.tolist()
    )
    assert 500 < expected.sum() < 2500


def make_tile(lines, first_node=0):
    nodes = np.arange(len(lines)) + first_node
    lengths = [*map(len, lines)]
    return pa.record_batch(
        {"node": nodes, "component": nodes, "text": lines, "length": lengths}
    )


def test_near_identical_continuations_match_without_alignment(monkeypatch):
    continuations = np.random.default_rng(16).integers(-(2**63), 2**63, (500, 3))
    monkeypatch.setattr(
        line_bounds, "_distance_to_a_start", align_mock := Mock(return_value=0)
    )
    lengths = np.full(500, 200)
    edits = np.full(500, 3)
    assert line_bounds.continuations_match(
        continuations, continuations ^ 0b10101, lengths, edits
    ).all()
    assert not align_mock.called


def test_obvious_near_duplicates_are_linked_without_prefilter_alignment(monkeypatch):
    random = Random(17)
    lines = [normalize_line(random_sentence(random, 60)) for _ in range(300)]
    tiles = [
        make_tile([line, add_typos(random, line, 3)], 2 * n)
        for n, line in enumerate(lines)
    ]
    monkeypatch.setattr(
        line_bounds,
        "_fill_strip",
        fill_strip_spy := Mock(wraps=line_bounds._fill_strip),
    )
    assert sorted(line_links.find_line_links(tiles, MAX_EDIT_RATIO)) == [
        (n + 1, n) for n in range(0, 600, 2)
    ]
    assert not fill_strip_spy.called


def test_links_for_reordered_passages_match_brute_force():
    random = Random(18)
    passages = [normalize_line(random_sentence(random, 12)) for _ in range(4)]
    lines = [" ".join(random.sample(passages, 4)) for _ in range(60)]
    lines = [add_typos(random, line, random.choice([1, 2, 30])) for line in lines]
    labels = brute_force_components(
        len(lines), lambda one, other: is_similar(lines[one], lines[other])
    )
    links = [(node, label) for node, label in enumerate(labels) if node != label]
    assert (
        sorted(line_links.find_line_links([make_tile(lines)], MAX_EDIT_RATIO)) == links
        and 20 < len(links) < 50
    )


def test_bounded_edit_distance_is_exact_within_limit_and_exits_early():
    random = Random(19)
    for _ in range(100):
        original = "".join(random.choices("abc ", k=random.randint(1, 150)))
        variant = add_typos(random, original, random.randrange(len(original)))[
            random.randrange(20) :
        ]
        distance = levenshtein(original, variant)
        for pair in ((original, variant), (variant, original)):
            assert edit_distance(*pair, distance) == distance
            assert all(
                limit < edit_distance(*pair, limit) <= distance
                for limit in range(0, distance, 7)
            )
    assert 10 < edit_distance("a" * 5000, "b" * 5000, 10) < 100
