"""Tests for license scanning and the underlying patience alignment."""

from itertools import combinations, pairwise
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearwise.llm import scan_licenses
from nearwise.llm.license_templates import TEMPLATES, Template
from nearwise.llm.licenses import LicenseScanner
from nearwise.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    create_documents_df,
    sort_records,
    edge_case_rows,
    random_prose,
    replace_random_words,
)
from tests.support import rows

MIT = TEMPLATES[0].text


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(TEMPLATES, 0.8)
    return lambda text: scanner.scan(["", text])[1]


@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)

    def is_increasing(sequence):
        return all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(sequence))

    assert is_increasing(subsequence) and not any(
        map(is_increasing, combinations(pairs, len(subsequence) + 1))
    )


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_align_pairs_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert all(left[a] == right[b] for a, b in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert align(left, left) == [(n, n) for n in range(len(left))]


def test_align_matches_repeated_words_between_anchors():
    assert align("x1t2y3t4z", "x5t6y7t8z") == [(0, 0), (2, 2), (4, 4), (6, 6), (8, 8)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_distinguishes_each_template_from_similar_licenses(scan, template):
    prefix = (
        f"{random_prose(Random(1), 9)} Of the license, the use is under this version.\n"
    )
    matches = scan(f"{prefix}{template.text.upper()}\n{random_prose(Random(2), 9)}")
    end = len(prefix + template.text.rstrip("."))
    assert matches == [(template.license, 1.0, len(prefix), end)]


def test_coverage_decreases_when_words_are_replaced(scan):
    rng, commented = Random(3), "# " + MIT.replace("\n", "\n# ")
    assert scan(commented)[0][:2] == ("MIT", 1.0)
    ((name, coverage, _, _),) = scan(
        replace_random_words(rng, " ".join(MIT.split()), 9)
    )
    assert name == "MIT" and coverage == pytest.approx(0.9, abs=0.02)
    assert (
        scan(MIT.replace("copy of this", "copy (be it on paper or not) of this"))[0][1]
        == 1.0
    )


@pytest.mark.parametrize(
    "text",
    [
        MIT[: len(MIT) // 2],
        " ".join(Random(4).sample(MIT.split(), len(MIT.split()))),
        "Released under the Example License, and written at MIT.",
        "All of these rights are seldom reserved.",
        "the " * 5000 + "MIT under no License released",
    ],
    ids=["half", "shuffled", "other name", "scattered", "stuttering"],
)
def test_word_overlap_alone_does_not_match(scan, text):
    assert scan(text) == []


@pytest.mark.parametrize(
    ("text", "name", "coverage"),
    [
        ("Released under the terms of the MIT License", "MIT", 1.0),
        ("Released under the terms and conditions of the MIT License", "MIT", 1.0),
        ("under the terms of the MIT license", "MIT", 0.8),
        (
            "Licensed under the terms of the Apache License, Version 2.0",
            "Apache-2.0",
            1.0,
        ),
    ],
)
def test_matches_short_notice_with_inserted_phrase(scan, text, name, coverage):
    assert scan(f"{text}. {random_prose(Random(6), 3)}") == [
        (name, coverage, 0, len(text))
    ]


def test_full_license_match_includes_warranty_disclaimer(scan):
    text = f"""{MIT}
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"""
    assert scan(text) == [("MIT", 1.0, 0, len(text))]


def test_reports_multiple_notices_separately(scan):
    matches = scan(
        "All rights reserved. All rights reserved. Licensed under the MIT license. "
        + MIT
    )
    reserved = "LicenseRef-All-Rights-Reserved", 1.0
    assert [match[:2] for match in matches] == [
        reserved,
        reserved,
        ("MIT", 0.8),
        ("MIT", 1.0),
    ]


def test_scans_full_text_of_every_row(spark):
    long_text = random_prose(Random(5), 6000)
    records = [(1, f"{long_text} Use it as you like."), *edge_case_rows()]
    docs_df = create_documents_df(spark, records, clashing=True)
    scanned_df = scan_licenses(docs_df, [Template("Own", "use it as you like")])
    matches = [("Own", 1.0, len(long_text) + 1, len(long_text) + 19)]
    expected = [(*record, matches if record[0] == 1 else []) for record in records]
    assert rows(scanned_df.select("doc_id", "text", "licenses")) == sort_records(
        expected
    )
    assert scanned_df.columns == docs_df.columns
