"""Tests for exact deduplication against a pure-Python reference implementation."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from nearwise.llm import exact_duplicates
from tests.llm.corpus import create_documents_df, sort_records, edge_case_rows
from tests.support import rows

TEXTS = [
    "same",
    "Same",
    "same ",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "emas",
    *["same"] * 40,
    "é",
]
RECORDS = [*enumerate(TEXTS), (None, "same"), *edge_case_rows()]


def brute_force(records, choose):
    def build_expected_row(doc_id, text):
        group_ids = [
            other_id
            for other_id, other_text in records
            if (other_text or "") == (text or "")
        ]
        canonical_id = choose(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = sha256((text or "").encode()).hexdigest()
        return doc_id, canonical_id, len(group_ids), doc_id == canonical_id, digest

    return sort_records(build_expected_row(*record) for record in records)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_duplicate_texts_share_one_canonical_id(spark, keep, choose):
    result_df = exact_duplicates(
        create_documents_df(spark, RECORDS, clashing=True), keep
    )
    assert rows(result_df) == brute_force(RECORDS, choose)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    result_df = exact_duplicates(
        create_documents_df(spark, RECORDS), content_hash=F.length("text") % 2
    )
    assert rows(result_df) == brute_force(RECORDS, min)
