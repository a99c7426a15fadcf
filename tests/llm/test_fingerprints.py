"""Tests for multiset fingerprint arithmetic and similarity estimation."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from nearwise.llm.fingerprints import (
    LANES,
    delete,
    fingerprint,
    fingerprint_documents,
    add_to_fingerprint,
    estimate_similarity,
    total,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, random_sentence
from tests.support import physical_plan, rows

ZERO_FINGERPRINT = "0" * 8 * LANES


def of(text):
    return fingerprint(F.lit(text))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\r\n\na\n",
        "a\nb\nb",
        "a\na\nb",
        "ab",
        "a b",
        "A\nb",
        "a\n" * 70_000,
    ]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), *edge_case_rows()], clashing=True
    )
    result_df = fingerprint_documents(docs_df)
    actual = rows(result_df.select("text", "fingerprint"))
    multisets = [
        sorted(filter(None, re.split(r"\r?\n", text or ""))) for text, _ in actual
    ]
    for (_, digest), paragraphs in zip(actual, multisets):
        assert [digest == other for _, other in actual] == [
            paragraphs == multiset for multiset in multisets
        ]
        assert len(digest) == len(ZERO_FINGERPRINT) and (
            digest == ZERO_FINGERPRINT
        ) == (not paragraphs)
    assert len(actual) == docs_df.count() and result_df.columns == docs_df.columns
    assert "Python" not in physical_plan(result_df)


def test_fingerprints_support_incremental_insert_and_delete(spark):
    checks = [
        add_to_fingerprint(of("a\nb"), of("c\na")) == of("a\na\nb\nc"),
        delete(of("a\nb\na"), of("a")) == of("b\na"),
        add_to_fingerprint(delete(of("a"), of("b")), of("b")) == of("a"),
        delete(of("a"), of("a")) == ZERO_FINGERPRINT,
    ]
    assert all(spark.range(1).select(checks).first())


def test_corpus_fingerprint_is_sum_of_document_fingerprints(spark):
    docs_df = fingerprint_documents(
        create_documents_df(spark, [(1, "a\nb"), (2, None), (3, "b\nc")])
    )
    assert docs_df.agg(total(F.col("fingerprint")) == of("c\nb\nb\na")).first()[0]
    assert (
        docs_df.limit(0).agg(total(F.col("fingerprint"))).first()[0] == ZERO_FINGERPRINT
    )


def test_similarity_approximates_paragraph_jaccard_index(spark):
    rng, pairs = Random(6), []
    for overlap in [0, 10, 20, 30] * 25:
        lines = [random_sentence(rng) for _ in range(60)]
        pairs.append(
            (
                overlap,
                "\n".join(lines[:30]),
                "\n".join(lines[30 - overlap : 60 - overlap]),
            )
        )
    pairs += [(30, "", None), (0, "", "a")]
    pairs_df = spark.createDataFrame(pairs, "n int, a string, b string")
    similarity = estimate_similarity(
        fingerprint(F.col("a")), fingerprint(F.col("b"))
    ).alias("alike")
    pdf = pairs_df.select("n", similarity).toPandas()
    assert pdf.alike.between(0, 1).all() and (pdf.alike[pdf.n == 30] == 1).all()
    assert pdf.groupby("n").alike.mean().tolist() == pytest.approx(
        [0, 0.2, 0.5, 1], abs=0.05
    )
