"""Tests for the quality classifier, including its accuracy on held-out rows."""

from random import Random

import numpy as np
import pytest

from nearwise.llm import fit_quality, keep_good, score_quality
from nearwise.llm.examples import sample_labelled_examples
from nearwise.llm.quality import document_statistics
from nearwise.llm.trees import fit_forest, sigmoid
from tests.llm.corpus import (
    create_documents_df,
    sort_records,
    edge_case_rows,
    random_prose,
    words,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, label int"


def random_low_quality_text(random):
    """Generate a synthetic navigation menu, all-caps text or repetitive text."""
    tokens = words(random, random.randint(30, 200))
    return random.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:3] * 30)]
    )


def test_forest_learns_feature_interactions():
    features = np.random.default_rng(1).normal(size=(3000, 5)).astype(np.float32)
    labels = features[:, 0] ** 2 + features[:, 1] * features[:, 2] > 0.5
    forest = fit_forest(features[:2000], labels[:2000])
    scores = forest.predict(features[2000:])
    assert ((scores >= 0.5) == labels[2000:]).mean() > 0.9

    def traverse_tree(row, tree, node=0):
        if node >= forest.feature.shape[1]:
            return forest.leaf[tree, node - forest.feature.shape[1]]
        go_right = row[forest.feature[tree, node]] > forest.threshold[tree, node]
        return traverse_tree(row, tree, 2 * node + 1 + go_right)

    margins = [
        sum(traverse_tree(row, t) for t in range(len(forest.leaf)))
        for row in features[2000:2020]
    ]
    np.testing.assert_allclose(scores[:20], sigmoid(forest.bias + np.array(margins)))


def test_batch_statistics_match_per_document_statistics():
    texts = ["", "A b.\nA b.\n\n# 1", " ", "one", "x y x y x"]
    batch_stats = document_statistics(texts)
    for i, text in enumerate(texts):
        assert all(
            batch_stats[name][i] == values[0]
            for name, values in document_statistics([text]).items()
        )
    expected = {"words": 6, "lines": 3, "repeated_lines": 1 / 3, "stopped_lines": 2 / 3}
    expected |= {
        "capital_words": 2 / 6,
        "symbol_words": 1 / 6,
        "repeated_runs_of_2": 1 / 5,
    }
    assert {name: batch_stats[name][1] for name in expected} == expected


def test_separates_low_quality_text_from_prose_on_held_out_rows(spark):
    random = Random(9)
    texts = [
        (
            random_prose(random, random.randint(3, 20))
            if n % 3
            else random_low_quality_text(random)
        )
        for n in range(300)
    ]
    records = [*enumerate(texts), *edge_case_rows()]
    docs = create_documents_df(spark, records, clashing=True)
    labels = [(n, int(n % 3 > 0)) for n in range(200)] + [
        (None, 1),
        (201, None),
        (1, 1),
        (777, 0),
    ]
    model = fit_quality(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=150
    )

    scored = score_quality(docs, model)
    actual = rows(scored.select("doc_id", "text", "score"))
    assert [row[:2] for row in actual] == sort_records(
        records
    ) and scored.columns == docs.columns
    scores = {doc_id: score for doc_id, _, score in actual}
    assert all(0 < score < 1 for _, _, score in actual) and scores[9000] == scores[9001]
    assert all((scores[n] >= 0.5) == (n % 3 > 0) for n in range(200, 300))
    filtered_rows = rows(keep_good(docs, model).select("doc_id", "text", "score"))
    assert filtered_rows == [
        (doc_id, text, "x") for doc_id, text, score in actual if score >= 0.5
    ]


def test_sample_is_bounded_and_has_unique_ids(spark):
    docs = create_documents_df(spark, [(n % 100, f"text {n}") for n in range(300)])
    labels = spark.createDataFrame(
        [(n % 100, n // 100) for n in range(200)], LABEL_SCHEMA
    )
    sample, repartitioned_sample = (
        rows(sample_labelled_examples(docs, labels.repartition(n), 30)) for n in (1, 5)
    )
    assert (
        sample == repartitioned_sample
        and len({row[0] for row in sample}) == len(sample) == 30
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([True] * 50, 1), ([False] * 50, 0)]
)
def test_handles_single_class_or_empty_labels(labels, expected):
    forest = fit_forest(np.zeros((len(labels), 2)), np.array(labels, bool))
    assert forest.predict(np.ones((1, 2))) == pytest.approx([expected], abs=0.01)
