"""Tests for the corpus plans on sample and empty tables."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from nearwise.llm import Vocabulary, plans, plans_sql
from tests.datasets import copy_with_empty_tables
from tests.llm.corpus import tokenizer_path
from tests.llm.test_bpe import reference_encoding
from tests.llm.test_packing import assert_gapless
from tests.support import assert_same_table, run_sql

PLANS = [
    plans.near_copies,
    plans.without_repeated_lines,
    plans.without_repeated_passages,
    plans.exact_copies,
    plans.quality_scores,
    plans.toxicity_scores,
    plans.license_matches,
    plans.bpe_round_trip,
    plans.packed_sequences,
]


def run_all(spark, folder):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(PLANS, pool.map(lambda plan: plan(spark, str(folder)).toArrow(), PLANS))
        )


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_all(spark, folder)


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(folder / "documents.parquet", columns=["doc_id", "text"])
    return dict(zip(*table.to_pydict().values()))


def test_exact_and_near_duplicates_match_reference_sql(results, folder):
    assert_same_table(
        results[plans.exact_copies], run_sql(plans_sql.EXACT_COPIES, folder)
    )
    assert_same_table(
        results[plans.near_copies], run_sql(plans_sql.NEAR_COPIES, folder)
    )


@pytest.mark.parametrize(
    ("plan", "label", "fold", "threshold"),
    [
        (plans.quality_scores, "quality", (1, 3), 0.5),
        (plans.toxicity_scores, "toxic", (2, 4), 0.3),
    ],
)
def test_classifiers_are_accurate_on_held_out_rows(
    results, folder, texts, plan, label, fold, threshold
):
    scored = results[plan].to_pandas()
    assert sorted(scored.doc_id) == sorted(texts) and scored.score.between(0, 1).all()
    fold_ids = [zlib.crc32(str(doc_id).encode()) % fold[1] for doc_id in scored.doc_id]
    assert scored.held_out.tolist() == [fold_id == fold[0] for fold_id in fold_ids]
    assert (scored.predicted == (scored.score >= threshold)).all()
    holdout = scored[scored.held_out].merge(
        pq.read_table(folder / "labels.parquet").to_pandas()
    )
    assert (holdout.predicted == holdout[label]).groupby(
        holdout[label]
    ).mean().min() >= 0.85


def test_license_detection_has_no_false_positives_or_negatives(results, texts):
    matches = results[plans.license_matches].to_pandas()
    assert set(matches.doc_id) == set(texts)
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search(r"License|All rights reserved", text)
    }
    assert expected_ids and set(matches.dropna().doc_id) == expected_ids


def test_line_dedup_removes_duplicates_and_keeps_most_distinct_lines(results, texts):
    deduplicated = results[plans.without_repeated_lines]["text"].to_pylist()
    kept_lines = [line for text in deduplicated for line in text.split("\n") if line]
    distinct_lines = {line for text in texts.values() for line in text.split("\n")}
    assert (
        len(kept_lines) == len(set(kept_lines)) >= 0.9 * len(distinct_lines)
        and set(kept_lines) <= distinct_lines
    )


def test_passage_dedup_empties_duplicates_and_preserves_most_documents(results, texts):
    deduplicated = dict(
        zip(
            *results[plans.without_repeated_passages]
            .select([0, 1])
            .to_pydict()
            .values()
        )
    )
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicate_ids = [
        doc_id
        for doc_id, text in texts.items()
        if first_id_by_text[text] != doc_id and len(text) > 500
    ]
    assert duplicate_ids and not any(deduplicated[doc_id] for doc_id in duplicate_ids)
    assert sum(
        deduplicated[doc_id] == text for doc_id, text in texts.items()
    ) >= 0.7 * len(texts)


def test_token_digests_match_reference_encoding(results, texts):
    encoding = reference_encoding(
        Vocabulary.from_file(tokenizer_path("byte_bpe_50k.tiktoken"))
    )

    def build_expected_row(doc_id, text):
        ids = encoding.encode_ordinary(text)
        digests = (
            sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *digests

    actual = zip(*results[plans.bpe_round_trip].to_pydict().values())
    assert sorted(actual) == sorted(build_expected_row(*item) for item in texts.items())


def test_packing_preserves_all_tokens_and_is_near_optimal(results, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    2048 * piece_index,
                    len(chunk),
                    zlib.crc32(chunk.tobytes()),
                )
            )
    packed = results[plans.packed_sequences]
    assert sorted(zip(*packed.select(range(5)).to_pydict().values())) == sorted(
        expected
    )
    min_sequences = ceil(sum(piece[3] for piece in expected) / 2048)
    assert assert_gapless(packed.to_pandas(), 2048) <= 1.005 * min_sequences


def test_empty_input_returns_empty_output_with_same_types(
    spark, results, folder, tmp_path
):
    empty_tables_dir = copy_with_empty_tables(tmp_path, folder, "documents", "labels")
    for plan, table in run_all(spark, empty_tables_dir).items():
        assert table.num_rows == 0 and table.schema.types == results[plan].schema.types
