"""Tests for passage deduplication, checked against a brute-force search over sentence spans."""

import re
from random import Random

import pytest

from nearwise.llm import dedup_passages
from nearwise.llm.passages import SpanSize
from tests.llm.corpus import (
    create_documents_df,
    sort_records,
    edge_case_rows,
    random_prose,
    random_sentence,
    words,
)
from tests.support import rows


def brute_force(texts, size):
    """Return each text's sentences, excluding previously seen spans that meet the minimum size."""
    seen, results = set(), []
    for sentences in texts:
        normalized, duplicate_indices = [
            tuple(re.findall(r"\w+", sentence.lower())) for sentence in sentences
        ], set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(normalized[start:stop])
                num_words = sum(map(len, span))
                if (
                    num_words >= size.enough_words
                    or len(span) >= size.sentences
                    and num_words >= size.words
                ):
                    duplicate_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        results.append(
            [
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            ]
        )
    return results


@pytest.mark.parametrize("size", [SpanSize(), SpanSize(2, 1, 1000)])
def test_removes_all_sentences_in_duplicate_spans(spark, size):
    random = Random(4)
    pool = [random_sentence(random, length) for length in (1, 1, 2, 6, 9, 14, 17, 31)]
    texts = [random.choices(pool, k=random.randint(1, 14)) for _ in range(80)]
    texts += [texts[7]] * 40

    def join_sentences(sentences):
        return "".join(
            sentence + random.choice([" ", "  ", "\n"]) for sentence in sentences
        )

    actual = rows(
        dedup_passages(
            create_documents_df(spark, [*enumerate(map(join_sentences, texts))]), size
        )
    )
    assert [re.findall(r"\w[^.]*\.", text) for _, text, _ in actual] == brute_force(
        texts, size
    )


def test_preserves_first_occurrence_and_other_text(spark):
    random = Random(5)
    passage = random_prose(random, 8)
    before = random_prose(random, 2)
    after = random_prose(random, 2)
    changed = [
        (2, f"{before} {passage.upper()}\n{after}", f"{before}\n{after}"),
        (3, passage, ""),
        (4, f"Cut into {passage} it.", f"Cut into {passage.split('.')[0]}. it."),
    ]
    unchanged = [
        (1, passage),
        (None, passage),
        (5, "Yes. No. So."),
        (6, "Yes. No. So."),
    ]
    unchanged += edge_case_rows()
    docs = create_documents_df(
        spark, [row[:2] for row in changed] + unchanged, clashing=True
    )
    result = dedup_passages(docs)
    expected = [(doc_id, new, len(old) - len(new), "x") for doc_id, old, new in changed]
    expected += [(*row, 0, "x") for row in unchanged]
    assert rows(
        result.select("doc_id", "text", "removed_chars", "rest")
    ) == sort_records(expected)
    assert result.columns == docs.columns


def test_trims_long_duplicate_passages_regardless_of_punctuation(spark):
    random, records, context_by_id = Random(6), [], {}

    def generate_text(num_words, period_prob):
        return " ".join(
            word + "." * (random.random() < period_prob)
            for word in words(random, num_words)
        )

    for case in range(300):
        period_prob = random.choice([0, 0.02, 0.05, 0.1])
        passage = generate_text(random.choice([51, 51, 60, 200]), period_prob)
        for doc_id in (case, 1000 + case):
            before, after = (
                generate_text(random.choice([0, 3, 70]), period_prob) for _ in range(2)
            )
            records.append((doc_id, f"{before} {passage} {after}"))
            context_by_id[doc_id] = before, after

    actual = rows(dedup_passages(create_documents_df(spark, records)))
    for (doc_id, old), (_, new, _) in zip(sort_records(records), actual, strict=True):
        before, after = context_by_id[doc_id]
        assert new.startswith(before) and new.endswith(after)
        assert (
            new == old if doc_id < 1000 else len(old.split()) - len(new.split()) >= 20
        )


def test_removes_only_long_duplicates_from_unpunctuated_text(spark):
    random = Random(7)
    short_passage = words(random, 39)
    long_passage = words(random, 2000)
    texts = [words(random, 60) + short_passage + words(random, 60) for _ in range(2)]
    texts += [long_passage, ["lead", *long_passage, "tail"], ["spam"] * 100_000]
    actual = rows(
        dedup_passages(create_documents_df(spark, [*enumerate(map(" ".join, texts))]))
    )
    assert [removed_chars for _, _, removed_chars in actual[:3]] == [0, 0, 0]
    assert all(0 < len(text.split()) <= 24 for _, text, _ in actual[3:])


@pytest.mark.parametrize("sizes", [{"words": 0}, {"run_on_words": 52}])
def test_rejects_invalid_span_sizes(sizes):
    with pytest.raises(ValueError):
        SpanSize(**sizes)


def test_texts_without_words_are_unchanged(spark):
    records = [(1, None), (2, ""), (3, "?! ...")]
    assert rows(dedup_passages(create_documents_df(spark, records))) == [
        (*row, 0) for row in records
    ]
