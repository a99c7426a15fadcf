"""Tests for byte-pair encoding: parity with tiktoken and lossless round trips."""

from random import Random

import pyarrow.compute as pc
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from nearwise.kernels.arrays import to_lists
from nearwise.llm import Vocabulary, bpe_decode, bpe_encode
from nearwise.llm.bpe import merge_pairs
from nearwise.llm.word_shuffle import encode_by_distinct_words
from tests.llm.corpus import (
    create_documents_df,
    sort_records,
    edge_case_rows,
    random_prose,
    tokenizer_path,
)
from tests.support import physical_plan, rows


def reference_encoding(vocabulary, pattern=None):
    pattern = pattern or vocabulary.pattern
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def unsplit(vocabulary):
    return reference_encoding(vocabulary, r"[\s\S]+")


@given(word=st.text("aeinrt -=é岚", min_size=1, max_size=60))
def test_merge_pairs_matches_tiktoken(vocabulary, unsplit, word):
    assert merge_pairs(word.encode(), vocabulary.ranks) == unsplit.encode_ordinary(word)


@pytest.mark.parametrize(
    ("name", "block_bytes"), [("byte_bpe_50k", 100), ("byte_bpe_multi_50k", 1 << 20)]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, block_bytes):
    rng = Random(7)
    vocabulary = Vocabulary.from_file(tokenizer_path(f"{name}.tiktoken"))
    alphabet = " \n\t\r\x1c\x1f\x85\xa0 　'sdtlA1٣²é岚😀.-"
    texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(60)]
    texts += [random_prose(rng, 5), "a" * 50_000, " " * 1000 + "x"]
    records = [*enumerate(texts), *edge_case_rows()]
    encoded_df = bpe_encode(
        create_documents_df(spark, records, clashing=True), vocabulary, block_bytes
    )
    encode = reference_encoding(vocabulary).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in records
    ]
    assert rows(bpe_decode(encoded_df, vocabulary)) == sort_records(expected)


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_ids = [[64, 65], [], None, [64, None], [-1], [50256], [127]]
    records = [(n, ids, 0) for n, ids in enumerate(token_ids)]
    df = spark.createDataFrame(records, "n int, ids array<int>, decoded int")
    decoded = [row[-1] for row in rows(bpe_decode(df, vocabulary))]
    assert decoded == [b"ab", b"", None, None, None, None, b"\xc3"]


def test_each_text_is_split_once_and_each_word_encoded_once(spark):
    split_count, encode_count = (spark.sparkContext.accumulator(0) for _ in range(2))

    def split(texts):
        split_count.add(len(texts))
        return pc.ascii_split_whitespace(texts)

    def encode(words):
        encode_count.add(len(words))
        return [int(word).to_bytes(4, "little") for word in words]

    def build_output(doc_ids, counts, ids):
        return {"doc_id": doc_ids, "ids": to_lists(ids, counts)}

    docs_df = create_documents_df(spark, [(n, f"0 {n % 50} 0") for n in range(300)])
    schema = "doc_id long, ids array<int>"
    result_df = encode_by_distinct_words(
        docs_df, split, lambda: encode, build_output, schema, 1000
    )
    assert rows(result_df) == [(n, [0, n % 50, 0]) for n in range(300)]
    assert (split_count.value, encode_count.value) == (300, 50)
    assert "Broadcast" not in physical_plan(result_df)


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
