"""Tests for deobfuscation and toxicity scoring on held-out rows. Insults are synthetic test data."""

from itertools import groupby, product
from random import Random

import numpy as np
import pytest

from nearwise.llm import fit_toxicity, score_toxicity
from nearwise.llm.character_model import (
    NGRAM_ORDER,
    SYMBOLS,
    smoothed_costs,
    encode_text_ngrams,
)
from nearwise.llm.deobfuscation import (
    Decoder,
    get_lattice_candidates,
    find_suspicious_spans,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_records,
    edge_case_rows,
    random_prose,
)
from tests.support import rows

# The syllables in the synthetic prose cannot form any of these words by chance.
INSULTS = ["idiot", "stupid", "clown", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!diot": "idiot",
    "іdіоt": "idiot",
    "i.d.i.o.t": "idiot",
    "id\N{ZERO WIDTH SPACE}iot": "idiot",
    "iiddiioott": "idiot",
    "s t u p i d": "stupid",
    "5 t u p 1 d": "stupid",
    "STUUUUPID": "STUPID",
    "st*pid": "stupid",
    "cl0000wn": "clown",
    "clo-wn": "clown",
    "worthle$$": "worthless",
    "worthlessssss": "worthless",
    "iidiot": "idiot",
    "sttupid": "stupid",
    "wortthless": "worthless",
    "id iot": "idiot",
    "st up id": "stupid",
    "s\tt\tu\tp\ti\td": "stupid",
    "c   l   o   w   n": "clown",
}


@pytest.fixture(scope="module")
def texts():
    """Generate synthetic texts, with an insult in every fifth one."""
    random = Random(10)
    insults = [INSULTS[n // 5 % 4] if n % 5 == 0 else "" for n in range(400)]
    return [
        f"{random_prose(random, 4)} {insult} {random_prose(random, 2)}"
        for insult in insults
    ]


@pytest.fixture(scope="module")
def costs(texts):
    return smoothed_costs(
        np.bincount(encode_text_ngrams(texts), minlength=SYMBOLS**NGRAM_ORDER)
    )


def test_probabilities_sum_to_one_per_context(costs):
    np.testing.assert_allclose(
        np.exp(-costs).reshape(-1, SYMBOLS).sum(axis=1), 1, atol=1e-4
    )


@pytest.mark.parametrize("written", OBFUSCATIONS)
def test_deobfuscates_word_and_preserves_surrounding_text(costs, written):
    restored = Decoder(costs).restore(["", f"You {written},\nbadi.", written])
    assert restored == [
        "",
        f"You {OBFUSCATIONS[written]},\nbadi.",
        OBFUSCATIONS[written],
    ]


def test_plain_text_is_unchanged(texts, costs):
    plain = [
        *texts[:50],
        "Pay $5 by 12.03.2024, or call 555 0100!",
        "a\nb\nc",
        "Wow!! So | be it",
    ]
    assert Decoder(costs).restore(plain) == plain


@pytest.mark.parametrize("written", ["1d10t", "c 1 0 w n", "b4-d1!1", "s*t*ppp1"])
def test_decoder_finds_minimum_cost_lattice_path(costs, written):
    def compute_path_cost(path):
        ngrams = encode_text_ngrams(["".join(output for output, _, _ in path)])
        return costs[ngrams[ngrams > 0]].sum() + sum(penalty for _, _, penalty in path)

    lattice = [get_lattice_candidates("".join(run)) for _, run in groupby(written)]
    best_path = min(product(*lattice), key=compute_path_cost)
    assert Decoder(costs).decode(written) == "".join(
        output for output, _, _ in best_path
    )


def test_detects_obfuscated_insults_when_only_plain_ones_are_labelled(spark, texts):
    random = Random(11)
    obfuscated_texts = [
        f"{random_prose(random, 3)} {variant} {random_prose(random, 3)}"
        for variant in OBFUSCATIONS
    ]
    obfuscated_texts.append(f"{random_prose(random, 5000)} cl0wn")
    records = [*enumerate(texts + obfuscated_texts), *edge_case_rows()]
    docs = create_documents_df(spark, records, clashing=True)
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (301, None),
        (9000, 0),
    ]
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, label int"))
    ngrams = encode_text_ngrams(
        [text or "" for _, text in records], find_suspicious_spans
    )
    assert (
        model.character_costs
        == smoothed_costs(np.bincount(ngrams, None, SYMBOLS**NGRAM_ORDER))
    ).all()

    scored = score_toxicity(docs, model)
    actual = rows(scored.select("doc_id", "text", "score"))
    assert [row[:2] for row in actual] == sort_records(
        records
    ) and scored.columns == docs.columns
    assert all(0 < score < 1 for _, _, score in actual)
    toxic_ids = {*range(0, 400, 5), *range(400, 400 + len(obfuscated_texts))}
    assert {doc_id for doc_id, _, score in actual if score >= 0.3} == toxic_ids


@pytest.mark.parametrize("label", [0, 1])
def test_handles_single_class_labels(spark, texts, label):
    docs = create_documents_df(spark, [*enumerate(texts[:30])])
    model = fit_toxicity(docs, docs.selectExpr("doc_id", f"{label} AS label"))
    assert {round(row.score) for row in score_toxicity(docs, model).collect()} == {
        label
    }
