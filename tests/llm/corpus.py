"""Small synthetic text corpora and edge-case rows that every operator must handle."""

import os
from random import Random

import pyarrow as pa

SYLLABLES = "ba be di do fa fe gi go ka ke li lo ma me ni no pa pe ri ro sa se ti to vé zü".split()

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "version row rest cuts node component salt size share draw hash key count start end first "
    "score licenses fingerprint removed_chars lost copy ids"
).split()


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_sentence(rng: Random, num_words: int = 10) -> str:
    return " ".join(words(rng, num_words)).capitalize() + "."


def random_prose(rng: Random, num_sentences: int) -> str:
    return " ".join(
        random_sentence(rng, rng.randint(4, 14)) for _ in range(num_sentences)
    )


def replace_random_words(rng: Random, text: str, count: int) -> str:
    """Return the text with ``count`` randomly chosen words replaced."""
    parts = text.split(" ")
    for index in rng.sample(range(len(parts)), count):
        parts[index] = words(rng, 1)[0]
    return " ".join(parts)


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and long text, null IDs and duplicate rows/IDs."""
    rng = Random(99)
    duplicate_row = (9005, random_prose(rng, 6))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r\n"),
        (9003, "\n".join(random_prose(rng, 500) for _ in range(10))),
        (
            9004,
            "😀 岚 \x00 İ e\N{COMBINING ACUTE ACCENT} it's\N{NO-BREAK SPACE}\x1c <|endoftext|>",
        ),
        duplicate_row,
        duplicate_row,
        (9006, random_prose(rng, 3)),
        (9006, random_prose(rng, 3)),
        (None, random_prose(rng, 3)),
        (None, None),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]


def create_documents_df(spark, records, clashing: bool = False):
    """Create a ``(doc_id, text)`` DataFrame; ``clashing`` adds CONFLICTING_COLUMNS set to "x"."""
    ids, texts = zip(*records) if records else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    placeholders = pa.array(["x"] * len(ids), pa.string())
    columns |= dict.fromkeys(CONFLICTING_COLUMNS if clashing else (), placeholders)
    return spark.createDataFrame(pa.table(columns))


def sort_records(records) -> list[tuple]:
    """Sort tuples with nulls last to match ``tests.support.rows``."""
    return sorted(records, key=lambda row: [(x is None, x) for x in row])


def brute_force_components(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest index in its connected component by checking all pairs."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
