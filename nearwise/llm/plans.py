"""Plans that run each operator on the full ``documents`` table in a dataset folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwise.llm.bpe import Vocabulary, bpe_decode, bpe_encode
from nearwise.llm.exact import exact_duplicates
from nearwise.llm.licenses import scan_licenses
from nearwise.llm.lines import dedup_lines
from nearwise.llm.minhash import near_duplicates
from nearwise.llm.packing import pack_pieces, tokenize_pieces
from nearwise.llm.passages import dedup_passages
from nearwise.llm.quality import fit_quality, score_quality
from nearwise.llm.toxicity import fit_toxicity, score_toxicity
from nearwise.llm.trees import Forest
from nearwise.sources.dataset import Dataset


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels from training."""
    docs = Dataset(spark, folder).table("documents")
    return _predictions(
        score_quality(docs, quality_model(spark, folder)), _in_fold(1, 3), 0.5
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    dataset = Dataset(spark, folder)
    is_held_out = _in_fold(2, 4)
    docs = dataset.table("documents")
    model = fit_toxicity(docs, _training_labels(dataset, "toxic", is_held_out))
    return _predictions(score_toxicity(docs, model), is_held_out, 0.3)


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per license detected in a document, or one row of nulls if there are none."""
    scanned_df = scan_licenses(Dataset(spark, folder).table("documents"))
    return scanned_df.select("doc_id", F.inline_outer("licenses"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    return exact_duplicates(Dataset(spark, folder).table("documents"), keep="largest")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose word trigrams have a Jaccard similarity of at least 0.85."""
    return near_duplicates(
        Dataset(spark, folder).table("documents"), words=3, threshold=0.85
    )


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    return dedup_lines(
        Dataset(spark, folder).table("documents").select("doc_id", "text")
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicates of earlier sentence spans removed."""
    return dedup_passages(
        Dataset(spark, folder).table("documents").select("doc_id", "text")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_file(
        _tokenizer_file(tokenizers, "byte_bpe_50k.tiktoken")
    )
    encoded_df = bpe_encode(Dataset(spark, folder).table("documents"), vocabulary)
    return bpe_decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of every document piece after packing into 2,048-token sequences."""
    return sequence_layout(Dataset(spark, folder).table("documents"), tokenizers)


def quality_model(spark: SparkSession, folder: str) -> Forest:
    """Fit a quality model to the folder's documents using two thirds of the labels."""
    dataset = Dataset(spark, folder)
    return fit_quality(
        dataset.table("documents"), _training_labels(dataset, "quality", _in_fold(1, 3))
    )


def sequence_layout(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenise and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces_df = tokenize_pieces(docs, _tokenizer_file(tokenizers, "word_bpe_49k.json"))
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _tokenizer_file(folder: str | None, filename: str) -> str:
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass the folder that holds {filename}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(folder, filename)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _training_labels(
    dataset: Dataset, label_column: str, is_held_out: Column
) -> DataFrame:
    return (
        dataset.table("labels")
        .filter(~is_held_out)
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _predictions(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
