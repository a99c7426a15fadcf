"""Helpers to read, score and edit documents in any DataFrame with ``doc_id`` and ``text``."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwise.llm.text import chunk_slices, iter_chunks, to_python_strings
from nearwise.operators.tasks import core_count, estimate_size_bytes
from nearwise.storage.scratch import Workspace

# Join key for documents in intermediate tables. The version distinguishes texts that share an id.
DOCUMENT_KEY = ["doc_id", "version"]

_SMALL_TABLE_BYTES = 16 << 20


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small table across all cores. Larger tables already have enough partitions."""
    return (
        docs.repartition(core_count(docs))
        if estimate_size_bytes(docs) < _SMALL_TABLE_BYTES
        else docs
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def select_versioned_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, version, text)``, where ``version`` is a hash of the text."""
    return select_texts(docs).select("doc_id", F.hash("text").alias("version"), "text")


def map_chunks(
    texts: DataFrame, schema: str, func: Callable[[pa.RecordBatch], dict]
) -> DataFrame:
    """Apply ``func`` to each chunk of texts and return its rows with the given DDL ``schema``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for chunk in iter_chunks(batches):
            buffer.append(pa.record_batch(func(chunk)))
            buffered_bytes += buffer[-1].get_total_buffer_size()
            if buffered_bytes >= 1 << 21:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return repartition_if_small(texts).mapInArrow(process_batches, schema)


def apply_text_udf(func: Callable[[list[str]], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF, returning a ``return_type`` column."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(to_python_strings(texts[chunk_slice]))
                for chunk_slice in chunk_slices(texts)
            ]
        )

    return F.arrow_udf(process_batch, return_type)(F.col("text").cast("string"))


def persist_result(df: DataFrame, label: str) -> DataFrame:
    """Persist a table that backs a returned DataFrame for the lifetime of the application."""
    return Workspace(df.sparkSession, label).store(df)


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join documents to ``results``, nesting the document columns in the struct ``row``.

    The struct prevents column name collisions. Rows with a null id are excluded and left to the
    caller, because they would all be shuffled to one task. ``results`` is never broadcast: it grows
    with the corpus, and Spark would base that decision on its compressed size.
    """
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("version"),
        F.struct("*").alias("row"),
    )
    return keyed_docs.join(results.hint("merge"), DOCUMENT_KEY, "left")


def remove_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove the character ``ranges`` from ``docs`` and add a ``removed_chars`` count.

    Each range is ``(doc_id, version, start, end)``. Ranges may overlap. Only texts with at least
    one range are passed to Python.
    """

    def process_batch(texts: pa.Array, ranges_per_text: pa.Array) -> pa.Array:
        pairs = zip(to_python_strings(texts), ranges_per_text.to_pylist())
        return pa.array(
            [spans and remove_text_ranges(text, spans) for text, spans in pairs],
            pa.string(),
        )

    ranges_by_doc = ranges.groupBy(DOCUMENT_KEY).agg(
        F.collect_list(F.array("start", "end")).alias("cuts")
    )
    text_col = F.col("row.text").cast("string")
    ranges_col = F.col("cuts")
    remaining_text = F.arrow_udf(process_batch, "string")(
        F.when(ranges_col.isNotNull(), text_col), ranges_col
    )
    edited = join_document_results(docs, persist_result(ranges_by_doc, "cuts")).select(
        "row", remaining_text.alias("rest")
    )
    edited = edited.union(
        docs.filter("doc_id IS NULL").select(F.struct("*"), F.lit(None))
    )
    removed_chars = F.when(
        F.col("rest").isNotNull(), F.length(text_col) - F.length("rest")
    ).otherwise(0)
    row = F.col("row").withField("text", F.coalesce("rest", text_col))
    row = row.withField("removed_chars", removed_chars.cast("long"))
    return edited.select(row.alias("row")).select("row.*")


def remove_text_ranges(text: str, ranges: list[list[int]]) -> str:
    """Remove character ranges from a text without merging separate lines."""
    text += "\n"
    segments, position = [], 0
    for start, end in sorted(ranges):
        if start > position:
            segments.append(text[position:start])
        if (
            segments
            and segments[-1][-1] != "\n"
            and "\n" in text[max(start, position) : end]
        ):
            segments[-1] = segments[-1].rstrip(" \t") + "\n"
        position = max(position, end)
    return ("".join(segments) + text[position:]).removesuffix("\n")
