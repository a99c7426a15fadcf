"""Sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwise.llm.documents import select_texts
from nearwise.operators.sampling import sample_rows
from nearwise.operators.tasks import core_count


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, label, text)`` for a uniform sample of up to ``max_examples`` labelled ids.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Rows with a null in either are dropped.
    Repeated ids are deduplicated by taking the maximum label and the minimum text.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("label") > 0).alias("label")
    )
    sampled_docs = select_texts(docs).join(
        F.broadcast(sample_rows(valid_labels, max_examples).frame), "doc_id"
    )
    repartitioned = sampled_docs.repartition(2 * core_count(docs), "doc_id")
    return repartitioned.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
