"""Exact duplicate detection for whole documents. No Python runs on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwise.config import require_choice
from nearwise.llm.documents import persist_result, select_texts
from nearwise.llm.salting import get_duplicate_rows
from nearwise.storage.scratch import Workspace

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def exact_duplicates(
    docs: DataFrame, keep: str = "smallest", content_hash: Column | None = None
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Rows are grouped by a ``content_hash`` of ``text`` (128-bit MD5 by default). Only texts in groups
    with multiple rows are reread. These are then grouped by their bytes, so hash collisions cannot
    cause false matches. Each duplicate group keeps its ``smallest`` or ``largest`` id.

    Null text is treated as an empty string. Every row counts towards ``group_size``, including
    repeated rows, and is marked ``kept`` if its id equals ``keep_id``. A null id is kept only if
    its group has no non-null id. Other columns are ignored. Empty input produces empty output.
    """
    require_choice("keep", keep, tuple(_KEEP_AGGREGATES))
    content_hash = F.unhex(F.md5("text")) if content_hash is None else content_hash
    texts = select_texts(docs)
    digest = F.sha2("text", 256).alias("text_sha256")
    # Unlike a plain id, a struct join key is null-safe and distributes null ids by text hash.
    join_key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key")
    with Workspace(docs.sparkSession, "copies") as work:
        hashed = texts.select(join_key, content_hash.alias("hash"), digest)
        hashed = work.store(hashed.groupBy("key", "hash", "text_sha256").count())
        candidates = work.store(get_duplicate_rows(hashed, ["hash"], ["key"]))
        candidate_texts = texts.select(join_key, "text").join(candidates, "key")
        candidate_texts = candidate_texts.filter(digest == F.col("text_sha256"))
        candidate_texts = work.store(
            candidate_texts.dropDuplicates(["key", "text_sha256"])
        )
        duplicates = get_duplicate_rows(
            candidate_texts.withColumn("text", F.col("text").cast("binary")),
            ["hash", "text"],
            ["key"],
            keeper=_KEEP_AGGREGATES[keep]("key.doc_id"),
            size=F.sum("count"),
        )
        duplicates = duplicates.select("key", "text_sha256", "keeper", "size")
        annotated = hashed.drop("hash").join(duplicates, ["key", "text_sha256"], "left")
        annotated = persist_result(annotated, "exact-duplicates")
    exploded = annotated.select("*", F.explode(F.sequence(F.lit(1), "count")))
    return exploded.selectExpr(
        "key.doc_id AS doc_id",
        "coalesce(keeper, key.doc_id) AS keep_id",
        "coalesce(size, count) AS group_size",
        "key.doc_id <=> coalesce(keeper, key.doc_id) AS kept",
        "text_sha256",
    )
