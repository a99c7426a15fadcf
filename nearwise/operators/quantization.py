"""Compress candidates with product quantization and search the resulting codes."""

import io
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwise.config import SEED, K, require_positive
from nearwise.kernels.arrays import safe_divide, rows_to_bytes, rows_to_lists, to_matrix
from nearwise.kernels.codes import CODEWORDS_PER_BYTE, Codebook, balanced_rotation
from nearwise.kernels.work import WorkColumns
from nearwise.operators.index import IvfIndex
from nearwise.operators.moments import compute_principal_axes
from nearwise.operators.probing import search_at_recall
from nearwise.operators.seeding import compute_cluster_sums, seed_centres
from nearwise.operators.tasks import (
    cluster_by,
    repartition_if_small,
    with_batch_columns,
)
from nearwise.operators.vectors import StagedTable, measure, stage_table
from nearwise.storage.files import Location
from nearwise.storage.models import load_centres, save_centres


def train_codebook(
    table: DataFrame | StagedTable,
    code_bytes: int = 16,
    iterations: int = 2,
    seed: int = SEED,
) -> Codebook:
    """Train a codebook on all rows. Each iteration is one pass with a k-means step per subspace."""
    require_positive(code_bytes=code_bytes, iterations=iterations)
    staged = stage_table(table)
    if staged.rows == 0:
        return Codebook(np.empty((0, 0)), np.empty((code_bytes, 0, 0)))
    vectors_df = staged.frame.select("vector")
    dim = staged.dim
    rotation = balanced_rotation(compute_principal_axes(vectors_df, dim)[0], code_bytes)

    def extract_subspaces(batch: pa.RecordBatch) -> list[np.ndarray]:
        return np.split(to_matrix(batch["vector"], dim) @ rotation, code_bytes, axis=1)

    codewords = np.stack(
        seed_centres(
            staged.frame, "vector", extract_subspaces, CODEWORDS_PER_BYTE, seed
        )
    )
    for _ in range(iterations):
        sums = compute_cluster_sums(vectors_df, extract_subspaces, list(codewords))
        codewords = safe_divide(sums[..., 1:], sums[..., :1], codewords)
    return Codebook(rotation, codewords)


class CompressedIndex:
    """An IVF index of quantized candidates, stored in a directory with its codebook.

    Each code is assigned to the cell of its decoded vector. Full vectors are never stored or shuffled.
    """

    def __init__(self, spark: SparkSession, path: str):
        arrays = np.load(
            io.BytesIO((Location(spark, path) / "decoder.npz").read_bytes())
        )
        self.codebook = Codebook(arrays["rotation"], arrays["words"])
        self.codes = spark.read.parquet(f"{path}/codes")
        centres = load_centres(spark, f"{path}/centres.parquet")
        self.index = IvfIndex(centres, measure(self.codes, 0), self.codebook)

    @classmethod
    def create(
        cls, path: str, candidates: DataFrame | StagedTable, code_bytes: int = 16
    ) -> "CompressedIndex":
        """Build an index from a vector table in a new directory, writing the codebook last."""
        staged = stage_table(candidates)
        spark, dim = staged.frame.sparkSession, staged.dim
        codebook = train_codebook(staged, code_bytes)

        def encode(batch: pa.RecordBatch) -> list:
            codes = codebook.encode(to_matrix(batch["vector"], dim))
            return [rows_to_bytes(codes).cast(pa.binary())]

        encoded = with_batch_columns(staged.frame, "code binary", encode)
        encoded = stage_table(encoded.select(encoded.columns[0], "code"))
        index = IvfIndex.build(
            replace(encoded, dim=codebook.rotation.shape[1]), None, codebook
        )
        entries_df = cluster_by(index.lists.drop("centre_distance"), "cell")
        entries_df = entries_df.sortWithinPartitions("cell")
        entries_df.withColumn(
            WorkColumns.ROW, F.monotonically_increasing_id()
        ).write.parquet(f"{path}/codes")
        save_centres(spark, index.centres, f"{path}/centres.parquet")
        buffer = io.BytesIO()
        np.savez(buffer, rotation=codebook.rotation, words=codebook.words)
        (Location(spark, path) / "decoder.npz").write_bytes(buffer.getvalue())
        return cls(spark, path)

    def search_lists(
        self, queries_df: DataFrame, k: int = K, recall: float = 0.95
    ) -> DataFrame:
        """Return each query's top ``k`` candidates by ``code_distance``, an approximate distance.

        Each query probes enough cells to reach an expected ``recall``, measured against its nearest
        codes. Every hit includes its ``cell``.
        """
        rotation = self.codebook.rotation

        def rotate(batch: pa.RecordBatch) -> list:
            return [rows_to_lists(to_matrix(batch["vector"], len(rotation)) @ rotation)]

        if self.index.row_count:
            rotated_df = with_batch_columns(
                repartition_if_small(queries_df), "_rotated array<double>", rotate
            )
            queries_df = rotated_df.drop("vector").withColumnRenamed(
                "_rotated", "vector"
            )
        return search_at_recall(self.index, queries_df, k, recall, carry=["cell"])
