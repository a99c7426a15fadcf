"""An index small enough to broadcast is loaded once per machine, not once per Python worker."""

import pickle
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from nearwise.kernels.arrays import rows_to_lists, to_matrix
from nearwise.plans import lists, search
from nearwise.storage import shared_table
from nearwise.storage.shared_table import SharedTable
from tests import datasets

LARGE_TABLE = pa.table({"number": np.arange(1 << 20)})


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return datasets.write_edge_case_dataset(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def broadcast(spark, monkeypatch):
    spy = Mock(wraps=spark.sparkContext.broadcast)
    monkeypatch.setattr(spark.sparkContext, "broadcast", spy)
    return spy


def test_large_table_supports_zero_copy_reads_until_released(spark):
    shared = SharedTable(spark, LARGE_TABLE)
    pickled = pickle.dumps(shared.read)
    bytes_before = pa.total_allocated_bytes()
    actual = pickle.loads(pickled)()
    assert (
        len(pickled) < 1000
        and pa.total_allocated_bytes() <= bytes_before
        and actual.equals(LARGE_TABLE)
    )
    shared.release()
    with pytest.raises(FileNotFoundError):
        shared.read()


def test_falls_back_to_broadcast_without_mounted_directory(
    spark, broadcast, monkeypatch
):
    monkeypatch.setattr(shared_table, "is_mounted", lambda _: False)
    shared = SharedTable(spark, LARGE_TABLE)
    assert broadcast.call_count == 1 and shared.read().equals(LARGE_TABLE)
    shared.release()


def test_vector_validation_does_not_allocate_per_component():
    vectors = rows_to_lists(np.ones((10_000, 64), np.float32))
    tracemalloc.start()
    to_matrix(vectors, 64)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 16 * len(vectors)
