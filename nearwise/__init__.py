"""Nearest-neighbour retrieval on Spark."""

import sys

from pyspark import cloudpickle

from nearwise.config import Limits, build_session
from nearwise.jobs.shard_run import ShardRun
from nearwise.jobs.table_retrieval import retrieve_table
from nearwise.kernels.centres import Centres
from nearwise.kernels.metrics import COSINE, INNER_PRODUCT, SQUARED_L2
from nearwise.operators.index import IvfIndex
from nearwise.operators.kmeans import train_centroids
from nearwise.operators.knn import exact_knn_join, ivf_knn_join, knn_join_at_recall
from nearwise.operators.vectors import check_vectors, pack_vectors
from nearwise.sources.catalog import read_vector_table

__all__ = [
    "COSINE",
    "INNER_PRODUCT",
    "SQUARED_L2",
    "Centres",
    "IvfIndex",
    "Limits",
    "ShardRun",
    "build_session",
    "check_vectors",
    "exact_knn_join",
    "knn_join_at_recall",
    "pack_vectors",
    "read_vector_table",
]

# Pickle this package by value so executors only need NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
