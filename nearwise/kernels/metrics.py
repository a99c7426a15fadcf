"""Distance and similarity metrics for comparing queries with candidates.

Every metric is expressed as a *cost*, where lower is better, and is computed in two ways. The
*estimate* is a single fast matrix product, with rounding error bounded by ``error_scale``.
The *exact* cost sums components sequentially in double precision, so it is bitwise identical to
the same formula in SQL. Only exact costs are ever ranked or returned.
"""

import numpy as np

from nearwise.kernels.arrays import ArrowColumn, ArrowRows, to_matrix


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row in double precision."""
    return np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)


def approx_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between the rows of two matrices, up to rounding error."""
    distances = (-2.0 * left) @ right.T
    distances += squared_norms(right)
    distances += squared_norms(left)[:, None]
    return np.maximum(distances, 0.0, out=distances)


def _sum_in_order(terms: np.ndarray) -> np.ndarray:
    # NumPy sums sequentially across rows, but uses pairwise summation within a row.
    if len(terms) == 1:
        return terms.cumsum(axis=1)[:, -1] + 0.0
    return np.ascontiguousarray(terms.T).sum(axis=0, initial=0.0)


class Metric:
    """Base class for vector search metrics."""

    column: str
    """Name of the result column."""
    sign: float
    """The result column holds ``sign * cost``."""
    stored = "vector"
    """Name of the column used to score candidates."""

    def read(self, column: ArrowColumn, dim: int) -> np.ndarray:
        """Read the stored column as a matrix with one row per candidate."""
        return to_matrix(column, dim)

    def decode(self, stored: np.ndarray) -> np.ndarray:
        """Decode rows of the stored matrix into vectors."""
        return stored

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors into the Euclidean space that is partitioned into cells."""
        return vectors.astype(np.float64, copy=False)

    def candidate_points(self, rows: ArrowRows, dim: int) -> np.ndarray:
        """Return the projected points for a batch of candidates."""
        return self.place(self.decode(self.read(rows[self.stored], dim)))

    def query_points(self, rows: ArrowRows, dim: int) -> np.ndarray:
        """Return the projected points for a batch of queries."""
        return self.place(to_matrix(rows["vector"], dim))

    def prepare(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query operand of the matrix product and each query's constant cost offset."""
        raise NotImplementedError

    def estimate(
        self, prepared: np.ndarray, vectors: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Estimate the queries-by-candidates cost matrix, excluding the per-query offsets."""
        raise NotImplementedError

    def error_scale(
        self, norms: np.ndarray, costs: np.ndarray, max_norm: float
    ) -> np.ndarray:
        """Return the per-query scale factor for rounding errors near ``costs``."""
        raise NotImplementedError

    def exact(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute exact row-wise costs between ``queries`` (float64) and ``vectors``."""
        raise NotImplementedError

    def least_cost(self, min_dists: np.ndarray) -> np.ndarray:
        """Convert minimum squared distances between projected points to lower bounds on cost."""
        raise NotImplementedError

    def for_centres(self) -> "Metric":
        """Return the metric used to rank centroids for a projected query."""
        return SquaredL2()


class SquaredL2(Metric):
    """Squared Euclidean distance."""

    column = "distance"
    sign = 1.0

    def prepare(self, queries):
        return -2.0 * queries, squared_norms(queries)

    def estimate(self, prepared, vectors, norms):
        products = prepared @ vectors.T
        products += norms
        return products

    def error_scale(self, norms, costs, max_norm):
        # A candidate at distance d has |c|^2 <= 2|q|^2 + 2d, so distant outliers do not matter.
        return 4.0 * (norms + np.abs(costs))

    def exact(self, queries, vectors):
        differences = vectors.astype(np.float64)
        differences -= queries
        return _sum_in_order(np.square(differences, out=differences))

    def least_cost(self, min_dists):
        return min_dists


class Cosine(Metric):
    """Cosine similarity, ranked highest first. Undefined for all-zero vectors."""

    column = "similarity"
    sign = -1.0

    def place(self, vectors):
        l2_norms = np.sqrt(squared_norms(vectors))
        if not l2_norms.all():
            raise ValueError("an all-zero vector has no direction")
        return vectors / l2_norms[:, None]

    def prepare(self, queries):
        return -self.place(queries), np.zeros(len(queries))

    def estimate(self, prepared, vectors, norms):
        products = prepared @ vectors.T
        products *= 1 / np.sqrt(norms)
        return products

    def error_scale(self, norms, costs, max_norm):
        return np.full(len(norms), 2.0)

    def exact(self, queries, vectors):
        vectors = vectors.astype(np.float64)
        norm_products = np.sqrt(_sum_in_order(queries**2)) * np.sqrt(
            _sum_in_order(vectors**2)
        )
        return -_sum_in_order(queries * vectors) / norm_products

    def least_cost(self, min_dists):
        return np.where(min_dists > 0, min_dists / 2.0 - 1.0 - 1e-12, -np.inf)


class InnerProduct(Metric):
    """Dot product, ranked highest first."""

    column = "score"
    sign = -1.0

    def prepare(self, queries):
        return -queries, np.zeros(len(queries))

    def estimate(self, prepared, vectors, norms):
        return prepared @ vectors.T

    def error_scale(self, norms, costs, max_norm):
        return 2.0 * np.sqrt(norms * max_norm)

    def exact(self, queries, vectors):
        return -_sum_in_order(queries * vectors)

    def least_cost(self, min_dists):
        return np.full(min_dists.shape, -np.inf)

    def for_centres(self):
        return self


SQUARED_L2 = SquaredL2()
COSINE = Cosine()
INNER_PRODUCT = InnerProduct()
