"""Logistic regression models that predict whether a visitor joins a club.

Both train on the visits with a non-null ``joined`` label and make several passes over them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwise.kernels.arrays import to_matrix, to_numpy
from nearwise.operators.tasks import reduce_summaries, with_batch_columns

MAX_NEWTON_PASSES = 500
# Strength of the reranker's ridge penalty on standardised features.
RIDGE = 20.0

FeatureFn = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class DistanceCalibration:
    """Maps a distance to the probability ``1 / (1 + exp(-(a + b * distance)))``.

    Both coefficients are ``None`` if no fit exists.
    """

    a: float | None
    b: float | None

    @classmethod
    def fit(cls, visits: DataFrame) -> "DistanceCalibration":
        """Fit by maximum likelihood. A fit exists if the two classes' distance ranges overlap."""
        has_overlap, base_rate, median = (
            visits.filter("joined IS NOT NULL")
            .selectExpr(
                """min(distance) FILTER (WHERE joined) < max(distance) FILTER (WHERE NOT joined) AND
                   min(distance) FILTER (WHERE NOT joined) < max(distance) FILTER (WHERE joined)""",
                "avg(double(joined))",
                "approx_percentile(distance, 0.5, 100)",
            )
            .first()
        )
        if not has_overlap:
            return cls(None, None)
        centred = visits.select("joined", (F.col("distance") - median).alias("offset"))
        a, b = fit_logistic(
            centred, lambda batch: to_numpy(batch["offset"])[:, None], 1, base_rate
        )
        return cls(float(a - b * median), float(b))

    def probability(self, distance: Column) -> Column:
        if self.a is None:
            return F.lit(None).cast("double")
        return 1 / (1 + F.exp(-(self.a + self.b * distance)))


@dataclass(frozen=True)
class PairScorer:
    """A logistic model that scores pairs of ``query_vector`` and ``candidate_vector``.

    Plain distance weights all dimensions equally. This model learns a weight for each dimension's
    squared difference, plus a query-independent linear term on the candidate vector.
    """

    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, visits: DataFrame, dim: int) -> "PairScorer":
        """Fit the weights, falling back to negative distance unless both classes are present."""
        base_rate = visits.selectExpr("avg(double(joined))").first()[0]
        if base_rate in (None, 0.0, 1.0):
            return cls(0.0, [-1.0] * dim + [0.0] * dim)
        examples = visits.select("joined", "query_vector", "candidate_vector")
        feature_fn = partial(_pair_features, dim=dim)
        coefficients = fit_logistic(
            examples, feature_fn, 2 * dim, base_rate, RIDGE, tolerance=0.1
        )
        # Round to float32 to drop the low-order digits, which depend on summation order.
        intercept, *weights = coefficients.astype(np.float32).tolist()
        return cls(intercept, weights)

    def with_score(self, pairs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of joining. Scores are bit-identical for any batching."""
        intercept = self.intercept
        weights = np.array(self.weights)

        def compute_logits(batch: pa.RecordBatch) -> list:
            terms = _pair_features(batch, len(weights) // 2) * weights
            return [intercept + terms.cumsum(axis=1)[:, -1]]

        scored = with_batch_columns(pairs, "score double", compute_logits)
        return scored.withColumn("score", F.expr("1 / (1 + exp(-score))"))


def _pair_features(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    candidates = to_matrix(batch["candidate_vector"], dim).astype(np.float64)
    return np.hstack(
        [np.square(to_matrix(batch["query_vector"], dim) - candidates), candidates]
    )


def fit_logistic(
    visits: DataFrame,
    feature_fn: FeatureFn,
    num_features: int,
    base_rate: float,
    ridge: float = 0.0,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return the intercept and weights.

    Each pass over the visits aggregates the log-likelihood, gradient and Hessian. With so few
    features this converges in a handful of passes, where gradient descent takes dozens. The
    intercept is initialised from ``base_rate``, the overall rate of joining. Fitting stops when
    every weight's step is within ``tolerance * (abs(weight) + standard error)``.
    """
    labelled = visits.filter("joined IS NOT NULL")
    weights = np.append(np.log(base_rate / (1 - base_rate)), np.zeros(num_features))
    step = np.zeros(1 + num_features)
    best_log_likelihood, penalties = -np.inf, None
    for _ in range(MAX_NEWTON_PASSES):
        trial_weights = weights + step
        log_likelihood, gradient, hessian = _newton_sums(
            labelled, feature_fn, trial_weights
        )
        if penalties is None:
            # Visits are equally weighted on the first pass, so the Hessian gives the variances.
            moments = hessian / hessian[0, 0]
            penalties = ridge * np.maximum(np.diag(moments) - moments[0] ** 2, 0.0)
        log_likelihood -= penalties @ trial_weights**2 / 2
        if log_likelihood < best_log_likelihood * (1 + 1e-12):
            step /= 2
            continue
        weights = trial_weights
        best_log_likelihood = log_likelihood
        hessian = hessian + np.diag(penalties)
        std_errors = np.where(np.diag(hessian) > 0, np.diag(hessian), np.inf) ** -0.5
        scaled_system = hessian * np.outer(std_errors, std_errors), std_errors * (
            gradient - penalties * weights
        )
        step = std_errors * np.linalg.lstsq(*scaled_system)[0]
        if (np.abs(step) <= tolerance * (np.abs(weights) + std_errors)).all():
            return weights + step
    raise ArithmeticError("the logistic fit did not converge")


def _newton_sums(
    visits: DataFrame, feature_fn: FeatureFn, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            x = np.insert(feature_fn(batch), 0, 1.0, axis=1)
            signs = np.where(to_numpy(batch["joined"]), 1.0, -1.0)
            margins = signs * (x @ weights)
            log_p_correct = -np.logaddexp(0.0, -margins)
            log_p_incorrect = -np.logaddexp(0.0, margins)
            hessian = (x.T * np.exp(log_p_correct + log_p_incorrect)) @ x
            yield np.hstack(
                [
                    log_p_correct.sum(),
                    (signs * np.exp(log_p_incorrect)) @ x,
                    hessian.ravel(),
                ]
            )

    size = len(weights)
    totals = reduce_summaries(visits, compute_partial_sums, (1 + size + size * size,))
    return totals[0], totals[1 : 1 + size], totals[1 + size :].reshape(size, size)
