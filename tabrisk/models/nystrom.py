"""Nystrom kernel approximation from a small set of landmark rows (Williams and Seeger, 2001).

Uniform sampling concentrates landmarks in dense regions and misses small, isolated clusters. A
row's ridge leverage score (Alaoui and Mahoney, 2015) measures how poorly the other rows approximate
it. Candidates are sampled by that score, and those that best approximate the rest become landmarks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.distances import squared_distances, squared_norms
from tabrisk.functions.draws import SEED, draw, hash_bucket, hash_uniform
from tabrisk.functions.matrices import from_matrix, to_matrix

SAMPLING_METHODS = ("leverage", "uniform")

# Eigenvalues below this fraction of the largest are floating-point noise, caused for example by
# duplicate landmarks.
_EIGENVALUE_CUTOFF = 1e-10

# Per landmark: pilot rows for estimating scores, sampled candidates, and undamped eigenvectors.
_PILOT_ROWS = 2
_CANDIDATES = 4
_UNDAMPED = 0.25

_ROWS_PER_CHECKED_BLOCK = 1024


class Kernel(NamedTuple):
    """A kernel function ("rbf", "poly" or "sigmoid") and its parameters."""

    kernel: str
    gamma: float
    degree: int = 3

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.kernel == "rbf":
            return np.exp(-self.gamma * squared_distances(left, right))
        return self._of_products(left @ right.T)

    def with_itself(self, points: np.ndarray) -> np.ndarray:
        is_rbf = self.kernel == "rbf"
        return (
            np.ones(len(points)) if is_rbf else self._of_products(squared_norms(points))
        )

    def _of_products(self, dot_products: np.ndarray) -> np.ndarray:
        scaled = self.gamma * dot_products
        return scaled**self.degree if self.kernel == "poly" else np.tanh(scaled)


@dataclass(frozen=True)
class Nystrom:
    """A feature map that evaluates the kernel against ``landmarks`` and applies ``projection``."""

    kernel: Kernel
    landmarks: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        kernel: Kernel,
        count: int,
        sampling: str = "leverage",
        seed: int = SEED,
    ) -> Nystrom:
        """Fit a feature map whose dot products approximate the kernel. Takes at most two scans,
        collects a few rows per landmark, and is independent of row order and partitioning.
        """
        if sampling not in SAMPLING_METHODS:
            raise ValueError(
                f"unknown sampling {sampling!r}; choose from {', '.join(SAMPLING_METHODS)}"
            )
        if sampling == "uniform":
            landmarks = _sample_uniform(examples, count, seed)
        else:
            landmarks = _sample_by_leverage(examples, kernel, count, seed)
        eigenvalues, eigenvectors = _eigendecompose(
            kernel.between(landmarks, landmarks)
        )
        return cls(kernel, landmarks, eigenvectors / np.sqrt(eigenvalues))

    def apply(self, points: np.ndarray) -> np.ndarray:
        return self.kernel.between(points, self.landmarks) @ self.projection

    def description(self) -> Column:
        """Return a column that applies the feature map to ``features``."""

        @F.arrow_udf("array<double>")
        def map_features(features: pa.Array) -> pa.Array:
            return from_matrix(self.apply(to_matrix(features)))

        return map_features("features")

    def weighted_sum(self, weights: list[float]) -> Column:
        """Return the dot product of each row's mapped features with ``weights``."""
        return replace(
            self, projection=(self.projection @ weights)[:, None]
        ).description()[0]

    def errors(self, examples: DataFrame, num_rows: int) -> DataFrame:
        """Return a single-row DataFrame of kernel approximation error metrics.

        ``missed_trace`` is the fraction of the kernel matrix's trace lost by the approximation.
        ``pair_rmse`` is the RMSE over the ``pairs`` within random blocks that cover all rows.
        """

        def compute_block_errors(block: pa.Table) -> pa.Table:
            points = to_matrix(block["features"])
            exact = self.kernel.between(points, points)
            mapped = self.apply(points)
            errors = exact - mapped @ mapped.T
            sums = {
                "trace": np.trace(exact),
                "missed": np.trace(errors),
                "squares": (np.triu(errors, 1) ** 2).sum(),
                "pairs": math.comb(len(points), 2),
            }
            return pa.Table.from_pylist([sums])

        block_id = hash_bucket(
            max(1, math.ceil(num_rows / _ROWS_PER_CHECKED_BLOCK)), "checked", "row_id"
        )
        return (
            examples.select("features", block_id.alias("block"))
            .groupBy("block")
            .applyInArrow(
                compute_block_errors,
                "trace double, missed double, squares double, pairs long",
            )
            .agg(
                F.try_divide(F.sum("missed"), F.sum("trace")).alias("missed_trace"),
                F.sqrt(F.try_divide(F.sum("squares"), F.sum("pairs"))).alias(
                    "pair_rmse"
                ),
                F.sum("pairs").alias("pairs"),
            )
        )


def _eigendecompose(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a kernel matrix's eigenvalues above the cutoff, ascending, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    above_cutoff = eigenvalues > _EIGENVALUE_CUTOFF * eigenvalues.max()
    return eigenvalues[above_cutoff], eigenvectors[:, above_cutoff]


def _sample_uniform(examples: DataFrame, count: int, seed: int) -> np.ndarray:
    sampled_rows = examples.orderBy(draw("landmark", seed, "row_id")).take(count)
    return np.array([row.features for row in sampled_rows])


def _sample_by_leverage(
    examples: DataFrame, kernel: Kernel, count: int, seed: int
) -> np.ndarray:
    pilot = _sample_uniform(examples, _PILOT_ROWS * count, seed)
    eigenvalues, eigenvectors = _eigendecompose(kernel.between(pilot, pilot))
    target_rank = math.ceil(_UNDAMPED * count)
    noise_floor = _EIGENVALUE_CUTOFF * eigenvalues.max()
    ridge = eigenvalues[:-target_rank].sum() / target_rank
    pilot_map = Nystrom(kernel, pilot, eigenvectors / np.sqrt(eigenvalues + ridge))

    @F.arrow_udf("double")
    def estimate_leverage(features: pa.Array) -> pa.Array:
        points = to_matrix(features)
        residuals = kernel.with_itself(points) - squared_norms(pilot_map.apply(points))
        return pa.array(np.maximum(residuals, noise_floor))

    # Weighted sampling without replacement: take the smallest exponential keys, with rate = score.
    sort_key = -F.log1p(-hash_uniform("candidate", seed, "row_id")) / F.col("score")
    scored_df = examples.withColumn("score", estimate_leverage("features")).withColumn(
        "clock", sort_key
    )
    sampled_rows = scored_df.orderBy("clock", "row_id").take(_CANDIDATES * count)
    candidates = np.array([row.features for row in sampled_rows])
    inclusion_probs = -np.expm1(
        -sampled_rows[-1].clock * np.array([row.score for row in sampled_rows])
    )
    return candidates[
        _select_cholesky_pivots(
            kernel.between(candidates, candidates), 1 / inclusion_probs, count
        )
    ]


def _select_cholesky_pivots(
    matrix: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Greedily select the kernel matrix rows that most reduce its weighted residual trace.

    This is a pivoted Cholesky factorisation. Each candidate is weighted by the number of rows it
    represents. Once the residual is negligible, the remaining candidates are taken in input order.
    """
    factor, pivots = np.zeros((0, len(matrix))), []
    residual_diag = matrix.diagonal().copy()
    residual_sq_norms = matrix**2 @ weights
    while len(pivots) < count:
        eligible = residual_diag > math.sqrt(_EIGENVALUE_CUTOFF) * np.abs(
            matrix.diagonal()
        )
        if not eligible.any():
            break
        pivot = np.flatnonzero(eligible)[
            (residual_sq_norms[eligible] / residual_diag[eligible]).argmax()
        ]
        column = (matrix[pivot] - factor[:, pivot] @ factor) / np.sqrt(
            residual_diag[pivot]
        )
        weighted_column = weights * column
        cross_term = matrix @ weighted_column - (factor @ weighted_column) @ factor
        residual_sq_norms += (
            weighted_column @ column
        ) * column**2 - 2 * column * cross_term
        residual_diag -= column**2
        factor = np.vstack([factor, column])
        pivots.append(pivot)
    return np.array([*pivots, *np.delete(np.arange(len(matrix)), pivots)][:count])
