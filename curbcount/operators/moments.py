"""Means, covariances and derived statistics: z-scores, least squares and principal axes.

Spark aggregates the rows into one small matrix whose size depends only on the number of columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.functions.numeric import stable_mean

# A linear combination of standardized columns with variance below this is treated as constant.
_VARIANCE_EPSILON = 1e-12


def product_sums(terms: Sequence[str], weight: str = "1D") -> Column:
    """Aggregate the weighted sums of pairwise products of SQL terms, for use with ``to_matrix``."""
    sums = (
        f"sum({weight} * {a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    return F.expr(f"array({', '.join(sums)})")


def to_matrix(sums: Sequence[float | None]) -> np.ndarray:
    """Convert collected ``product_sums`` to a symmetric matrix. Null sums (no rows) become 0."""
    size = isqrt(2 * len(sums))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = [value or 0.0 for value in sums]
    return matrix + np.triu(matrix, 1).T


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariances of a set of columns."""

    columns: Sequence[str]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute moments of null-free columns. Centring rereads ``df``, so materialize it."""
        count, *means = df.agg(
            F.count("*"), *(stable_mean(name) for name in columns)
        ).first()
        mean = np.array([value or 0.0 for value in means], dtype=float)
        centred = df.withColumns(
            {name: F.col(name) - m for name, m in zip(columns, mean)}
        )
        products = to_matrix(centred.agg(product_sums(columns)).first()[0])
        return cls(columns, count, mean, products / max(count, 1))

    @property
    def scale(self) -> np.ndarray:
        """The reciprocal of each column's standard deviation, or 0 for a constant column."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, computed as the covariance of the z-scores."""
        return self.covariance * np.outer(self.scale, self.scale)

    def z_scores(self) -> list[Column]:
        """Return a z-score expression for each column. Constant columns give 0."""
        return [
            (F.col(name) - m) * s
            for name, m, s in zip(self.columns, self.mean, self.scale)
        ]

    def principal_axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the PCA variances and unit loadings of the z-scores, by descending variance.

        Each row of loadings is signed so that its first largest-magnitude entry is positive.
        """
        variances, eigenvectors = np.linalg.eigh(self.correlation)
        axes = eigenvectors.T[::-1]
        magnitudes = np.abs(axes)
        max_indices = np.argmax(
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - 1e-9, axis=1
        )
        signs = np.sign(axes[np.arange(len(axes)), max_indices])
        return np.maximum(variances[::-1], 0), axes * signs[:, None]

    def whitening(self) -> np.ndarray:
        """Return a matrix that maps centred rows to uncorrelated columns with unit variance.

        It has fewer columns than the data if some are constant or linearly dependent.
        """
        variances, axes = self.principal_axes()
        has_variance = variances > _VARIANCE_EPSILON
        return (
            self.scale[:, None]
            * axes[has_variance].T
            / np.sqrt(variances[has_variance])
        )


@dataclass(frozen=True)
class LeastSquaresFit:
    """An ordinary least-squares fit. The arrays start with the intercept."""

    coefficients: np.ndarray
    std_errors: np.ndarray
    count: int
    r_squared: float


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target_col: str
) -> LeastSquaresFit | None:
    """Fit an OLS regression with an intercept and classical standard errors.

    Returns ``None`` if the target is constant, the terms are linearly dependent, or there are no
    residual degrees of freedom.
    """
    moments = Moments.of(df, [*features, target_col])
    x_moments = Moments(
        features, moments.count, moments.mean[:-1], moments.covariance[:-1, :-1]
    )
    xy_covariance = moments.covariance[:-1, -1]
    y_variance = moments.covariance[-1, -1]
    whitening = x_moments.whitening()
    residual_dof = moments.count - len(features) - 1
    if residual_dof < 1 or y_variance == 0 or whitening.shape[1] < len(features):
        return None

    precision = whitening @ whitening.T
    slopes = precision @ xy_covariance
    residual_variance = max(y_variance - slopes @ xy_covariance, 0.0)
    variance_factors = np.append(
        1 + x_moments.mean @ precision @ x_moments.mean, np.diag(precision)
    )
    return LeastSquaresFit(
        coefficients=np.append(moments.mean[-1] - slopes @ x_moments.mean, slopes),
        std_errors=np.sqrt(variance_factors * residual_variance / residual_dof),
        count=moments.count,
        r_squared=1 - residual_variance / y_variance,
    )
