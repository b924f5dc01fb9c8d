"""Solve for least-squares coefficients from the moments aggregated by Spark.

Matrix sizes here depend on the number of features, not the number of rows. Calendar features are often constant or
collinear, so the solver returns the minimum-norm solution. MLlib's solver doesn't: on a singular design matrix it
falls back to an iterative method, which makes its predictions for an unseen city or month arbitrary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# Directions with less than this fraction of the feature variance are treated as rounding error.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (centred cross products), with features ordered before labels."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_columns(cls, columns: Sequence[Mapping]) -> Moments:
        """Build from one group's `hourcast.models.linear.moments` result. Constant columns have no rounding error."""
        n = int(columns[0]["n"])
        has_variance = np.array([column["low"] < column["high"] for column in columns])
        mean = np.where(
            has_variance,
            [column["mean"] for column in columns],
            [column["low"] for column in columns],
        )
        covariance = np.empty((len(columns), len(columns)))
        for index, column in enumerate(columns):
            paired_indices = (index + np.arange(len(column["covariances"]))) % len(
                columns
            )
            covariance[index, paired_indices] = covariance[paired_indices, index] = (
                column["covariances"]
            )
        return cls(n, mean, n * covariance * np.outer(has_variance, has_variance))

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        between = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n, self.mean + delta * (other.n / n), self.scatter + other.scatter + between
        )

    def about_zero(self) -> np.ndarray:
        """Return the uncentred cross products."""
        return self.scatter + self.n * np.outer(self.mean, self.mean)


def solve(moments: Moments, num_features: int) -> np.ndarray:
    """Return one row of coefficients per label: the intercept, then the weights of the first `num_features` columns."""
    slopes = _min_norm_slopes(
        moments.scatter, moments.scatter, np.zeros_like(moments.scatter), num_features
    )
    return _with_intercept(slopes, moments.mean)


def solve_with_offsets(
    moments: Moments, within: np.ndarray, group_moments: Moments, num_features: int
) -> np.ndarray:
    """Like `solve`, for a model that also has one offset (fixed effect) per group.

    The offsets absorb all between-group variation, so the slopes are determined by `within`, the within-group scatter
    matrix (the Frisch-Waugh-Lovell theorem). `group_moments` holds the moments of the group means, with each group
    counted once. The intercept is chosen so that the offsets sum to zero.
    """
    slopes = _min_norm_slopes(
        within, moments.scatter, group_moments.scatter, num_features
    )
    return _with_intercept(slopes, group_moments.mean)


def _with_intercept(slopes: np.ndarray, mean: np.ndarray) -> np.ndarray:
    num_features = len(slopes)
    return np.column_stack(
        [mean[num_features:] - mean[:num_features] @ slopes, slopes.T]
    )


def _min_norm_slopes(
    scatter: np.ndarray,
    total_scatter: np.ndarray,
    offset_scatter: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Return the least-squares slopes for `scatter` that have the smallest sum of squared slopes and offsets."""
    slopes = np.zeros((num_features, len(scatter) - num_features))
    active = np.flatnonzero(np.diag(total_scatter)[:num_features] > 0)
    active_block = np.ix_(active, active)

    # Determine the rank on standardised features so that it doesn't depend on their units.
    scale = np.sqrt(np.diag(total_scatter)[active])
    eigvals, eigvecs = np.linalg.eigh(scatter[active_block] / np.outer(scale, scale))
    eigvecs = eigvecs / scale[:, None]
    nonzero = eigvals > _RANK_TOLERANCE
    solution = (
        (eigvecs[:, nonzero] / eigvals[nonzero])
        @ eigvecs[:, nonzero].T
        @ scatter[active, num_features:]
    )

    null_basis = np.linalg.qr(eigvecs[:, ~nonzero])[0]
    penalty = np.eye(len(active)) + offset_scatter[active_block]
    slopes[active] = solution + null_basis @ np.linalg.solve(
        null_basis.T @ penalty @ null_basis,
        null_basis.T @ (offset_scatter[active, num_features:] - penalty @ solution),
    )
    return slopes
