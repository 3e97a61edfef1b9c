"""Per-task ridge regressions: solve a block of users with the wine factors fixed, or vice versa.

A solution vector holds an id's bias followed by its latent factors.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Pairs per batch, chosen so that a batch's features fit in the CPU cache.
_PAIR_BATCH_SIZE = 1024


class Penalty(NamedTuple):
    """Ridge penalties for an id with n ratings: ``bias``, and ``factor + n * factor_per_rating`` on each factor."""

    bias: float
    factor: float
    factor_per_rating: float

    def of(self, n_ratings: np.ndarray, n_features: int) -> np.ndarray:
        """Return one row of penalty coefficients per id."""
        return np.where(
            np.arange(n_features) == 0,
            self.bias,
            self.factor + self.factor_per_rating * n_ratings[:, None],
        )

    def charge(self, n_ratings: np.ndarray, solutions: np.ndarray) -> np.ndarray:
        """Return the L2 regularization loss of each id's solution."""
        return np.sum(self.of(n_ratings, solutions.shape[1]) * solutions**2, axis=1)


class RegressionBlock:
    """Weighted regression data for one block. ``owners`` maps each pair to its index in the sorted ids, ``numbers``.

    ``fixed_indices`` maps each pair to its row in ``fixed_solutions``, the solutions of the side held fixed.
    """

    def __init__(
        self,
        pairs: Mapping[str, np.ndarray],
        fixed_solutions: np.ndarray,
        fixed_indices: np.ndarray,
    ):
        self.numbers, self.owners = np.unique(pairs["number"], return_inverse=True)
        self.n_ratings = np.bincount(self.owners, pairs["weight"])
        self._partner_solutions = fixed_solutions
        self._places = fixed_indices
        self._scale = np.sqrt(pairs["weight"]).astype(fixed_solutions.dtype)
        self._responses = (
            (pairs["target"] - fixed_solutions[fixed_indices, 0]) * self._scale
        ).astype(self._scale.dtype)

    def solve(self, penalty: Penalty) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's solution and weighted sum of squared errors. Ids are batched by pair count."""
        n_features = self._partner_solutions.shape[1]
        dtype = self._partner_solutions.dtype
        # Rescale the features so that every penalty coefficient is 1.
        feature_scales = penalty.of(self.n_ratings, n_features).astype(dtype) ** -0.5
        solutions = np.empty_like(feature_scales)
        residuals = self._responses.copy()
        pair_counts = np.bincount(self.owners)
        order = np.argsort(self.owners, kind="stable")
        starts = np.cumsum(pair_counts) - pair_counts
        for n_pairs in np.unique(pair_counts):
            id_indices = np.flatnonzero(pair_counts == n_pairs)
            batch_size = math.ceil(_PAIR_BATCH_SIZE / n_pairs)
            identity = np.eye(min(n_pairs, n_features), dtype=dtype)
            for batch in np.split(
                id_indices, range(batch_size, len(id_indices), batch_size)
            ):
                rows = order[starts[batch, None] + np.arange(n_pairs)]
                features = self._features(rows)
                y = self._responses[rows, None]
                x = features * feature_scales[batch, None]
                xt = x.swapaxes(1, 2)
                if n_pairs < n_features:
                    # Most ids have far fewer ratings than factors, which makes the dual system much smaller.
                    scaled_solutions = xt @ np.linalg.solve(x @ xt + identity, y)
                else:
                    scaled_solutions = np.linalg.solve(xt @ x + identity, xt @ y)
                solutions[batch] = scaled_solutions[..., 0] * feature_scales[batch]
                residuals[rows] -= np.einsum("ijk,ik->ij", features, solutions[batch])
        return solutions, np.bincount(self.owners, residuals**2)

    def terms(self, id_index: int) -> np.ndarray:
        """Return one id's partial normal equations: the flattened Gram matrix of [X y], then its rating count."""
        rows = np.flatnonzero(self.owners == id_index)
        augmented = np.column_stack(
            [self._features(rows), self._responses[rows]]
        ).astype(np.float64)
        return np.append(augmented.T @ augmented, self.n_ratings[id_index])

    def _features(self, rows: np.ndarray) -> np.ndarray:
        features = self._partner_solutions.take(self._places[rows], axis=0)
        features[..., 0] = 1
        features *= self._scale[rows, None]
        return features


def solve_normal_equations(
    terms: np.ndarray, penalty: Penalty
) -> tuple[np.ndarray, float, float]:
    """Return an id's solution, squared error and regularization loss from its ``terms`` summed over all blocks."""
    n_features = math.isqrt(len(terms) - 1) - 1
    n_ratings = terms[-1:]
    gram = terms[:-1].reshape(n_features + 1, n_features + 1)
    solution = np.linalg.solve(
        gram[:-1, :-1] + np.diag(penalty.of(n_ratings, n_features)[0]), gram[:-1, -1]
    )
    residual_coefs = np.append(solution, -1)
    return (
        solution,
        residual_coefs @ gram @ residual_coefs,
        penalty.charge(n_ratings, solution[None])[0],
    )
