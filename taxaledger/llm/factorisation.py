"""A factorisation machine (Rendle, 2010) for binary classification on sparse features.

Each feature has a linear weight and a short vector of latent factors, and a pairwise interaction is
the dot product of two such vectors. The sum over all pairs equals half the difference between the
square of the sum and the sum of the squares, so scoring a row is linear in its number of features.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from taxaledger.llm.arrays import lengths_to_offsets, ranges, row_sums
from taxaledger.llm.optimisers import sigmoid

_BATCH_ROWS = 32
# Small training sets run extra epochs to reach this many gradient updates.
_MIN_UPDATES = 400


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row `i` has feature ids `numbers[offsets[i] : offsets[i + 1]]` and matching `values`."""

    numbers: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.numbers[positions], self.values[positions], lengths_to_offsets(lengths)
        )


@dataclass
class FactorisationMachine:
    """A `bias` and a parameter `table` with one column per feature: its weight, then its latent factors."""

    table: np.ndarray
    bias: float = 0.0

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        num_features: int,
        rank: int = 8,
        epochs: int = 4,
        learning_rate: float = 0.1,
        l2_penalty: float = 1e-4,
    ) -> FactorisationMachine:
        """Minimise the weighted logistic loss with L2 regularisation, using mini-batch Adagrad."""
        rng = np.random.default_rng(0)
        model = cls(rng.standard_normal((1 + rank, num_features), np.float32) * 0.01)
        model.table[0] = 0
        if not len(labels):
            return cls(np.zeros_like(model.table))
        grad_sq_sum = np.full_like(model.table, 1e-2)
        bias_grad_sq_sum = 1e-2
        num_batches = math.ceil(len(labels) / _BATCH_ROWS)
        scaled_weights = sample_weights / sample_weights.mean() / _BATCH_ROWS
        for _ in range(max(epochs, math.ceil(_MIN_UPDATES / num_batches))):
            for indices in np.array_split(rng.permutation(len(labels)), num_batches):
                batch = rows.take(indices)
                errors = (
                    sigmoid(model.margins(batch)) - labels[indices]
                ) * scaled_weights[indices]
                feature_ids, gradient = model.gradient(batch, errors)
                gradient += l2_penalty * model.table[:, feature_ids]
                grad_sq_sum[:, feature_ids] += gradient**2
                model.table[:, feature_ids] -= (
                    learning_rate * gradient / np.sqrt(grad_sq_sum[:, feature_ids])
                )
                bias_grad_sq_sum += errors.sum() ** 2
                model.bias -= learning_rate * errors.sum() / math.sqrt(bias_grad_sq_sum)
        return model

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of each row."""
        terms = self.table.take(rows.numbers, 1) * rows.values
        sums = row_sums(terms, rows.offsets, np.float64)
        sum_of_squares = row_sums((terms[1:] ** 2).sum(0), rows.offsets, np.float64)
        return self.bias + sums[0] + ((sums[1:] ** 2).sum(0) - sum_of_squares) / 2

    def gradient(
        self, rows: SparseRows, errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active feature ids and the gradient of `errors @ margins` for their table columns."""
        lengths = np.diff(rows.offsets)
        terms = self.table.take(rows.numbers, 1) * rows.values
        grads = np.repeat(row_sums(terms, rows.offsets), lengths, axis=1) - terms
        grads[0] = 1
        grads *= rows.values * np.repeat(errors, lengths)
        feature_ids, inverse = np.unique(rows.numbers, return_inverse=True)
        return feature_ids, np.array(
            [np.bincount(inverse, grad, len(feature_ids)) for grad in grads]
        )
