"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a latent factor vector, and each pairwise interaction is the
inner product of two factor vectors. Summing all pairs takes one pass over a row's features, since::

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2
"""

import math
from dataclasses import dataclass

import numpy as np

from lakemart.llm.batches import lengths_to_offsets, expand_ranges

_BATCH_ROWS = 64
_MIN_STEPS = 300
_LEARNING_RATE = 0.2
_WEIGHT_DECAY = 1e-3
_FACTOR_DECAY = 1e-2

# Initial Adagrad accumulator value, which prevents an oversized first update for rare features.
_DAMPING = 1e-2


@dataclass(frozen=True)
class SparseRows:
    """Non-empty CSR rows. Row ``i`` starts at ``offsets[i]`` in ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = expand_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.features[entries], self.values[entries]
        )

    def sum_by_row(self, entries: np.ndarray) -> np.ndarray:
        """Sum per-entry scalars or vectors within each row."""
        return np.add.reduceat(entries, self.offsets[:-1])


@dataclass(frozen=True)
class FactorisationMachine:
    """Model with a bias and a ``parameters`` row per feature: linear weight, then factors."""

    bias: float
    parameters: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = rows.sum_by_row(terms)
        sum_squares = rows.sum_by_row(np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]))
        logits = (
            self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), terms, sums

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return mean log loss gradients with respect to the bias and each entry's parameters."""
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        lengths = np.diff(rows.offsets)
        grads = np.repeat(sums, lengths, axis=0) - terms
        grads[:, 0] = 1
        return errors.sum(), grads * (np.repeat(errors, lengths) * rows.values)[:, None]

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        features: int,
        rank: int,
        epochs: int,
        seed: int,
    ) -> "FactorisationMachine":
        """Minimise the log loss with Adagrad. With no training rows, the model predicts 0.5."""
        rng = np.random.default_rng(seed)
        bias = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        parameters = np.zeros((features, 1 + rank))
        seen_ids = np.unique(rows.features)
        parameters[seen_ids, 1:] = rng.normal(scale=0.02, size=(len(seen_ids), rank))
        decay = np.array([_WEIGHT_DECAY, *[_FACTOR_DECAY] * rank])
        bias_grad_sq_sum = _DAMPING
        grad_sq_sum = np.full_like(parameters, _DAMPING)

        num_batches = math.ceil(len(labels) / _BATCH_ROWS)
        for _ in range(
            max(epochs, math.ceil(_MIN_STEPS / num_batches)) if num_batches else 0
        ):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), num_batches
            ):
                batch = rows.take(batch_indices)
                bias_grad, grads = cls(bias, parameters).gradients(
                    batch, labels[batch_indices]
                )
                feature_ids, inverse = np.unique(batch.features, return_inverse=True)
                grad = np.column_stack(
                    [np.bincount(inverse, column) for column in grads.T]
                )
                grad += decay * parameters[feature_ids]
                grad_sq_sum[feature_ids] += grad**2
                bias_grad_sq_sum += bias_grad**2
                parameters[feature_ids] -= (
                    _LEARNING_RATE * grad / np.sqrt(grad_sq_sum[feature_ids])
                )
                bias -= _LEARNING_RATE * bias_grad / math.sqrt(bias_grad_sq_sum)
        return cls(float(bias), parameters)
