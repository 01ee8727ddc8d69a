"""A second-order factorization machine for binary classification (Rendle, 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from blockflow.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums

_BATCH_SIZE = 32


class SparseRows(NamedTuple):
    """A CSR matrix: row `r` spans `offsets[r]:offsets[r + 1]` in `features` and `values`."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        indices = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            self.features[indices], self.values[indices], sizes_to_offsets(sizes)
        )


@dataclass
class FactorizationMachine:
    """A linear model plus pairwise feature interactions given by dot products of latent factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        *,
        rank: int,
        steps: int,
        learning_rate: float,
        penalty: float,
        seed: int,
    ) -> "FactorizationMachine":
        """Minimize log loss with mini-batch SGD. With no training rows, the model predicts 0.5."""
        rng = np.random.default_rng(seed)
        init_std = 0.01 if len(labels) else 0.0
        factors = rng.normal(0, init_std, (n_features, rank)).astype(np.float32)
        model = cls(0.0, np.zeros(n_features, np.float32), factors)
        if len(labels):
            for lr in np.linspace(learning_rate, 0, steps, endpoint=False).tolist():
                batch = rng.integers(len(labels), size=_BATCH_SIZE)
                model._step(rows.take(batch), labels[batch], lr / _BATCH_SIZE, penalty)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score rows in linear time, computing interactions as (sum² - sum of squares) / 2."""
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = segment_sums(terms, rows.offsets)
        squares = np.einsum("ij,ij->i", terms, terms)
        unary_terms = self.weights[rows.features] * rows.values - squares / 2
        logits = (
            self.bias
            + segment_sums(unary_terms, rows.offsets)
            + (sums * sums).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums

    def _step(
        self, rows: SparseRows, labels: np.ndarray, lr: float, penalty: float
    ) -> None:
        probabilities, terms, sums = self._forward(rows)
        errors = (probabilities - labels).astype(np.float32)
        sizes = np.diff(rows.offsets)
        loss_grads = np.repeat(errors, sizes) * rows.values
        other_term_sums = np.repeat(sums, sizes, axis=0) - terms
        weight_grads = loss_grads + penalty * self.weights[rows.features]
        factor_grads = (
            loss_grads[:, None] * other_term_sums
            + penalty * self.factors[rows.features]
        )
        rank = self.factors.shape[1]
        flat_indices = rows.features[:, None] * rank + np.arange(rank)
        self.bias -= lr * float(errors.sum())
        np.subtract.at(self.weights, rows.features, lr * weight_grads)
        np.subtract.at(
            self.factors.ravel(), flat_indices.ravel(), lr * factor_grads.ravel()
        )
