"""A second-order factorisation machine (Rendle, 2010) for binary classification.

Each feature has a linear weight and a latent vector, and a pairwise interaction is the dot product of two latent
vectors. The sum over all pairs is computed in linear time as (square of the sum - sum of the squares) / 2.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelfold.llm.batches import RaggedArray

_BATCH_SIZE = 32
_MIN_STEPS = 1500


class Examples(NamedTuple):
    """A sparse feature matrix: each row's distinct ``features`` and their ``values``."""

    features: RaggedArray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Examples:
        return Examples(
            self.features.take(rows),
            RaggedArray(self.values, self.features.offsets).take(rows).values,
        )


class FactorizationMachine:
    """Stores linear weights in column 0 of ``table`` and latent vectors in the rest. Predicts 0.5 until trained."""

    def __init__(self, num_features: int, rank: int):
        self.table = np.zeros((num_features, 1 + rank), np.float32)

    def probabilities(self, examples: Examples) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * self.log_odds(examples))

    def log_odds(self, examples: Examples) -> np.ndarray:
        return self._forward(examples)[0].astype(np.float64)

    def _forward(self, examples: Examples) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = (
            self.table.take(examples.features.values, axis=0) * examples.values[:, None]
        )
        sums = examples.features.sums(terms)
        sum_of_squares = examples.features.sums(
            np.einsum("nk,nk->n", terms[:, 1:], terms[:, 1:])
        )
        return (
            sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares),
            terms,
            sums,
        )

    def fit(
        self,
        examples: Examples,
        labels: np.ndarray,
        epochs: int = 4,
        lr: float = 0.1,
        weight_decay: float = 1e-3,
    ) -> None:
        """Minimise the logistic loss with Adagrad. Small datasets train for more than ``epochs`` so they converge."""
        if not len(labels):
            return
        rng = np.random.default_rng(0)
        seen_features = np.flatnonzero(np.bincount(examples.features.values))
        self.table[seen_features, 1:] = rng.normal(
            0, 0.01, (len(seen_features), self.table.shape[1] - 1)
        )
        squared_grad_sums = np.full_like(self.table, 0.1)
        num_batches = -(-len(labels) // _BATCH_SIZE)
        for _ in range(max(epochs, min(100, _MIN_STEPS // num_batches))):
            for rows in np.array_split(rng.permutation(len(labels)), num_batches):
                batch = examples.take(rows)
                log_odds, terms, sums = self._forward(batch)
                error = (0.5 + 0.5 * np.tanh(0.5 * log_odds) - labels[rows]).astype(
                    np.float32
                )
                entry_rows = batch.features.owners()
                entry_grads = sums[entry_rows] - terms
                entry_grads[:, 0] = 1
                entry_grads *= (error[entry_rows] * batch.values)[:, None]

                order = np.argsort(batch.features.values)
                sorted_features = batch.features.values[order]
                starts = np.flatnonzero(np.diff(sorted_features, prepend=-1))
                active_features = sorted_features[starts]
                gradient = (
                    np.add.reduceat(entry_grads[order], starts)
                    + weight_decay * self.table[active_features]
                )
                squared_grad_sums[active_features] += gradient * gradient
                self.table[active_features] -= (
                    lr * gradient / np.sqrt(squared_grad_sums[active_features])
                )
