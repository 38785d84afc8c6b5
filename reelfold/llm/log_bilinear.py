"""A log-bilinear model that predicts the next symbol from the previous two, with distributed training.

The model (Mnih and Hinton, 2007) predicts a vector as a linear function of the context embeddings, and scores each
symbol by the dot product of its target embedding with that vector. Training uses noise-contrastive estimation (NCE;
Mnih and Teh, 2012) to avoid the full softmax. Scoring computes it, so the probabilities are exactly normalized.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelfold.llm.batches import RaggedArray, map_batches, to_numpy

NOISE_SAMPLES = 16
# Number of examples that share noise samples, so that the noise terms can be computed as small matrix products.
_NOISE_SHARING_FACTOR = 32
_FIRST_BATCH, _LARGEST_BATCH = 256, 8192
_CONTEXTS_PER_PRODUCT = 256
_WEIGHTS_PER_BLOCK = 512
_BLOCKS_SCHEMA = "block int, examples double, weights array<double>"


class LogBilinear:
    """A log-bilinear model. The unigram ``prior`` is both the noise distribution and the untrained prediction."""

    def __init__(self, prior: np.ndarray, dimensions: int):
        self.prior = prior
        self.symbols = len(prior)
        self.dimensions = dimensions
        self.weights = np.zeros(sum(map(np.prod, self._shapes())), np.float32)
        context, projection, _, _ = self._views(self.weights)
        context[:] = np.random.default_rng(0).normal(0, 0.1, context.shape)
        projection[:] = np.eye(dimensions)

    def _shapes(self) -> list[tuple[int, ...]]:
        """Return the shapes of context embeddings (plus BOS), per-position projections, target embeddings and biases."""
        n_symbols = self.symbols
        dimensions = self.dimensions
        return [
            (n_symbols + 1, dimensions),
            (2, dimensions, dimensions),
            (n_symbols, dimensions),
            (n_symbols,),
        ]

    def _views(self, flat: np.ndarray) -> list[np.ndarray]:
        parts = np.split(flat, np.cumsum([*map(np.prod, self._shapes())])[:-1])
        return [
            part.reshape(shape)
            for part, shape in zip(parts, self._shapes(), strict=True)
        ]

    def contexts(self, sequences: RaggedArray) -> np.ndarray:
        """Return the symbols at lag 1 and lag 2 for each position, padding the start of each sequence with BOS."""
        contexts = np.stack(
            [np.roll(sequences.values, 1), np.roll(sequences.values, 2)]
        )
        starts = sequences.offsets[:-1]
        contexts[:, starts[sequences.sizes > 0]] = contexts[
            1, starts[sequences.sizes > 1] + 1
        ] = self.symbols
        return contexts

    def _predict(self, contexts: np.ndarray) -> np.ndarray:
        context, projection, _, _ = self._views(self.weights)
        lag1, lag2 = context @ projection
        return lag1.take(contexts[0], axis=0) + lag2.take(contexts[1], axis=0)

    def scorer(self) -> Callable[[RaggedArray], np.ndarray]:
        """Return a function that computes each symbol's natural log-probability, caching normalizers per context."""
        _, _, target, bias = self._views(self.weights)
        bias = bias + np.log(self.prior).astype(np.float32)
        log_normalizers = np.full((self.symbols + 1) ** 2, np.nan, np.float32)

        def compute_log_probs(sequences: RaggedArray) -> np.ndarray:
            contexts = self.contexts(sequences)
            context_ids = (
                contexts[0].astype(np.int64) * (self.symbols + 1) + contexts[1]
            )
            uncached_ids = np.flatnonzero(
                np.bincount(context_ids[np.isnan(log_normalizers[context_ids])])
            )
            for start in range(0, len(uncached_ids), _CONTEXTS_PER_PRODUCT):
                chunk = uncached_ids[start : start + _CONTEXTS_PER_PRODUCT]
                logits = self._predict(np.divmod(chunk, self.symbols + 1)) @ target.T
                logits += bias
                max_logits = logits.max(axis=1)
                logits -= max_logits[:, None]
                log_normalizers[chunk] = max_logits + np.log(
                    np.exp(logits, out=logits).sum(axis=1)
                )
            log_probs = (bias[sequences.values] - log_normalizers[context_ids]).astype(
                np.float64
            )
            for start in range(0, len(log_probs), _LARGEST_BATCH):
                batch = slice(start, start + _LARGEST_BATCH)
                log_probs[batch] += np.einsum(
                    "nd,nd->n",
                    self._predict(contexts[:, batch]),
                    target[sequences.values[batch]],
                )
            return log_probs

        return compute_log_probs

    def train(self, chunks: Iterable[RaggedArray], lr: float, seed: int) -> int:
        """Run one Adagrad epoch with an increasing batch size, and return the number of examples processed."""
        rng = np.random.default_rng(seed)
        grad_sq_sum = np.ones_like(self.weights)
        noise_cdf = np.cumsum(self.prior)[:-1]
        n_examples = 0
        for sequences in chunks:
            examples = np.vstack([sequences.values, self.contexts(sequences)])
            order = rng.permutation(examples.shape[1])
            examples = examples[
                :,
                np.resize(
                    order,
                    -(-len(order) // _NOISE_SHARING_FACTOR) * _NOISE_SHARING_FACTOR,
                ),
            ]
            while examples.size:
                batch_size = (
                    min(_FIRST_BATCH + n_examples // 200, _LARGEST_BATCH)
                    // _NOISE_SHARING_FACTOR
                    * _NOISE_SHARING_FACTOR
                )
                batch = examples[:, :batch_size]
                examples = examples[:, batch_size:]
                noise = np.searchsorted(
                    noise_cdf,
                    rng.random(
                        (batch.shape[1] // _NOISE_SHARING_FACTOR, NOISE_SAMPLES)
                    ),
                )
                gradient = self.gradient(batch[1:], batch[0], noise)
                grad_sq_sum += gradient * gradient
                self.weights += lr * gradient / np.sqrt(grad_sq_sum)
                n_examples += batch.shape[1]
        return n_examples

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE log-likelihood gradient for classifying ``symbols`` against their group's shared ``noise``.

        Biases are relative to the noise distribution, so its logarithm cancels out of the log-odds.
        """
        context, projection, target, bias = self._views(self.weights)
        logit_bias = bias - np.float32(np.log(noise.shape[1]))
        predicted = self._predict(contexts)
        positives = target.take(symbols, axis=0)
        negatives = target.take(noise, axis=0)
        grouped = predicted.reshape(len(noise), -1, self.dimensions)
        pos_error = sigmoid(
            -np.einsum("nd,nd->n", predicted, positives) - logit_bias[symbols]
        )[:, None]
        neg_error = sigmoid(
            grouped @ negatives.transpose(0, 2, 1) + logit_bias[noise][:, None]
        )

        gradient = np.empty_like(self.weights)
        grad_context, grad_projection, grad_target, grad_bias = self._views(gradient)
        grad_target[:] = _sum_rows(symbols, pos_error * predicted, self.symbols)
        grad_target -= _sum_rows(
            noise, neg_error.transpose(0, 2, 1) @ grouped, self.symbols
        )
        grad_bias[:] = np.bincount(symbols, pos_error.ravel(), self.symbols)
        grad_bias -= np.bincount(
            noise.ravel(), neg_error.sum(axis=1).ravel(), self.symbols
        )
        grad_predicted = pos_error * positives - (neg_error @ negatives).reshape(
            predicted.shape
        )
        grad_by_position = np.stack(
            [_sum_rows(lagged, grad_predicted, self.symbols + 1) for lagged in contexts]
        )
        grad_context[:] = (grad_by_position @ projection.transpose(0, 2, 1)).sum(axis=0)
        grad_projection[:] = context.T @ grad_by_position
        return gradient


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_rows(index: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    width = rows.shape[-1]
    totals = np.zeros(count * width, rows.dtype)
    np.add.at(
        totals, (index.reshape(-1, 1) * width + np.arange(width)).ravel(), rows.ravel()
    )
    return totals.reshape(count, width)


def train_and_average(
    model: LogBilinear,
    texts: DataFrame,
    encode: Callable[[Iterator[pa.RecordBatch]], Iterable[RaggedArray]],
    lr: float,
) -> LogBilinear:
    """Train a copy of ``model`` on each partition, and return their average weighted by example count.

    Weights are summed block by block on the executors, so only one model is collected to the driver.
    """
    split_points = range(_WEIGHTS_PER_BLOCK, len(model.weights), _WEIGHTS_PER_BLOCK)

    def to_record_batch(blocks: dict[int, tuple[float, np.ndarray]]) -> pa.RecordBatch:
        n_examples, weights = zip(*blocks.values(), strict=True)
        return pa.record_batch(
            {
                "block": pa.array([*blocks], pa.int32()),
                "examples": n_examples,
                "weights": weights,
            }
        )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = copy.deepcopy(model)
        if n_examples := float(
            local_model.train(encode(batches), lr, seed=TaskContext.get().partitionId())
        ):
            parts = np.split(
                local_model.weights.astype(np.float64) * n_examples, split_points
            )
            yield to_record_batch(
                {block: (n_examples, part) for block, part in enumerate(parts)}
            )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[float, np.ndarray]] = {}
        for batch in batches:
            for block, n_examples, weights in zip(
                *map(to_numpy, batch.columns), strict=True
            ):
                acc = totals.get(block, (0.0, 0.0))
                totals[block] = (acc[0] + n_examples, acc[1] + weights)
        if totals:
            yield to_record_batch(totals)

    totals = map_batches(
        map_batches(texts, train_partition, _BLOCKS_SCHEMA).repartition("block"),
        sum_blocks,
        _BLOCKS_SCHEMA,
    ).collect()
    averaged_model = copy.copy(model)
    if totals:
        parts = [np.array(row.weights) / row.examples for row in sorted(totals)]
        averaged_model.weights = np.concatenate(parts).astype(np.float32)
    return averaged_model
