"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the context word embeddings, each multiplied by a position-specific matrix.
An output's score is the dot product of its embedding and that vector, plus a bias and its log frequency.
The softmax is class-factored: it predicts a class of words with similar frequency, then a word in that class.
Exact normalization therefore takes two matrix products, each of size sqrt(vocabulary size).
"""

import math
from itertools import pairwise

import numpy as np

from skyledger.llm.batches import lengths_to_offsets, concat_ranges
from skyledger.llm.optimizers import Weights, scatter_add_rows, sigmoid

_TOKENS_PER_NOISE_SAMPLE = 32
_SAFE_EXPONENT = 60


class LogBilinear:
    """Log-bilinear model with softmax heads of `width` outputs: one per word class, then one over the classes."""

    def __init__(self, counts: np.ndarray, dimension: int, context: int, seed: int):
        """Initialize to the unigram model of the given word counts, which must be positive."""
        self.width = width = math.ceil(math.sqrt(len(counts)))
        counts_by_class = np.pad(
            counts.astype(np.float64), (0, width**2 - len(counts))
        ).reshape(width, width)
        head_counts = np.vstack([counts_by_class, counts_by_class.sum(axis=1)])
        priors = head_counts / np.maximum(head_counts.sum(axis=1, keepdims=True), 1)
        self._log_shares = np.log(np.maximum(priors, 1e-30)).astype(np.float32)
        self._noise_steps = (
            np.cumsum(priors, axis=1) + np.arange(width + 1)[:, None]
        ).ravel()
        rng = np.random.default_rng(seed)
        self.weights: Weights = {
            "words": rng.normal(0, 0.1, (len(counts), dimension)).astype(np.float32),
            "places": rng.normal(
                0, dimension**-0.5, (context, dimension, dimension)
            ).astype(np.float32),
            "choices": np.zeros((head_counts.size, dimension + 1), np.float32),
        }
        self._squares = {
            name: np.full_like(values, 10) for name, values in self.weights.items()
        }

    def state(self) -> np.ndarray:
        """Return the weights and Adagrad accumulators as one flat vector that can be averaged across models."""
        return np.concatenate([values.ravel() for values in self._arrays()])

    def restore(self, state: np.ndarray) -> None:
        arrays = self._arrays()
        for values, (start, stop) in zip(
            arrays, pairwise(lengths_to_offsets([values.size for values in arrays]))
        ):
            values[...] = state[start:stop].reshape(values.shape)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its column of `contexts`."""
        predicted = self._predict(self.weights["words"].take(contexts, axis=0))
        heads = self.weights["choices"].reshape(self.width + 1, self.width, -1).copy()
        heads[:, :, -1] += self._log_shares
        classes, indexes_in_class = np.divmod(targets, self.width)
        scores = heads[-1] @ predicted.T
        log_probs = _log_softmax_at(scores, classes)
        order = np.argsort(classes)
        predicted = predicted.take(order, axis=0)
        for class_id, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(classes)).tolist())
        ):
            np.matmul(
                heads[class_id], predicted[start:stop].T, out=scores[:, start:stop]
            )
        log_probs[order] += _log_softmax_at(scores, indexes_in_class[order])
        return log_probs

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        n_noise: int,
        lr: float,
        rng: np.random.Generator,
    ):
        """Take one Adagrad step on the NCE loss, with `n_noise` noise samples drawn from the unigram distribution."""
        order = np.argsort(targets)
        contexts = contexts.take(order, axis=1)
        targets = targets[order]
        embeddings = self.weights["words"].take(contexts, axis=0)
        predicted = self._predict(embeddings)
        labels = [targets // self.width + self.width**2, targets]
        grad_predicted, output_ids, grad_outputs = zip(
            *(self._contrast(predicted, ids, n_noise, rng) for ids in labels)
        )
        grad_predicted = sum(grad_predicted)[:, :-1]
        grad_embeddings = grad_predicted @ self.weights["places"].transpose(0, 2, 1)
        gradients = {
            "words": _sum_gradients_by_index(
                contexts.ravel(), np.concatenate(grad_embeddings)
            ),
            "places": (
                np.arange(len(embeddings)),
                embeddings.transpose(0, 2, 1) @ grad_predicted,
            ),
            "choices": _sum_gradients_by_index(
                np.concatenate(output_ids), np.concatenate(grad_outputs)
            ),
        }
        for name, (rows, gradient) in gradients.items():
            self._squares[name][rows] = sum_squares = (
                self._squares[name].take(rows, axis=0) + gradient**2
            )
            self.weights[name][rows] = self.weights[name].take(
                rows, axis=0
            ) - lr * gradient / np.sqrt(sum_squares)

    def _arrays(self) -> list[np.ndarray]:
        return [*self.weights.values(), *self._squares.values()]

    def _predict(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the predicted vectors, each with a 1 appended for the output bias term."""
        return np.pad(
            (embeddings @ self.weights["places"]).sum(axis=0),
            ((0, 0), (0, 1)),
            constant_values=1,
        )

    def _contrast(
        self,
        predicted: np.ndarray,
        targets: np.ndarray,
        n_noise: int,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the NCE loss gradient for `predicted`, the output ids used, and the gradients for their embeddings.

        `targets` must be sorted ascending. Small groups of tokens in the same head share noise samples, so noise
        scores can be computed as matrix products. The log frequency in a score cancels with the noise log probability.
        """
        table = self.weights["choices"]
        log_n_noise = math.log(n_noise)
        target_vectors = table.take(targets, axis=0)
        target_errors = (
            sigmoid(np.einsum("nd,nd->n", predicted, target_vectors) - log_n_noise)[
                :, None
            ]
            - 1
        )

        tokens_per_head = np.bincount(targets // self.width)
        n_groups = -(-tokens_per_head // _TOKENS_PER_NOISE_SAMPLE)
        slots = concat_ranges(
            lengths_to_offsets(n_groups)[:-1] * _TOKENS_PER_NOISE_SAMPLE,
            tokens_per_head,
        )
        grouped = np.zeros(
            (n_groups.sum(), _TOKENS_PER_NOISE_SAMPLE, table.shape[1]), np.float32
        )
        grouped.reshape(-1, table.shape[1])[slots] = predicted
        samples = np.repeat(np.arange(len(n_groups)), n_groups)[:, None] + rng.random(
            (len(grouped), n_noise)
        )
        noise_ids = np.minimum(
            np.searchsorted(self._noise_steps, samples, "right"), len(table) - 1
        )
        noise_vectors = table.take(noise_ids, axis=0)
        noise_errors = sigmoid(grouped @ noise_vectors.transpose(0, 2, 1) - log_n_noise)

        grad_predicted = target_errors * target_vectors + (
            noise_errors @ noise_vectors
        ).reshape(-1, table.shape[1]).take(slots, axis=0)
        grad_noise = (noise_errors.transpose(0, 2, 1) @ grouped).reshape(
            noise_ids.size, -1
        )
        return (
            grad_predicted,
            np.append(noise_ids, targets),
            np.concatenate([grad_noise, target_errors * predicted]),
        )


def _sum_gradients_by_index(
    indexes: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indexes and their summed gradients, for a sparse update of only those rows."""
    used = np.bincount(indexes) > 0
    return np.flatnonzero(used), scatter_add_rows(
        np.cumsum(used)[indexes] - 1, gradients, np.count_nonzero(used)
    )


def _log_softmax_at(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log softmax of each column at its target row. Overwrites `scores`."""
    target_scores = scores[targets, np.arange(len(targets))].astype(np.float64)
    # Training keeps scores near log probabilities, so they rarely need shifting to avoid overflow or underflow in exp.
    if scores.max() > _SAFE_EXPONENT or target_scores.min() < -_SAFE_EXPONENT:
        max_scores = scores.max(axis=0)
        scores -= max_scores
        target_scores -= max_scores
    return target_scores - np.log(np.exp(scores, out=scores).sum(axis=0))
