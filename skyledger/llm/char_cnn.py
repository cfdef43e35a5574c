"""A character-level CNN (Kim, 2014) that classifies a text span given its context.

Variable-length examples are concatenated into one symbol array. The convolution runs over the whole
array, and its activations are max-pooled and mean-pooled per example.
"""

from collections.abc import Sequence

import numpy as np

from skyledger.llm.batches import lengths_to_offsets, concat_ranges
from skyledger.llm.optimizers import Weights, scatter_add_rows, sigmoid

# (left context, value to classify, right context)
Example = tuple[str, str, str]

_KERNEL_SIZE = 5
_EMBEDDING, _FILTERS, _HIDDEN = 12, 32, 16
_VALUE_SYMBOL_OFFSET = 128


def initial_weights(rng: np.random.Generator) -> Weights:
    weights = {
        "symbols": rng.normal(0, 0.5, (2 * _VALUE_SYMBOL_OFFSET, _EMBEDDING)),
        "filters": rng.normal(
            0,
            (_KERNEL_SIZE * _EMBEDDING) ** -0.5,
            (_KERNEL_SIZE * _EMBEDDING, _FILTERS),
        ),
        "hidden": rng.normal(0, _FILTERS**-0.5, (2 * _FILTERS, _HIDDEN)),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": rng.normal(0, _HIDDEN**-0.5, _HIDDEN),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def scores(weights: Weights, examples: Sequence[Example]) -> np.ndarray:
    """Return the logit of each example, which is independent of the rest of the batch."""
    return _ForwardPass(weights, examples).scores


def gradients(
    weights: Weights, examples: Sequence[Example], labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss."""
    forward = _ForwardPass(weights, examples)
    grad_logits = (sigmoid(forward.scores) - labels) / len(labels)
    grad_hidden = grad_logits[:, None] * weights["output"] * (1 - forward.hidden**2)
    grad_max, grad_mean = np.hsplit(grad_hidden @ weights["hidden"].T, 2)
    example_indices = np.repeat(np.arange(len(labels)), forward.lengths)
    is_max = forward.responses == forward.peaks[example_indices]
    grad_max = grad_max / np.add.reduceat(is_max, forward.starts, dtype=grad_max.dtype)
    grad_mean = grad_mean / forward.lengths[:, None].astype(grad_mean.dtype)
    grad_conv = (is_max * grad_max[example_indices] + grad_mean[example_indices]) * (
        forward.responses > 0
    )
    grad_embedded = (grad_conv @ weights["filters"].T).reshape(-1, _EMBEDDING)
    return {
        "symbols": scatter_add_rows(
            forward.windows.ravel(), grad_embedded, len(weights["symbols"])
        ),
        "filters": forward.embedded.T @ grad_conv,
        "hidden": forward.pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ forward.hidden,
    }


class _ForwardPass:
    """Activations of every layer for a batch of examples."""

    def __init__(self, weights: Weights, examples: Sequence[Example]):
        self.windows, self.lengths = _encode_windows(examples)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.embedded = (
            weights["symbols"].take(self.windows, axis=0).reshape(len(self.windows), -1)
        )
        self.responses = np.maximum(self.embedded @ weights["filters"], 0)
        self.peaks = np.maximum.reduceat(self.responses, self.starts)
        means = np.add.reduceat(self.responses, self.starts) / self.lengths[
            :, None
        ].astype(self.peaks.dtype)
        self.pooled = np.hstack([self.peaks, means])
        self.hidden = np.tanh(self.pooled @ weights["hidden"] + weights["hidden_bias"])
        self.scores = self.hidden @ weights["output"]


def _encode_windows(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols in each convolution window and the number of windows per example.

    Symbols are ASCII codes (`?` for non-ASCII), shifted by `_VALUE_SYMBOL_OFFSET` within the value to classify.
    """
    padding = "\0" * (_KERNEL_SIZE - 1)
    text = padding + "".join(
        before + value + after + padding for before, value, after in examples
    )
    symbols = np.frombuffer(text.encode("ascii", "replace"), np.uint8).astype(np.intp)
    sizes = np.array([[len(part) for part in example] for example in examples])
    lengths = sizes.sum(axis=1) + len(padding)
    symbols[
        concat_ranges(
            lengths_to_offsets(lengths)[:-1] + len(padding) + sizes[:, 0], sizes[:, 1]
        )
    ] += _VALUE_SYMBOL_OFFSET
    return np.lib.stride_tricks.sliding_window_view(symbols, _KERNEL_SIZE), lengths
