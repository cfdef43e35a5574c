"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Inputs have shape (position, sequence). GRU weights are indexed by direction on the first axis and,
where applicable, by gate on the second: update, reset, candidate.
"""

import numpy as np

from skyledger.llm.optimizers import Weights, scatter_add_rows

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(hidden_size: int, n_labels: int, rng: np.random.Generator) -> Weights:
    weights = {
        "input": rng.normal(0, 0.2, (2, 3, 256, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        ),
        "output": rng.normal(0, 1 / np.sqrt(hidden_size), (2, n_labels, hidden_size)),
        "bias": np.zeros((n_labels, 1)),
    }
    # Vary the update gate bias so some units capture local spelling and others accumulate long-range evidence.
    weights["input"][:, 0] += np.linspace(-0.5, 2, hidden_size)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return per-byte label probabilities with shape (label, position, sequence)."""
    states = [
        _forward_pass(weights, direction, symbols[order])[order]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    return _softmax(weights, states)


def compute_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
) -> Weights:
    """Compute cross-entropy gradients against each sequence's label, weighting each byte by `loss_weights`."""
    caches = [[], []]
    states = [
        _forward_pass(weights, direction, symbols[order], caches[direction])[order]
        for direction, order in enumerate(_DIRECTIONS)
    ]
    grad_logits = _softmax(weights, states)
    grad_logits[labels, :, np.arange(len(labels))] -= 1
    grad_logits *= loss_weights
    direction_grads = [
        _backward_pass(
            weights,
            direction,
            symbols[order],
            caches[direction],
            np.tensordot(grad_logits, output, (0, 0))[order],
        )
        for direction, (order, output) in enumerate(zip(_DIRECTIONS, weights["output"]))
    ]
    return {
        "input": np.stack([grad_input for grad_input, _ in direction_grads]),
        "recurrent": np.stack(
            [grad_recurrent for _, grad_recurrent in direction_grads]
        ),
        "output": np.stack([np.tensordot(grad_logits, state, 2) for state in states]),
        "bias": grad_logits.sum(axis=(1, 2))[:, None],
    }


def _softmax(weights: Weights, states: list[np.ndarray]) -> np.ndarray:
    forward, backward = (
        output @ state.transpose(0, 2, 1)
        for output, state in zip(weights["output"], states)
    )
    logits = forward + backward + weights["bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).transpose(1, 0, 2)


def _forward_pass(
    weights: Weights, direction: int, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the hidden state at each position. Gates use (1 + tanh) / 2, a sigmoid that is faster in NumPy."""
    embeddings = weights["input"][direction]
    recurrent = weights["recurrent"][direction]
    states = np.empty((*symbols.shape, embeddings.shape[-1]), embeddings.dtype)
    prev_state = np.zeros_like(states[0])
    for symbol, state in zip(symbols.astype(np.intp), states):
        input_proj = embeddings.take(symbol, axis=1, mode="clip")
        hidden_proj = prev_state @ recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(prev_state, candidate, out=state)
        state *= gates[0]
        state += candidate
        if cache is not None:
            cache.append((prev_state, *input_proj, hidden_proj[2]))
        prev_state = state
    return states


def _backward_pass(
    weights: Weights,
    direction: int,
    symbols: np.ndarray,
    cache: list,
    grad_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one direction's input and recurrent weight gradients using backpropagation through time."""
    prev_states, update, reset, candidate, hidden_proj = (
        np.stack(values) for values in zip(*cache)
    )
    d_candidate = (1 - update) * (1 - candidate**2)
    d_update = (prev_states - candidate) * 2 * update * (1 - update)
    d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
    d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)
    recurrent_t = weights["recurrent"][direction].transpose(0, 2, 1).copy()
    total_grads = np.empty_like(prev_states)
    grad_next = 0
    for position in reversed(range(len(symbols))):
        grad = total_grads[position] = grad_states[position] + grad_next
        grad_next = grad * update[position] + (
            (grad * d_hidden_proj[position]) @ recurrent_t
        ).sum(axis=0)
    hidden_size = total_grads.shape[-1]
    grad_input = [
        scatter_add_rows(
            symbols.ravel(), (total_grads * derivative).reshape(-1, hidden_size), 256
        )
        for derivative in (d_update, d_reset, d_candidate)
    ]
    grad_recurrent = [
        np.tensordot(
            prev_states, total_grads * d_hidden_proj[:, gate], ((0, 1), (0, 1))
        )
        for gate in range(3)
    ]
    return np.stack(grad_input), np.stack(grad_recurrent)
