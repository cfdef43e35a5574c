"""Check analytic gradients against finite differences."""

from collections.abc import Callable

import numpy as np
import pytest

from skyledger.llm import byte_gru, char_cnn
from skyledger.llm.optimizers import Weights


def to_float64(weights: Weights) -> Weights:
    return {name: values.astype(np.float64) for name, values in weights.items()}


def assert_gradients(
    loss_fn: Callable[[Weights], float], weights: Weights, gradients: Weights
) -> None:
    rng = np.random.default_rng(1)
    for name, values in weights.items():
        step = 1e-7 * rng.normal(size=values.shape)
        loss_delta = loss_fn(weights | {name: values + step}) - loss_fn(
            weights | {name: values - step}
        )
        assert (2 * step * gradients[name]).sum() == pytest.approx(
            loss_delta, rel=1e-4
        ), name


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    weights = to_float64(byte_gru.init_weights(4, 3, rng))
    byte_ids = rng.integers(0, 256, (9, 5))
    labels = np.arange(5) % 3
    loss_weights = rng.random((9, 5))

    def compute_loss(params: Weights) -> float:
        return -(
            np.log(byte_gru.probabilities(params, byte_ids)[labels, :, np.arange(5)]).T
            * loss_weights
        ).sum()

    assert_gradients(
        compute_loss,
        weights,
        byte_gru.compute_gradients(weights, byte_ids, labels, loss_weights),
    )


def test_cnn_gradients_match_finite_differences():
    weights = to_float64(char_cnn.initial_weights(np.random.default_rng(3)))
    examples = [("é =", "aaaaaaaaB1", ";"), ("", "", ""), ("x", "word", "")]
    labels = np.array([1, 0, 0])

    def compute_loss(params: Weights) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * char_cnn.scores(params, examples)
        ).mean()

    assert_gradients(
        compute_loss, weights, char_cnn.gradients(weights, examples, labels)
    )
