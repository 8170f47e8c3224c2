"""Check the analytic gradients of the BiLSTM and character CNN against finite differences."""

import numpy as np
import pytest

from bankfolio.llm.char_cnn import CharCNN, symbols, extract_windows
from bankfolio.llm.lstm import BiLSTM


def assert_gradients_match(network, inputs: tuple, labels: np.ndarray) -> None:
    rng = np.random.default_rng(0)
    weights = {name: rng.normal(value, 0.2) for name, value in network.weights.items()}

    def compute_loss(overrides: dict) -> float:
        logits = type(network)(weights | overrides)(*inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients = type(network)(weights).gradients(*inputs, labels)
    for name, value in weights.items():
        step = rng.normal(0, 1e-7, value.shape)
        loss_delta = (
            compute_loss({name: value + step}) - compute_loss({name: value - step})
        ) / 2
        assert (gradients[name] * step).sum() == pytest.approx(
            loss_delta, rel=1e-3, abs=0
        ), name


def test_lstm_gradients_on_variable_length_sequences():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 7, 1, 7])
    inputs = rng.normal(size=(18, 5))
    labels = rng.integers(2, size=18)
    assert_gradients_match(BiLSTM.initial(5, 4, rng), (inputs, lengths), labels)


def test_lstm_logits_use_bidirectional_context_within_sequence_only():
    rng = np.random.default_rng(2)
    lengths = np.array([2, 3])
    network = BiLSTM.initial(5, 4, rng)
    inputs = rng.normal(size=(5, 5))
    for position in (2, 4):
        perturbed = inputs.copy()
        perturbed[position] += 5
        changed = ~np.isclose(
            network(inputs, lengths), network(perturbed, lengths), atol=1e-9
        )
        assert changed.tolist() == [False, False, True, True, True]


def test_convolution_gradients():
    text = "some context, then a välue of 0123456789 that goes on " * 3
    inputs = symbols(extract_windows(text, 21, 150))
    network = CharCNN.initial(np.random.default_rng(3))
    assert_gradients_match(network, (inputs,), np.arange(len(inputs)) % 2)
