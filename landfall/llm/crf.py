"""A linear-chain conditional random field (CRF) with binary labels."""

from dataclasses import dataclass

import numpy as np

from landfall.llm.viterbi import viterbi_decode

_STEPS = 200
_LEARNING_RATE = 0.1
_L2_PENALTY = 1e-3


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def forward_backward(
    emissions: np.ndarray, switch_cost: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on equal-length sequences, given the log odds of label 1 with shape (steps, sequences).

    Returns the marginal probability of label 1 at each step, and of a label change between each pair of adjacent steps.
    """

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds, -switch_cost) - np.logaddexp(
            log_odds - switch_cost, 0
        )

    forward = emissions.copy()
    backward = emissions.copy()
    for step in range(1, len(emissions)):
        forward[step] += compute_message(forward[step - 1])
        backward[-step - 1] += compute_message(backward[-step])
    before, after = forward[:-1], backward[1:]
    switch_log_odds = (
        np.logaddexp(before, after) - switch_cost - np.logaddexp(before + after, 0)
    )
    return _sigmoid(forward + backward - emissions), _sigmoid(switch_log_odds)


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores ``features @ weights + bias`` per item with label 1, minus ``switch_cost`` per label change."""

    weights: np.ndarray
    bias: float
    switch_cost: float

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for the sequences delimited by ``offsets``. Ties resolve to label 1."""
        emissions = features @ self.weights + self.bias
        scores = np.stack([emissions, np.zeros(len(emissions))], axis=1)
        return (
            viterbi_decode(scores, np.arange(len(scores)), offsets, self.switch_cost)
            == 0
        )


def fit_crf(features: np.ndarray, labels: np.ndarray) -> LinearChainCRF:
    """Maximize the conditional likelihood of ``labels`` (steps, sequences) using Adam with light L2 regularization."""
    mean = features.mean(axis=(0, 1))
    std = np.maximum(features.std(axis=(0, 1)), 0.1)
    scaled = np.dstack([(features - mean) / std, np.ones(labels.shape)])
    n_switches = np.count_nonzero(labels[1:] != labels[:-1])
    parameters, first_moment, second_moment = np.zeros((3, scaled.shape[2] + 1))
    for step in range(1, _STEPS + 1):
        label_probs, switch_probs = forward_backward(
            scaled @ parameters[:-1], parameters[-1]
        )
        gradient = (
            np.append(
                np.tensordot(labels - label_probs, scaled, 2),
                switch_probs.sum() - n_switches,
            )
            / labels.size
        )
        gradient -= _L2_PENALTY * parameters
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        parameters += (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters[-1] = max(parameters[-1], 0)
    weights = parameters[:-2] / std
    return LinearChainCRF(
        weights, float(parameters[-2] - mean @ weights), float(parameters[-1])
    )
