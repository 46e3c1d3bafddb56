"""Vectorized Viterbi decoding of many sequences, with a constant penalty for each label change."""

from collections.abc import Callable

import numpy as np

from landfall.llm.batches import ranges

_Step = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Maps the states and current item positions of the active lanes to their next states."""


class _Lanes:
    """Sequences split into lanes of at most ``length`` items, which are processed in lockstep."""

    def __init__(self, offsets: np.ndarray, length: int):
        lane_counts = -(-np.diff(offsets) // length)
        lane_indices = ranges(np.zeros_like(lane_counts), lane_counts)
        self.firsts = np.repeat(offsets[:-1], lane_counts) + lane_indices * length
        self.sizes = np.diff(self.firsts, append=offsets[-1])
        self.lasts = self.firsts + self.sizes - 1
        self._follows_another = lane_indices > 0

    def sweep(self, step: _Step, initial_states: np.ndarray, direction: int) -> None:
        """Apply ``step`` along all sequences, forward (1) or backward (-1).

        Each lane's initial state is speculative unless the lane begins a sequence. A lane is recomputed whenever its
        predecessor ends in a different state. States converge quickly from any start, so two passes usually suffice.
        """
        lane_starts = self.firsts if direction > 0 else self.lasts
        has_successor = (
            np.roll(self._follows_another, -1)
            if direction > 0
            else self._follows_another
        )
        lanes = np.arange(len(lane_starts))
        while len(lanes):
            lanes = lanes[np.argsort(-self.sizes[lanes])]
            states = initial_states[lanes]
            starts = lane_starts[lanes]
            sizes = self.sizes[lanes]
            for offset, num_active in enumerate(
                np.searchsorted(-sizes, -np.arange(sizes[0]))
            ):
                states[:num_active] = step(
                    states[:num_active], starts[:num_active] + direction * offset
                )
            states = states[has_successor[lanes]]
            lanes = lanes[has_successor[lanes]] + direction
            is_stale = (states != initial_states[lanes]).any(
                axis=tuple(range(1, initial_states.ndim))
            )
            initial_states[lanes], lanes = states, lanes[is_stale]


def viterbi_decode(
    scores: np.ndarray,
    items: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    lane_length: int = 1024,
) -> np.ndarray:
    """Label the sequences delimited by ``offsets`` to maximize the total score minus ``penalty`` per label change.

    Each value in ``items`` indexes a row of ``scores``, which has one column per label. Ties are broken by keeping
    the same label, then by choosing the lowest label. ``lane_length`` only affects performance.
    """
    best_labels = np.empty(len(items), np.int32)
    labels = np.empty_like(best_labels)
    keeps_label = np.empty((len(items), scores.shape[1]), bool)

    def step_forward(path_scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
        path_scores = path_scores + scores[items[positions]]
        best_labels[positions] = best = path_scores.argmax(axis=1)
        path_scores -= path_scores[np.arange(len(positions)), best, None]
        keeps_label[positions] = path_scores >= -penalty
        return np.maximum(path_scores, -penalty)

    def backtrack(next_labels: np.ndarray, positions: np.ndarray) -> np.ndarray:
        labels[positions] = np.where(
            keeps_label[positions, next_labels], next_labels, best_labels[positions]
        )
        return labels[positions]

    lanes = _Lanes(offsets, lane_length)
    lanes.sweep(step_forward, np.zeros((len(lanes.sizes), scores.shape[1])), 1)
    lanes.sweep(backtrack, best_labels[lanes.lasts], -1)
    return labels
