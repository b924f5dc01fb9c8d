"""A linear-chain conditional random field (CRF), vectorised over a batch of sequences.

Sequences are concatenated and delimited by `offsets`. `features` holds feature indices, with one row per feature
template and one column per token. Label 0 is the background label, and also the start and end state of every sequence.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class Crf:
    """A linear-chain CRF. `weights` has shape (n_features, n_labels); `transitions[a, b]` scores `b` following `a`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        shape: tuple[int, int],
        n_steps: int = 60,
        l2_penalty: float = 0.1,
        learning_rate: float = 0.3,
    ) -> Crf:
        """Maximise the L2-regularised log-likelihood of `labels` with Adam. `shape` is (n_features, n_labels)."""
        n_features, n_labels = shape
        parameters, moment1, moment2 = np.zeros((3, n_features + n_labels, n_labels))
        model = cls(parameters[:n_features], parameters[n_features:])
        for step in range(1, n_steps + 1):
            gradient = (
                np.vstack(model.gradient(features, labels, offsets))
                - l2_penalty * parameters
            )
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.99 * moment2 + 0.01 * gradient**2
            parameters += (
                learning_rate
                * moment1
                / (1 - 0.9**step)
                / (np.sqrt(moment2 / (1 - 0.99**step)) + 1)
            )
        return cls(model.weights.astype(np.float32), model.transitions)

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and label."""
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores

    def gradient(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to the weights and transitions.

        Each is the observed counts minus the expected counts from the forward-backward algorithm.
        """
        first_idx, last_idx = _sequence_endpoints(offsets)
        emissions = self.emissions(features)
        exp_transitions = np.exp(self.transitions)
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        timesteps = _indices_by_timestep(first_idx, last_idx)
        forward = exp_emissions.copy()
        backward = np.empty_like(exp_emissions)
        forward[first_idx] *= exp_transitions[0]
        backward[last_idx] = exp_transitions[:, 0]
        for tokens in timesteps:
            forward[tokens] *= _normalise_rows(forward[tokens - 1]) @ exp_transitions
        for tokens in reversed(timesteps):
            backward[tokens - 1] = (
                _normalise_rows(backward[tokens] * exp_emissions[tokens])
                @ exp_transitions.T
            )

        observed = np.eye(len(exp_transitions))[labels]
        residuals = observed - _normalise_rows(forward * backward)
        non_first_idx = np.setdiff1d(
            np.arange(len(labels)), first_idx, assume_unique=True
        )
        left = forward[non_first_idx - 1]
        right = backward[non_first_idx] * exp_emissions[non_first_idx]
        left /= ((left @ exp_transitions) * right).sum(axis=1, keepdims=True)
        transition_grad = observed[non_first_idx - 1].T @ observed[
            non_first_idx
        ] - exp_transitions * (left.T @ right)
        transition_grad[0] += residuals[first_idx].sum(axis=0)
        transition_grad[:, 0] += residuals[last_idx].sum(axis=0)
        weight_grad = [
            np.bincount(features.ravel(), np.tile(r, len(features)), len(self.weights))
            for r in residuals.T
        ]
        return np.column_stack(weight_grad), transition_grad

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding.

        If a token's background score leads by more than any transitions could make up, every optimal path labels it
        as background. Splitting sequences at these tokens gives the same result in far fewer timesteps on long texts.
        """
        emissions = self.emissions(features)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[0]
        ).max(axis=1)
        candidates = np.flatnonzero(
            (emissions + max_gain.astype(np.float32) > emissions[:, :1]).any(axis=1)
        )
        is_segment_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(
            candidates, offsets
        )
        labels = np.zeros(len(emissions), np.int64)
        segment_offsets = np.append(np.flatnonzero(is_segment_start), len(candidates))
        labels[candidates] = _viterbi(
            emissions[candidates].astype(np.float64), transitions, segment_offsets
        )
        return labels


def _viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    first_idx, last_idx = _sequence_endpoints(offsets)
    timesteps = _indices_by_timestep(first_idx, last_idx)
    scores[first_idx] += transitions[0]
    for tokens in timesteps:
        scores[tokens] += (scores[tokens - 1, :, None] + transitions).max(axis=1)
    labels = np.empty(len(scores), np.int64)
    labels[last_idx] = (scores[last_idx] + transitions[:, 0]).argmax(axis=1)
    for tokens in reversed(timesteps):
        labels[tokens - 1] = (
            scores[tokens - 1] + transitions.T[labels[tokens]]
        ).argmax(axis=1)
    return labels


def _sequence_endpoints(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token indices of each non-empty sequence."""
    non_empty = np.diff(offsets) > 0
    return offsets[:-1][non_empty], offsets[1:][non_empty] - 1


def _indices_by_timestep(
    first_idx: np.ndarray, last_idx: np.ndarray
) -> list[np.ndarray]:
    """Group token indices by position within their sequence, starting from the second token."""
    lengths = last_idx - first_idx + 1
    positions = np.arange(lengths.sum()) - np.repeat(first_idx, lengths)
    tokens = np.argsort(positions, kind="stable")
    return [
        tokens[start:end]
        for start, end in pairwise(np.cumsum(np.bincount(positions)).tolist())
    ]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
