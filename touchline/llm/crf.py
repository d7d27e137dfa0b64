"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Batches are flat arrays: `features` has one row per feature template and one column per token, and
`start_mask` marks the first token of each sequence. Sequences are packed longest first and processed
together, so each time step is a single vectorised operation and no padding is needed.
"""

from dataclasses import dataclass

import numpy as np

_FORBIDDEN_TRANSITION_SCORE = -100.0
_LEARNING_RATE = 0.25
_MOMENTUM = 0.8
_SQUARE_MOMENTUM = 0.99


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF weights: emissions indexed by (feature, label) and transitions by (label, next label)."""

    emissions: np.ndarray
    transitions: np.ndarray

    def token_scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.emissions.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.emissions.take(template, axis=0)
        return scores

    def decode(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return the best label path for each sequence using Viterbi decoding. Ties resolve to the lower label."""
        order, steps = _pack_sequences(start_mask)
        best_scores = np.ascontiguousarray(
            self.token_scores(features).take(order, axis=0).T
        )
        transitions = self.transitions[:, :, None]
        for prev, curr in steps:
            best_scores[:, curr] += (best_scores[:, None, prev] + transitions).max(
                axis=0
            )
            # Only relative scores matter, so re-centre them to avoid losing precision on long sequences.
            best_scores[:, curr] -= best_scores[0, curr].copy()
        path = best_scores.argmax(axis=0)
        for prev, curr in reversed(steps):
            path[prev] = (
                best_scores[:, prev] + self.transitions[:, path[curr]]
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[order] = path
        return labels


def fit_crf(
    features: np.ndarray,
    start_mask: np.ndarray,
    labels: np.ndarray,
    feature_count: int,
    allowed_mask: np.ndarray,
    iterations: int = 60,
    l2: float = 0.1,
) -> LinearChainCRF:
    """Maximise the L2-regularised log-likelihood of `labels` with Adam. `allowed_mask` marks valid transitions."""
    order, steps = _pack_sequences(start_mask)
    features = features[:, order]
    targets = np.eye(len(allowed_mask), dtype=np.float32)[labels[order]]
    observed_counts = sum(targets[prev].T @ targets[curr] for prev, curr in steps)

    feature_order = np.argsort(features, axis=None, kind="stable")
    active_features, group_starts = np.unique(
        features.ravel()[feature_order], return_index=True
    )
    token_indices = feature_order % len(order)

    weights = np.zeros(
        (feature_count + len(allowed_mask), len(allowed_mask)), np.float32
    )
    model = LinearChainCRF(weights[:feature_count], weights[feature_count:])
    model.transitions[~allowed_mask] = _FORBIDDEN_TRANSITION_SCORE
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for iteration in range(1, iterations + 1):
        marginals, expected_counts = _compute_marginals(model, features, steps)
        gradient = l2 * weights
        errors = np.ascontiguousarray((marginals - targets).T, np.float32)
        gradient[active_features] += np.add.reduceat(
            errors.take(token_indices, axis=1), group_starts, axis=1
        ).T
        gradient[feature_count:] = (
            gradient[feature_count:] + expected_counts - observed_counts
        ) * allowed_mask
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SQUARE_MOMENTUM**iteration)) + 1e-6
        weights -= _LEARNING_RATE * first_moment / (1 - _MOMENTUM**iteration) / scale
    return model


def _pack_sequences(
    start_mask: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Order tokens by position within their sequence, then by descending sequence length.

    Returns the permutation and, for each time step after the first, a pair of slices into it that select the
    previous and current tokens.
    """
    starts = np.flatnonzero(start_mask)
    lengths = np.diff(starts, append=len(start_mask))
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    offsets = np.cumsum(batch_sizes) - batch_sizes
    positions = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    order = (
        starts[np.argsort(-lengths, kind="stable")][
            np.arange(len(start_mask)) - offsets[positions]
        ]
        + positions
    )
    steps = [
        (slice(prev_start, prev_start + size), slice(curr_start, curr_start + size))
        for prev_start, curr_start, size in zip(
            offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist()
        )
    ]
    return order, steps


def _compute_marginals(
    model: LinearChainCRF, features: np.ndarray, steps: list
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    scores = model.token_scores(features).astype(np.float64)
    emission_potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    transition_potentials = np.exp(model.transitions.astype(np.float64))

    forward = emission_potentials / emission_potentials.sum(axis=1, keepdims=True)
    for prev, curr in steps:
        forward_message = forward[prev] @ transition_potentials
        emission_potentials[curr] /= (forward_message * emission_potentials[curr]).sum(
            axis=1, keepdims=True
        )
        forward[curr] = forward_message * emission_potentials[curr]

    backward = np.ones_like(forward)
    expected_counts = np.zeros_like(transition_potentials)
    for prev, curr in reversed(steps):
        backward_message = emission_potentials[curr] * backward[curr]
        backward[prev] = backward_message @ transition_potentials.T
        expected_counts += forward[prev].T @ backward_message
    return forward * backward, expected_counts * transition_potentials
