"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated so that each dynamic programming step is vectorized across all of them.
"""

from dataclasses import dataclass

import numpy as np

from hubward.llm.batches import run_starts


class FeatureSequences:
    """A batch of sequences. Each row of ``features`` holds the active feature IDs of one item."""

    def __init__(self, features: np.ndarray, offsets: np.ndarray):
        self.features = features
        self.sizes = np.diff(offsets)[np.diff(offsets) > 0]
        self.lasts = np.cumsum(self.sizes) - 1
        positions = np.arange(len(features)) - np.repeat(
            self.lasts + 1 - self.sizes, self.sizes
        )
        self.followers = np.flatnonzero(positions)
        position_order = np.argsort(positions, kind="stable")
        # Item indices grouped by time step, starting from the second item of each sequence.
        self.steps = np.split(
            position_order, run_starts(positions[position_order])[1:]
        )[1:]


@dataclass(frozen=True)
class LinearChainCRF:
    """Emission weights per (feature, label) and transition weights per (label, next label)."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: FeatureSequences) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding. Ties go to the lower label."""
        best_scores = self._item_scores(sequences)
        backpointers = np.zeros(best_scores.shape, np.intp)
        for indices in sequences.steps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(sequences.steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def marginals(self, sequences: FeatureSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return per-item label marginals and expected transition counts via forward-backward."""
        scores = self._item_scores(sequences)
        forward, backward = scores.copy(), scores.copy()
        for indices in sequences.steps:
            path_scores = forward[indices - 1, :, None] + self.transitions
            forward[indices] += np.logaddexp.reduce(path_scores, axis=1)
        for indices in reversed(sequences.steps):
            path_scores = self.transitions + backward[indices, None, :]
            backward[indices - 1] += np.logaddexp.reduce(path_scores, axis=2)
        log_normalizers = np.logaddexp.reduce(forward[sequences.lasts], axis=1)
        backward -= np.repeat(log_normalizers, sequences.sizes)[:, None]
        successors = sequences.followers
        pair_log_probs = (
            forward[successors - 1, :, None]
            + self.transitions
            + backward[successors, None, :]
        )
        return np.exp(forward + backward - scores), np.exp(pair_log_probs).sum(axis=0)

    def _item_scores(self, sequences: FeatureSequences) -> np.ndarray:
        return sum(
            self.emissions.take(feature_ids, axis=0)
            for feature_ids in sequences.features.T
        )


def fit_crf(
    sequences: FeatureSequences,
    labels: np.ndarray,
    n_features: int,
    n_labels: int,
    penalty: float = 1.0,
    iterations: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood with Rprop.

    All weights remain 0 if there are no training items.
    """
    weights = np.zeros((n_features + n_labels, n_labels))
    model = LinearChainCRF(weights[:n_features], weights[n_features:])
    observed = np.eye(n_labels)[labels]
    observed_pairs = observed[sequences.followers - 1].T @ observed[sequences.followers]
    step_sizes = np.full(weights.shape, 0.1)
    prev_signs = np.zeros(weights.shape)
    for _ in range(iterations):
        expected, expected_pairs = model.marginals(sequences)
        gradient = -penalty * weights
        gradient[n_features:] += observed_pairs - expected_pairs
        for label, residuals in enumerate((observed - expected).T):
            for feature_ids in sequences.features.T:
                gradient[:n_features, label] += np.bincount(
                    feature_ids, residuals, n_features
                )
        signs = np.sign(gradient)
        sign_changed = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes * np.where(sign_changed, 0.5, 1 + 0.2 * signs * prev_signs), 1.0
        )
        prev_signs = np.where(sign_changed, 0, signs)
        weights += step_sizes * prev_signs
    return model
