"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wattmill.llm.optimize import minimize


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain CRF over the labels 0 and 1.

    The emission score is ``features @ weights`` for label 1 and zero for label 0.
    ``transitions[a][b]`` is the transition score from label a to label b.
    """

    weights: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's highest-scoring labels by Viterbi decoding. Ties resolve to 1."""
        scores = (features @ np.array(self.weights)).tolist()
        labels = []
        for start, end in pairwise(offsets.tolist()):
            labels += self._best_path(scores[start:end])
        return np.array(labels, bool)

    def _best_path(self, scores: list[float]) -> list[bool]:
        (t00, t01), (t10, t11) = self.transitions
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (best_1 + t10 >= best_0 + t00, best_1 + t11 >= best_0 + t01)
            )
            best_0, best_1 = (
                max(best_0 + t00, best_1 + t10),
                max(best_0 + t01, best_1 + t11) + score,
            )
        path = [best_1 >= best_0]
        for previous_labels in reversed(backpointers):
            path.append(previous_labels[path[-1]])
        return path[::-1]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularized maximum likelihood. All sequences must be non-empty."""
    labels = labels.astype(int)
    # Group item indices by time step across all sequences, starting from the second item.
    lengths = np.diff(offsets)
    steps = [offsets[:-1][lengths > t] + t for t in range(1, lengths.max())]
    non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
    observed_pairs = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.concatenate([labels @ features, observed_pairs])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions = params[-4:].reshape(2, 2)
        emissions = np.column_stack([np.zeros(len(labels)), features @ params[:-4]])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in steps:
            path_scores = forward[indices - 1, :, None] + transitions
            forward[indices] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for indices in reversed(steps):
            path_scores = (
                transitions + (emissions[indices] + backward[indices])[:, None, :]
            )
            backward[indices - 1] = np.logaddexp(
                path_scores[..., 0], path_scores[..., 1]
            )

        log_partition = np.logaddexp(*forward[offsets[1:] - 1].T)
        backward -= np.repeat(log_partition, lengths)[:, None]
        suffix_scores = (emissions + backward)[non_initial, None, :]
        pairs = np.exp(
            forward[non_initial - 1, :, None] + transitions + suffix_scores
        ).sum(axis=0)
        expected = np.concatenate(
            [np.exp(forward + backward)[:, 1] @ features, pairs.ravel()]
        )
        loss = log_partition.sum() - observed @ params + l2_penalty * params @ params
        return loss, expected - observed + 2 * l2_penalty * params

    *weights, t00, t01, t10, t11 = minimize(
        objective, np.zeros(len(observed)), 1e-6
    ).tolist()
    return LinearChainCRF(tuple(weights), ((t00, t01), (t10, t11)))
