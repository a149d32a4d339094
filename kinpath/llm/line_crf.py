"""A linear-chain conditional random field with two labels (Lafferty et al., ICML 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """A CRF that scores binary labellings of a sequence of feature vectors.

    Each element labelled 1 contributes the dot product of its features and ``weights``. Each
    adjacent pair contributes ``transitions[previous label][next label]``.
    """

    weights: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence delimited by ``bounds``, using Viterbi.

        Ties go to the labelling with a 1 at the last position where the two differ.
        """
        scores = (features @ self.weights).tolist()
        labels: list[bool] = []
        for start, stop in pairwise(bounds.tolist()):
            if start < stop:
                labels += self._best_path(scores[start:stop])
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
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        return path[::-1]

    def gradient(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient with respect to the weights, then the transitions.

        The leading axes of ``features`` and ``labels`` are (position, sequence).
        """
        scores = features @ self.weights
        positive_probs = 0.5 + 0.5 * np.tanh(scores / 2)
        emissions = np.stack([1 - positive_probs, positive_probs], axis=-1)
        exp_transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = emissions.copy()
        for pos in range(1, len(features)):
            forward[pos] = _normalize_probabilities(
                forward[pos - 1] @ exp_transitions * emissions[pos]
            )
            backward[-pos - 1] = _normalize_probabilities(
                backward[-pos] @ exp_transitions.T * emissions[-pos - 1]
            )
        pair_probs = (
            forward[:-1, :, :, None] * exp_transitions * backward[1:, :, None, :]
        )
        pair_probs = _normalize_probabilities(
            pair_probs.reshape(*pair_probs.shape[:2], 4)
        )
        marginals = np.concatenate(
            [pair_probs[:1] @ [0, 0, 1, 1], pair_probs @ [0, 1, 0, 1]]
        )
        observed_counts = np.bincount(
            (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
        )
        weight_grad = np.tensordot(labels - marginals, features, axes=2)
        return np.concatenate(
            [weight_grad, observed_counts - pair_probs.sum(axis=(0, 1))]
        )

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        variance: float = 10.0,
        steps: int = 200,
    ) -> ChainCrf:
        """Return the MAP estimate under a Gaussian prior centred on this model, using Rprop."""
        prior = np.concatenate([self.weights, np.ravel(self.transitions)])
        model, params = self, prior
        step_sizes = np.full(len(prior), 0.1)
        direction = np.zeros(len(prior))
        for _ in range(steps):
            grad_sign = np.sign(
                model.gradient(features, labels) - (params - prior) / variance
            )
            agreement = grad_sign * direction
            step_sizes = np.minimum(
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
            )
            direction = np.where(agreement < 0, 0, grad_sign)
            params = params + step_sizes * direction
            *weights, t00, t01, t10, t11 = params.tolist()
            model = ChainCrf(tuple(weights), ((t00, t01), (t10, t11)))
        return model


def _normalize_probabilities(values: np.ndarray) -> np.ndarray:
    return values / (values @ np.ones((values.shape[-1], 1)))
