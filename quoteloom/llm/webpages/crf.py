"""A linear-chain conditional random field (CRF) with binary labels."""

from collections.abc import Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np

from quoteloom.llm.fitting import minimize_adam

Chain = Sequence[Sequence[str]]


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature `weights` for the True label, and `transitions[a][b]`, the score of label b after a."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely labels for a chain of feature lists using Viterbi. Ties resolve to False."""
        (stay_false, to_true), (to_false, stay_true) = self.transitions
        false_score = 0.0
        true_score = float("-inf")
        backpointers = []
        for features in chain:
            emission_score = sum(map(self.weights.get, features, repeat(0.0)))
            false_paths = (false_score + stay_false, true_score + to_false)
            true_paths = (false_score + to_true, true_score + stay_true)
            backpointers.append(
                (false_paths[1] > false_paths[0], true_paths[1] > true_paths[0])
            )
            false_score = max(false_paths)
            true_score = max(true_paths) + emission_score
        labels = [true_score > false_score]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[-2::-1]


def fit_crf(
    chains: Sequence[Chain], labels: Sequence[Sequence[bool]], penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood. Each chain starts from an implicit False label."""
    vocab: dict[str, int] = {}
    steps = [features for chain in chains for features in chain]
    feature_indices = np.array(
        [vocab.setdefault(name, len(vocab)) for features in steps for name in features],
        int,
    )
    step_indices = np.repeat(
        np.arange(len(steps)), [len(features) for features in steps]
    )
    targets = np.array([label for seq in labels for label in seq], int)
    transition_counts = np.bincount(
        [2 * a + b for seq in labels for a, b in zip([False, *seq], seq)], minlength=4
    )
    lengths = np.array([len(chain) for chain in chains])
    mask = np.arange(lengths.max()) < lengths[:, None]

    def gradient(weights: np.ndarray) -> np.ndarray:
        emission_scores = np.zeros(mask.shape)
        emission_scores[mask] = np.bincount(
            step_indices, weights[feature_indices], len(steps)
        )
        marginals = _pair_marginals(emission_scores, weights[-4:].reshape(2, 2), mask)
        errors = marginals[:, :, 1].sum(axis=1) - targets
        grads = (
            np.bincount(feature_indices, errors[step_indices], len(vocab)),
            marginals.sum(axis=0).ravel() - transition_counts,
        )
        return np.concatenate(grads) + penalty * weights

    params = minimize_adam(gradient, len(vocab) + 4, steps=120, rate=0.3)
    return LinearChainCRF(
        dict(zip(vocab, params.tolist())), params[-4:].reshape(2, 2).tolist()
    )


def _pair_marginals(
    emission_scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Run batched forward-backward and return P(previous label, label) for each non-padding step."""
    exp_transitions = np.exp(transitions)
    emissions = np.stack(
        [np.ones(emission_scores.shape), np.exp(emission_scores)], axis=-1
    )
    forward = np.zeros(emissions.shape)
    backward = emissions.copy()
    forward[:, 0, 0] = 1
    for step in range(1, emission_scores.shape[1]):
        alpha = (forward[:, step - 1] @ exp_transitions) * emissions[:, step - 1]
        forward[:, step] = alpha / alpha.sum(axis=1, keepdims=True)
    for step in range(emission_scores.shape[1] - 1, 0, -1):
        beta = np.where(mask[:, step, None], backward[:, step] @ exp_transitions.T, 1)
        backward[:, step - 1] *= beta / beta.sum(axis=1, keepdims=True)
    joint = forward[mask][:, :, None] * exp_transitions * backward[mask][:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)
