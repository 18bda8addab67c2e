"""Weak supervision: overlapping heuristic labelling functions and a label model that estimates their accuracy.

The model extends Dawid and Skene (1979): a text is either good or has one of several defects, and
labeller errors are conditionally independent given that class. With a single bad class, the heuristics
for the most common defect would dominate, and the other votes would be treated as noise.
Expectation-maximisation estimates each labeller's per-class accuracy from agreement alone.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Model priors. Their weight is a fixed pseudo-count plus a fraction of the corpus size,
# so that a clean corpus of any size is not split into spurious classes.
_GOOD_CLASS_PRIOR = 0.85
_PRIOR_ALARMS_IF_GOOD = 0.01
_PRIOR_ALARMS_IF_OWN_DEFECT = 0.7
_PRIOR_ALARMS_IF_OTHER_DEFECT = 0.1
_PRIOR_DOCUMENTS, _PRIOR_SHARE = 50, 0.003
_TOLERANCE, _MOST_ITERATIONS = 1e-7, 10_000


class Labeller(NamedTuple):
    """A labelling function on one profile metric: GOOD at `good` or better, BAD at `bad` or worse, else ABSTAIN.

    `defect` is the main defect it detects. Labellers with the same defect are expected to vote BAD together.
    """

    measure: str
    defect: str
    good: float
    bad: float
    fewest_words: int = 3

    def vote(self, profile: Column) -> Column:
        severity = (profile[self.measure] - self.good) / (self.bad - self.good)
        too_short = profile["words"] < self.fewest_words
        return (
            F.when(too_short, ABSTAIN)
            .when(severity <= 0, GOOD)
            .when(severity >= 1, BAD)
            .otherwise(ABSTAIN)
        )


LABELLERS = (
    Labeller("irregular", "noise", good=0.15, bad=0.3),
    Labeller("symbols", "noise", good=0.1, bad=0.25),
    Labeller("sign_runs", "shouting", good=0.05, bad=0.25),
    Labeller("letterless", "list", good=0.15, bad=0.3, fewest_words=12),
    Labeller("digits", "list", good=0.2, bad=0.5, fewest_words=12),
    Labeller("capitals", "shouting", good=0.2, bad=0.4),
    Labeller("function_words", "list", good=0.1, bad=0.02, fewest_words=30),
    Labeller("stutter", "repetition", good=0.1, bad=0.3, fewest_words=6),
    Labeller("top_word", "repetition", good=0.2, bad=0.3, fewest_words=20),
    Labeller("monotony", "repetition", good=0.18, bad=0.28, fewest_words=8),
)


class LabelModel(NamedTuple):
    """Class proportions (`shares`, good first) and the BAD vote probability per class and labeller (`alarms`).

    A labeller's accuracy is one minus that probability on good texts, and the probability itself on the others.
    """

    shares: np.ndarray
    alarms: np.ndarray

    @property
    def prior_odds(self) -> float:
        """The prior log-odds that a text is good."""
        return np.log(self.shares[0] / (1 - self.shares[0]))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of votes."""
        log_likelihood = (votes == BAD) @ np.log(self.alarms.T) + (
            votes == GOOD
        ) @ np.log1p(-self.alarms.T)
        joint = self.shares * np.exp(log_likelihood)
        return joint / joint.sum(axis=1, keepdims=True)


def apply_labellers(profile: Column, labellers: Sequence[Labeller]) -> Column:
    """Return an array column with one vote per labeller."""
    return F.array(*(labeller.vote(profile) for labeller in labellers))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, defects: Sequence[str]
) -> LabelModel:
    """Fit the label model with EM from distinct vote patterns, their document counts and each labeller's defect."""
    is_target = np.unique(defects)[:, None] == np.array(defects)
    bad_vote_priors = np.where(
        is_target, _PRIOR_ALARMS_IF_OWN_DEFECT, _PRIOR_ALARMS_IF_OTHER_DEFECT
    )
    prior = model = LabelModel(
        np.array(
            [
                _GOOD_CLASS_PRIOR,
                *[(1 - _GOOD_CLASS_PRIOR) / len(is_target)] * len(is_target),
            ]
        ),
        np.vstack([np.full(len(defects), _PRIOR_ALARMS_IF_GOOD), bad_vote_priors]),
    )
    prior_weight = _PRIOR_DOCUMENTS + _PRIOR_SHARE * counts.sum()
    for _ in range(_MOST_ITERATIONS):
        soft_counts = counts * model.posterior(votes).T
        prev_params = np.append(*model)
        model = LabelModel(
            (soft_counts.sum(axis=1) + prior_weight * prior.shares)
            / (counts.sum() + prior_weight),
            (soft_counts @ (votes == BAD) + prior_weight * prior.alarms)
            / (soft_counts @ (votes != ABSTAIN) + prior_weight),
        )
        if np.abs(np.append(*model) - prev_params).max() < _TOLERANCE:
            return model
    raise RuntimeError(
        f"the labellers' accuracies did not settle in {_MOST_ITERATIONS} iterations"
    )
