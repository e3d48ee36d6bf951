"""Generative label model that learns the accuracies and dependencies of noisy labeling functions (LFs).

Given the true class, each LF fires with a probability that may also depend on one parent LF. The dependencies form
the spanning forest that maximizes conditional mutual information (Chow and Liu, 1968), so correlated LFs are not
double-counted. The model is fitted to vote pattern counts with expectation maximization (EM). Labels are optional;
any that are provided anchor the meaning of the classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNKNOWN = -1
_ITERATIONS = 40
_PSEUDO_COUNT = 0.5
# Add strong dependencies first. A weak one added too early would explain away correlation that is due to the class.
_MUTUAL_INFO_THRESHOLDS = (0.1, 0.03, 0.01, 0.003)


@dataclass(frozen=True)
class LabelModel:
    prior: float
    parents: np.ndarray
    """Index of each LF's parent, or its own index if it has none."""
    firing: np.ndarray
    """P(LF fires), indexed by class, LF and parent vote."""
    accuracies: np.ndarray
    """P(class 1 | LF fires)."""
    dependence: np.ndarray
    """Pairwise mutual information between LFs, conditioned on the class, in nats."""

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> LabelModel:
        """Fit the model to rows of boolean votes, each with a label (0, 1 or ``UNKNOWN``) and a document count."""
        is_labeled = labels != UNKNOWN
        # Downweight unlabeled rows so that labeled rows keep at least half of the total weight at any corpus size.
        unlabeled_weight = (
            min(counts[is_labeled].sum() / max(counts[~is_labeled].sum(), 1), 1)
            if is_labeled.any()
            else 1
        )
        weights = np.where(is_labeled, counts, counts * unlabeled_weight)
        posterior = np.where(
            is_labeled, labels, np.minimum(votes.sum(axis=1) / 2, 1) * 0.9 + 0.01
        )
        for min_mutual_info in np.repeat(_MUTUAL_INFO_THRESHOLDS, _ITERATIONS):
            model = cls._maximise(
                votes, np.array([1 - posterior, posterior]) * weights, min_mutual_info
            )
            posterior = np.where(is_labeled, labels, model.posterior(votes))
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(class 1) for each row of votes."""
        fire_probs = self.firing[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(int)
        ]
        log_lik_0, log_lik_1 = np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(
            axis=2
        )
        return sigmoid(log_lik_1 - log_lik_0 + np.log(self.prior / (1 - self.prior)))

    @classmethod
    def _maximise(
        cls, votes: np.ndarray, class_weights: np.ndarray, min_mutual_info: float
    ) -> LabelModel:
        one_hot = np.array([~votes, votes], float)
        # Axes: class, first LF, second LF, first vote, second vote.
        pair_counts = (
            np.einsum(
                "cr,arj,brk->cjkab", class_weights, one_hot, one_hot, optimize=True
            )
            + _PSEUDO_COUNT / 4
        )
        joint = pair_counts / pair_counts.sum(axis=(3, 4), keepdims=True)
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        prior = (class_weights[1].sum() + _PSEUDO_COUNT) / (
            class_weights.sum() + 2 * _PSEUDO_COUNT
        )
        mutual_info = np.tensordot(
            [1 - prior, prior],
            (joint * np.log(joint / marginal_product)).sum(axis=(3, 4)),
            1,
        )

        parents = _maximum_spanning_forest(mutual_info, min_mutual_info)
        lf_indices = np.arange(votes.shape[1])
        edge_counts = pair_counts[:, lf_indices, parents]
        lf_counts = pair_counts[:, lf_indices, lf_indices].sum(axis=3)
        marginal = (lf_counts[..., 1] / lf_counts.sum(axis=2))[..., None]
        # Smooth toward the LF's marginal firing rate, which dominates when a parent vote is rare within a class.
        conditional = (edge_counts[:, :, 1] + marginal) / (edge_counts.sum(axis=2) + 1)
        fire_probs = np.where((parents == lf_indices)[:, None], marginal, conditional)
        return cls(
            float(prior),
            parents,
            fire_probs,
            lf_counts[1, :, 1] / lf_counts[..., 1].sum(axis=0),
            mutual_info,
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _maximum_spanning_forest(
    mutual_info: np.ndarray, min_mutual_info: float
) -> np.ndarray:
    """Return each node's parent using Prim's algorithm.

    A node with no edge above ``min_mutual_info`` to an already visited node becomes the root of a new tree.
    """
    parents = np.arange(len(mutual_info))
    best_weights = np.full(len(mutual_info), min_mutual_info)
    unvisited = np.ones(len(mutual_info), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_weights, -1))
        unvisited[node] = False
        improved = unvisited & (mutual_info[node] > best_weights)
        parents[improved], best_weights[improved] = node, mutual_info[node][improved]
    return parents
