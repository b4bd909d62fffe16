"""Generative label model for noisy, correlated labeling functions (LFs) and a latent class (Ratner et al., 2016).

Each LF either fires or abstains. Given the class, it may depend on one other LF: the dependency structure is the
forest that maximises conditional mutual information (Chow and Liu, 1968). Structure and probabilities are fitted
jointly by expectation maximisation (EM), so redundant LFs are not double-counted. Ground-truth labels are optional.

Unconstrained dependencies would also explain away the agreement between LFs that identifies the class. Edges are
therefore added one at a time, for as long as the Bayesian information criterion (BIC) improves.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from piptide.llm.logistic import sigmoid

_ITERATIONS, _TOLERANCE = 200, 1e-4
# Prior firing rate per class, weighted as one pseudo-document. Encodes the assumption that LFs fire on class 1.
_PRIOR_FIRING_RATES = np.array([0.01, 0.2])


def _expected_pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return expected document counts, indexed by (class, LF i, LF j, vote of i, vote of j)."""
    one_hot = np.stack([1 - votes, votes], axis=-1)
    return np.array(
        [
            np.einsum(
                "nia,njb->ijab", one_hot * w[:, None, None], one_hot, optimize=True
            )
            for w in weights
        ]
    )


def _learn_dependency_forest(pair_counts: np.ndarray, max_edges: int) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest with at most `max_edges` edges. Roots map to themselves."""
    totals = pair_counts.sum(axis=(3, 4), keepdims=True)
    independent = (
        pair_counts.sum(axis=3, keepdims=True)
        * pair_counts.sum(axis=4, keepdims=True)
        / (totals + 1e-12)
    )
    gain = (pair_counts * np.log((pair_counts + 1e-12) / (independent + 1e-12))).sum(
        axis=(0, 3, 4)
    )
    parents = np.arange(len(gain))
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gain, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node, improved]
    pruned = np.argsort(-best_gain, kind="stable")[max_edges:]
    parents[pruned] = pruned
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model: the base `rate` of class 1, each LF's parent, and `firing`, P(fire | class, parent's vote).

    Two fields are for reporting only: `accuracies` is the fraction of class 1 among the documents an LF fires on, and
    `correlations` is the within-class correlation matrix of the votes.
    """

    rate: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, max_edges: int
    ) -> Self:
        pair_counts = _expected_pair_counts(votes, weights)
        lf_ids = np.arange(votes.shape[1])
        parents = _learn_dependency_forest(pair_counts, max_edges)
        sizes = weights.sum(axis=1)
        fired = weights @ votes
        counts = pair_counts[:, parents, lf_ids]
        counts = np.where(
            (parents == lf_ids)[:, None, None],
            counts.sum(axis=2, keepdims=True),
            counts,
        )
        firing = (counts[..., 1] + _PRIOR_FIRING_RATES[:, None, None]) / (
            counts.sum(axis=-1) + 1
        )

        independent = (
            fired[:, :, None] * fired[:, None] / (sizes[:, None, None] + 1e-12)
        )
        covariances = (pair_counts[..., 1, 1] - independent).sum(axis=0)
        std = np.sqrt(covariances.diagonal().clip(min=1e-12))
        rate = (sizes[1] + 0.1) / (sizes.sum() + 1)
        accuracies = (fired[1] + 0.5) / (fired.sum(axis=0) + 1)
        return cls(rate, parents, firing, accuracies, covariances / np.outer(std, std))

    @classmethod
    def _converged(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, max_edges: int
    ) -> Self:
        probs = np.where(np.isnan(labels), sigmoid(2.0 * votes.sum(axis=1) - 3), labels)
        for _ in range(_ITERATIONS):
            model = cls._most_likely(
                votes, counts * np.array([1 - probs, probs]), max_edges
            )
            prev_probs = probs
            probs = np.where(np.isnan(labels), model.posterior(votes), labels)
            if np.abs(probs - prev_probs).max(initial=0) < _TOLERANCE:
                break
        return model

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Self:
        """Fit the model to vote patterns (one binary row each), their document counts and labels (NaN if unknown)."""
        best_model = None
        best_score = -np.inf
        class_mask = np.array([labels != 1, labels != 0])
        for max_edges in range(votes.shape[1]):
            model = cls._converged(votes, counts, labels, max_edges)
            log_likelihood = counts @ np.logaddexp(
                *np.where(class_mask, model._log_joint(votes), -np.inf)
            )
            bic_score = log_likelihood - max_edges * np.log(counts.sum() + 2)
            if bic_score <= best_score:
                break
            best_model, best_score = model, bic_score
        return best_model

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        firing = self.firing[:, np.arange(votes.shape[1]), votes[:, self.parents]]
        return np.log(np.where(votes, firing, 1 - firing)).sum(axis=-1) + np.log(
            [[1 - self.rate], [self.rate]]
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_negative, log_positive = self._log_joint(votes)
        return sigmoid(log_positive - log_negative)
