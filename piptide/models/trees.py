"""Gradient-boosted tree model and inference. Each tree is a perfect binary tree with per-class leaf scores."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from piptide.errors import SettingError
from piptide.functions.classes import CLASS_NAMES, MIN_PROBABILITY

NUM_CLASSES = len(CLASS_NAMES)
_CACHED_SAMPLES = 256


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the size, number and regularisation of the boosted trees."""

    max_depth: int = 6
    learning_rate: float = 0.1
    rounds: int = 100
    seed: int = 42
    # Fraction of the features that each tree may split on (column subsampling).
    input_share: float = 1.0
    bins: int = 16
    # The L2 penalty on leaf scores.
    penalty: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.max_depth <= 14
            and self.rounds >= 1
            and self.learning_rate > 0
            and 2 <= self.bins <= 256
        ):
            raise SettingError(
                f"Need a depth of 1 to 14, 2 to 256 bins, and a positive rate and length: {self}"
            )

    def step(self, neg_gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Compute a leaf score: the Newton step for its samples' summed derivatives, scaled by the learning rate."""
        return self.learning_rate * neg_gradient / (hessian + self.penalty)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def log_losses(probabilities: np.ndarray, y: np.ndarray) -> np.ndarray:
    return -np.log(np.maximum(probabilities[np.arange(len(y)), y], MIN_PROBABILITY))


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble stored as arrays: split feature and threshold per internal node, and class scores per leaf.

    Node n has left child 2n + 1 and right child 2n + 2. Values above the threshold go right.
    """

    column: np.ndarray
    threshold: np.ndarray
    score: np.ndarray

    @classmethod
    def blank(cls, settings: TreeSettings) -> Self:
        """Create an untrained ensemble with no splits and all-zero leaf scores."""
        trees = settings.rounds
        leaves = 2**settings.max_depth
        column = np.zeros((trees, leaves - 1), np.int32)
        threshold = np.full((trees, leaves - 1), np.inf, np.float32)
        return cls(
            column, threshold, np.zeros((trees, leaves, NUM_CLASSES), np.float32)
        )

    @property
    def trees(self) -> range:
        return range(len(self.score))

    def leaves(self, inputs: np.ndarray, trees: range) -> np.ndarray:
        """Return the leaf index of each sample in each of the given trees, with shape (trees, samples)."""
        num_splits = self.column.shape[1]
        roots = np.array(trees, np.intp) * num_splits
        leaf_idx = np.empty((len(trees), len(inputs)), np.int16)
        # Traverse all trees together on small batches, so that the samples stay in the CPU cache.
        for start in range(0, len(inputs), _CACHED_SAMPLES):
            batch = inputs[start : start + _CACHED_SAMPLES]
            offsets = np.arange(len(batch))[:, None] * batch.shape[1]
            node = np.zeros((len(batch), len(trees)), np.intp)
            for _ in range(num_splits.bit_length()):
                flat_idx = roots + node
                node = (
                    2 * node
                    + 1
                    + (
                        batch.take(offsets + self.column.take(flat_idx))
                        > self.threshold.take(flat_idx)
                    )
                )
            leaf_idx[:, start : start + _CACHED_SAMPLES] = (node - num_splits).T
        return leaf_idx

    def steps(self, inputs: np.ndarray, trees: range) -> Iterator[np.ndarray]:
        """Yield each given tree's contribution to the samples' class scores."""
        return (
            self.score[tree].take(leaf, axis=0)
            for tree, leaf in zip(trees, self.leaves(inputs, trees))
        )

    def scores(self, inputs: np.ndarray, trees: range) -> np.ndarray:
        return sum(self.steps(inputs, trees), np.zeros((len(inputs), NUM_CLASSES)))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return softmax(self.scores(inputs, self.trees))
