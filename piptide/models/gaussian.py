"""Scalable single-pass Gaussian process regression with a squared-exponential kernel.

An exact Gaussian process needs an n-by-n kernel matrix. Random Fourier features (Rahimi and Recht, 2007) replace it
with a fixed-size Gram matrix that is a sum over samples, so Spark can aggregate it across shards.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from piptide.models.shards import Shard, ShardedDataset

NUM_FREQUENCIES = 128
# Hyperparameter grid, selected by marginal likelihood. Length scales are in units of sqrt(number of input features).
LENGTH_SCALES = (1.0, 2.0, 4.0)
_NOISE_TO_SIGNAL_GRID = np.logspace(-2, 4, 25)
_MIN_NOISE = 1e-12
# Lookup table for the standard normal CDF; interpolation is accurate to 1e-7.
_Z_GRID = np.linspace(-8.5, 8.5, 10_001)
_NORMAL_CDF = np.array([0.5 * math.erfc(-z / math.sqrt(2)) for z in _Z_GRID])


def _fourier_features(inputs: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    phases = inputs @ frequencies
    return np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(frequencies.shape[1])


@dataclass(frozen=True)
class GaussianProcess:
    """Posterior over the basis weights, with the hyperparameters used to fit it."""

    frequencies: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray
    noise_variance: float
    length_scale: float
    log_evidence: float

    def forecast(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predictive mean and standard deviation, including observation noise."""
        basis = _fourier_features(inputs, self.frequencies)
        return basis @ self.mean, np.sqrt(
            ((basis @ self.covariance) * basis).sum(axis=1) + self.noise_variance
        )


def _fit_posterior(
    frequencies: np.ndarray, length_scale: float, gram: np.ndarray, num_samples: float
) -> GaussianProcess:
    """Fit one basis by maximum marginal likelihood. `gram` is the Gram matrix of the basis with the target appended."""
    eigvals, eigvecs = np.linalg.eigh(gram[:-1, :-1])
    projected_target = eigvecs.T @ gram[:-1, -1]
    ridge_eigvals = np.maximum(eigvals, 0) + _NOISE_TO_SIGNAL_GRID[:, None]
    noise_var = np.maximum(
        (gram[-1, -1] - (projected_target**2 / ridge_eigvals).sum(axis=1))
        / num_samples,
        _MIN_NOISE,
    )
    complexity_penalty = np.log(ridge_eigvals / _NOISE_TO_SIGNAL_GRID[:, None]).sum(
        axis=1
    )
    log_evidence = -0.5 * (
        num_samples * np.log(2 * math.pi * math.e * noise_var) + complexity_penalty
    )
    best_idx = log_evidence.argmax()
    mean = eigvecs @ (projected_target / ridge_eigvals[best_idx])
    covariance = noise_var[best_idx] * (eigvecs / ridge_eigvals[best_idx]) @ eigvecs.T
    return GaussianProcess(
        frequencies,
        mean,
        covariance,
        float(noise_var[best_idx]),
        length_scale,
        float(log_evidence[best_idx]),
    )


def fit_gaussian_process(
    dataset: ShardedDataset,
    width: int,
    seed: int = 42,
    length_scales: Sequence[float] = LENGTH_SCALES,
) -> GaussianProcess:
    """Regress `target` on `width` standardised input features, using the training samples (`stage` 0)."""
    base_frequencies = np.random.default_rng(seed).standard_normal(
        (width, NUM_FREQUENCIES)
    ) / math.sqrt(width)

    def compute_sufficient_stats(shard: Shard) -> list[np.ndarray]:
        train_mask = shard.column("stage") == 0
        inputs = shard.inputs[train_mask]
        target = shard.column("target")[train_mask]
        design_matrices = (
            np.column_stack(
                [_fourier_features(inputs, base_frequencies / scale), target]
            )
            for scale in length_scales
        )
        return [
            np.array(len(target)),
            *(design.T @ design for design in design_matrices),
        ]

    num_samples, *grams = dataset.total(
        compute_sufficient_stats,
        [(), *[(2 * NUM_FREQUENCIES + 1,) * 2] * len(length_scales)],
    )
    candidates = (
        _fit_posterior(base_frequencies / scale, scale, gram, num_samples)
        for scale, gram in zip(length_scales, grams)
    )
    return max(candidates, key=lambda model: model.log_evidence)


def direction_probabilities(
    mean: np.ndarray, std: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the probabilities that a normally distributed return is below, within or above +/- `threshold`."""
    lower_cdf, upper_cdf = (
        np.interp((bound - mean) / std, _Z_GRID, _NORMAL_CDF)
        for bound in (-threshold, threshold)
    )
    return np.column_stack([lower_cdf, upper_cdf - lower_cdf, 1 - upper_cdf])
