"""Compare numerical routines with brute-force references, and sharded fits with full-batch fits."""

import math

import numpy as np
import pytest

from piptide.models import gaussian, shards, trees
from tests.builders import day
from tests.plain_boosting import make_round_robin_shards


def assert_same_trees(actual: trees.BoostedTrees, expected: trees.BoostedTrees) -> None:
    for actual_field, expected_field in zip(
        vars(actual).values(), vars(expected).values()
    ):
        np.testing.assert_array_equal(actual_field, expected_field)


@pytest.fixture
def problem():
    """Return a dataset labeled by the signs of two of its six features, with the last 25% of samples held out."""
    inputs = np.random.default_rng(0).normal(size=(1200, 6)).astype(np.float32)
    return (
        inputs,
        (inputs[:, 1] > 0).astype(int) + (inputs[:, 4] > 0),
        (np.arange(1200) >= 900).astype(int),
    )


@pytest.mark.parametrize(
    "limit", [("_FAN_IN", 4), ("_MEETING_BYTES", 500)], ids=["many sums", "large sums"]
)
def test_aggregation_counts_each_sample_once_with_key_skew_and_many_shards(
    tables, monkeypatch, limit
):
    monkeypatch.setattr(shards, *limit)
    rows = [
        ("HOT" if n < 900 else f"P{n}", day(n), [float(n), 1.0]) for n in range(1000)
    ]
    samples_df = tables.frame(
        "pair STRING, target_date DATE, features ARRAY<DOUBLE>", rows
    )
    with shards.sharded(samples_df, 1000, shard_rows=70) as dataset:
        sums, sizes = dataset.total(
            lambda s: [s.inputs.sum(axis=0), np.eye(16)[s.number] * len(s.inputs)],
            [(2,), (16,)],
        )
    assert sums.tolist() == [499_500, 1000] and sizes.max() < 100


def test_evicted_shards_are_recomputed_deterministically(tables):
    rows = [(f"P{n % 7}", day(n), [float(n)]) for n in range(300)]
    samples_df = tables.frame(
        "pair STRING, target_date DATE, features ARRAY<DOUBLE>", rows
    ).repartition(5)

    def compute_checksum(shard: shards.Shard) -> list[np.ndarray]:
        return [np.arange(len(shard.inputs)) @ shard.inputs * (shard.number + 1)]

    with shards.sharded(samples_df, len(rows)) as dataset:
        expected = dataset.total(compute_checksum, [(1,)])
        dataset.packed.unpersist(blocking=True)
        assert dataset.total(compute_checksum, [(1,)]) == expected


def test_gaussian_process_approximates_exact_solution(problem):
    inputs, _, stage = problem
    inputs = inputs[:, :2]
    target = np.sin(inputs[:, 0]) + 0.1 * np.random.default_rng(1).normal(
        size=len(inputs)
    )
    model = gaussian.fit_gaussian_process(
        make_round_robin_shards(3, inputs, target=target, stage=stage), width=2
    )
    mean, std = model.forecast(inputs[stage == 1])

    squared_distances = ((inputs[:, None] - inputs[None, :900]) ** 2).sum(axis=2)
    kernel = np.exp(-squared_distances / (2 * 2 * model.length_scale**2))
    exact_mean = kernel[900:] @ np.linalg.solve(
        kernel[:900] + 0.01 * np.eye(900), target[:900]
    )
    assert np.sqrt(np.mean((mean - exact_mean) ** 2)) < 0.02
    assert math.sqrt(model.noise_variance) == pytest.approx(0.1, rel=0.1)
    assert 0.9 < np.mean(np.abs(target[900:] - mean) < 1.96 * std) < 0.99
