import math

import numpy as np
import pytest
from piptide.operators import samples, scaling
from piptide.sources.schemas import FEATURE_TABLE, MODEL_FEATURES
from tests.builders import collect_sorted, day

WINDOW = 4


def _make_feature_rows(pair: str, values: np.ndarray) -> list[dict]:
    return [
        {
            "pair": pair,
            "bar_date": day(n),
            **dict(zip(MODEL_FEATURES, row_values)),
            "confluence": 1,
            "label": n % 3 - 1,
        }
        for n, row_values in enumerate(values)
    ]


@pytest.fixture
def values() -> np.ndarray:
    matrix = np.random.default_rng(0).normal(1000, 1, (25, len(MODEL_FEATURES)))
    matrix[:, MODEL_FEATURES.index("confluence")] = 1
    matrix[::2, 0] = 0
    return matrix


@pytest.fixture
def rows(tables, values):
    short_series_rows = _make_feature_rows(
        "NO SAMPLE", values[:WINDOW] * 2
    ) + _make_feature_rows("ONE SAMPLE", values[: WINDOW + 1] * 3)
    return samples.with_sample_index(
        tables.frame(
            FEATURE_TABLE, (_make_feature_rows("A", values) + short_series_rows)[::-1]
        ),
        WINDOW,
    )


def _sliding_windows(values: np.ndarray) -> np.ndarray:
    return np.array(
        [values[start : start + WINDOW] for start in range(len(values) - WINDOW + 1)]
    )


@pytest.mark.parametrize("include_current", [False, True])
def test_flat_windows_contain_lookback_rows(rows, values, include_current):
    actual = collect_sorted(
        samples.with_flat_windows(rows, WINDOW, include_current),
        "pair",
        "sample_index",
        "y",
        "features",
    )
    windows = (
        _sliding_windows(values)[1:]
        if include_current
        else _sliding_windows(values)[:-1]
    )
    assert actual[:-1] == [
        ("A", n, (n + WINDOW) % 3, window.ravel().tolist())
        for n, window in enumerate(windows)
    ]
    assert actual[-1][:2] == ("ONE SAMPLE", 0)


def test_latest_window_contains_most_recent_rows(rows, values):
    actual = collect_sorted(samples.get_latest_windows(rows, WINDOW))
    assert actual[0] == ("A", day(21), day(24), values[-WINDOW:].ravel().tolist())


def test_split_and_fold_sizes(tables):
    sizes = range(1, 121)
    samples_df = tables.frame(
        "samples BIGINT, sample_index BIGINT",
        [(size, n) for size in sizes for n in range(-2, size)],
    )

    def count_by(df, *columns):
        return {
            row[:-1]: row[-1]
            for row in df.dropna().groupBy("samples", *columns).count().collect()
        }

    expected_two_way = {}
    expected_three_way = {}
    expected_folds = {}
    for size in sizes:
        test_start = math.floor(0.85 * size)
        val_size = math.ceil((0.15 / 0.85) * test_start)
        fold_size = size // 6
        expected_two_way |= (
            {(size, "train"): int(0.8 * size), (size, "test"): size - int(0.8 * size)}
            if size >= 2
            else {}
        )
        expected_three_way |= (
            {
                (size, "train"): test_start - val_size,
                (size, "val"): val_size,
                (size, "test"): size - test_start,
            }
            if size >= 3
            else {}
        )
        for fold in range(1, 6) if fold_size else ():
            expected_folds |= {
                (size, fold, "train"): size - (6 - fold) * fold_size,
                (size, fold, "test"): fold_size,
            }
    assert (
        count_by(samples.with_train_test_split(samples_df), "split") == expected_two_way
    )
    assert (
        count_by(samples.with_train_val_test_split(samples_df), "split")
        == expected_three_way
    )
    assert (
        count_by(samples.expand_fold_roles(samples_df), "fold", "role")
        == expected_folds
    )


def _assert_scaler_matches(scaler_df, observations: np.ndarray) -> None:
    [(pair, count, mean, scale)] = collect_sorted(scaler_df)
    assert (pair, count) == ("A", len(observations))
    np.testing.assert_allclose(mean, observations.mean(axis=0), rtol=1e-13)
    np.testing.assert_allclose(
        scale,
        np.where(observations.std(axis=0) == 0, 1, observations.std(axis=0)),
        rtol=1e-11,
    )


def test_scalers_match_statistics_of_materialized_train_windows(rows, values):
    windows = _sliding_windows(values)
    three_way_df = samples.with_train_val_test_split(rows)
    _assert_scaler_matches(
        scaling.fit_flat_scaler(samples.with_train_test_split(rows), WINDOW),
        windows[:16].reshape(16, -1),
    )
    _assert_scaler_matches(
        scaling.fit_sequence_scaler(three_way_df, WINDOW), np.vstack(windows[:14])
    )
    _assert_scaler_matches(
        scaling.fit_sequence_scaler(three_way_df, WINDOW, include_val=True),
        np.vstack(windows[:17]),
    )


@pytest.mark.parametrize("window", [1, 2, 7])
def test_flat_scaler_is_exact_for_few_samples_and_constant_ranges_next_to_outlier(
    tables, window
):
    matrix = np.random.default_rng(1).normal(1e6, 1e-3, (30, len(MODEL_FEATURES)))
    (
        matrix[:, MODEL_FEATURES.index("confluence")],
        matrix[:, 0],
        matrix[0, 0],
        matrix[3:, 1],
    ) = (1, 150.1, 1e12, 0.1)
    feature_rows = [
        row
        for length in range(1, 31)
        for row in _make_feature_rows(f"{length:02}", matrix[:length])
    ]
    split_df = samples.with_train_test_split(
        samples.with_sample_index(tables.frame(FEATURE_TABLE, feature_rows), window)
    )
    scaler_df = scaling.fit_flat_scaler(split_df, window)
    plan = scaler_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "flatten" not in plan
    actual = collect_sorted(scaler_df)
    assert [int(row[0]) for row in actual] == list(range(window + 2, 31))
    for pair, count, mean, scale in actual:
        flat_windows = np.array(
            [
                matrix[start : start + window].ravel()
                for start in range(int(0.8 * (int(pair) - window)))
            ]
        )
        expected_std = (flat_windows - flat_windows[0]).std(axis=0)
        assert count == len(flat_windows)
        np.testing.assert_allclose(mean, flat_windows.mean(axis=0), rtol=1e-13)
        np.testing.assert_allclose(
            scale, np.where(expected_std == 0, 1, expected_std), rtol=1e-11
        )


def test_training_readiness_reports_first_failed_check(tables, values):
    lengths = {"A": 25, "B": WINDOW + 3, "C": WINDOW + 1, "D": WINDOW, "E": 0}
    features_df = tables.frame(
        FEATURE_TABLE,
        [
            row
            for pair, n in lengths.items()
            for row in _make_feature_rows(pair, values[:n])
        ],
    )
    assert collect_sorted(
        samples.check_training_readiness(
            tables.frame("pair STRING", [(pair,) for pair in lengths]),
            features_df,
            WINDOW,
        )
    ) == [
        ("A", 25, 21, 16, 3, 3, "ok"),
        ("B", 7, 3, 2, 3, 2, "missing_class"),
        ("C", 5, 1, 0, 1, 0, "empty_split"),
        ("D", 4, 0, 0, 0, 0, "no_samples"),
        ("E", 0, 0, 0, 0, 0, "no_samples"),
    ]
