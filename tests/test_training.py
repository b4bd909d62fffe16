"""Test training and evaluation jobs on synthetic features where the previous day's sentiment determines the label."""

import json
import shutil
from pathlib import Path

import numpy as np
import pytest

from piptide.errors import InputError
from piptide.models.trees import TreeSettings
from piptide.plans import training
from piptide.sources.schemas import FEATURE_TABLE, MODEL_FEATURES
from tests.builders import TableFactory, day

WINDOW, ROWS = 3, 303
TREE_SETTINGS = TreeSettings(max_depth=3, learning_rate=0.3, rounds=16)
SENTIMENT_INDEX = MODEL_FEATURES.index("sentiment")
SENTIMENTS_BY_PAIR = {"A": [-1, 0, 1], "B": [-1, 0, 1], "NEVER SELL": [0, 1]}


def _make_feature_values(pair: str) -> np.ndarray:
    rng = np.random.default_rng(list(SENTIMENTS_BY_PAIR).index(pair))
    values = rng.normal(size=(ROWS, len(MODEL_FEATURES)))
    values[:, SENTIMENT_INDEX], values[:, MODEL_FEATURES.index("confluence")] = (
        rng.choice(SENTIMENTS_BY_PAIR[pair], ROWS),
        1,
    )
    return values


def _make_feature_rows(pair: str, values: np.ndarray) -> list[dict]:
    labels = np.sign(np.roll(values[:, SENTIMENT_INDEX], 1)).astype(int).tolist()
    return [
        dict(zip(MODEL_FEATURES, row_values))
        | {
            "pair": pair,
            "bar_date": day(n),
            "confluence": 1,
            "label": label,
            "fwd_return": label / 100,
            "label_date": day(n + 1),
        }
        for n, (row_values, label) in enumerate(zip(values, labels))
    ]


def _write_feature_table(
    tables: TableFactory, name: str, perturb_from_row: int = ROWS
) -> str:
    rows = _make_feature_rows("SHORT", _make_feature_values("A")[: WINDOW + 1])
    for pair in SENTIMENTS_BY_PAIR:
        values = _make_feature_values(pair)
        values[perturb_from_row:] *= -50
        rows += _make_feature_rows(pair, values)
    return tables.land(name, FEATURE_TABLE, rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> TableFactory:
    return TableFactory(spark, tmp_path_factory.mktemp("training"))


def _to_sorted_pandas(result):
    return (
        result.table.toArrow()
        .to_pandas()
        .sort_values(["pair", "target_date"], ignore_index=True)
    )


@pytest.mark.parametrize("moods", [[1], [-1, 1]], ids=["one class", "two classes"])
def test_linear_model_assigns_zero_probability_to_missing_classes(spark, tables, moods):
    values = _make_feature_values("A")[:20]
    values[:, SENTIMENT_INDEX] = np.resize(moods, 20)
    predictions_pdf = _to_sorted_pandas(
        training.train_linear(
            spark,
            tables.frame(FEATURE_TABLE, _make_feature_rows("A", values)),
            tables.path("out"),
            1,
        )
    )
    assert (predictions_pdf.p_hold == 0).all() and np.allclose(
        predictions_pdf.p_sell + predictions_pdf.p_buy, 1
    )
    assert (predictions_pdf.p_sell > 0).all() == (-1 in moods)


def test_insufficient_data_is_reported_and_skips_training(spark, tables):
    for num_rows, expected_status in (
        (WINDOW, "too_few_rows"),
        (WINDOW + 1, "empty_split"),
    ):
        features_df = tables.frame(
            FEATURE_TABLE, _make_feature_rows("A", _make_feature_values("A")[:num_rows])
        )
        result = training.train_tree(spark, features_df, tables.path("model"), WINDOW)
        assert (
            result.report["status"] == expected_status
            and not Path(tables.path("model")).exists()
        )
    with pytest.raises(InputError, match="not found"):
        training.train_sequence(spark, tables.path("absent"), tables.path("model"))
