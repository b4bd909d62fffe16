"""Test that per-task data and task results stay small as the feature table grows."""

import numpy as np
import pytest

from piptide.models import stretches
from piptide.models.trees import BoostedTrees, TreeSettings
from piptide.plans import datasets, training
from piptide.sources.schemas import FEATURE_TABLE, MODEL_FEATURES
from tests.builders import day

PAIRS, DAYS = 4, 100


@pytest.fixture
def features(tables) -> str:
    rng = np.random.default_rng(0)
    rows = [
        dict(zip(MODEL_FEATURES, rng.normal(size=len(MODEL_FEATURES))))
        | {
            "pair": f"P{pair}",
            "bar_date": day(n),
            "confluence": n % 2,
            "label": n % 3 - 1,
        }
        for pair in range(PAIRS)
        for n in range(DAYS)
    ]
    return tables.land("features", FEATURE_TABLE, rows)


def test_partition_count_scales_with_stored_feature_table_size(
    spark, features, monkeypatch
):
    monkeypatch.setattr(datasets, "_TASK_ROWS", 2, raising=False)
    assert (
        datasets.read_features(spark, features).rdd.getNumPartitions()
        == PAIRS * DAYS // 2
    )


def test_tree_predictions_are_written_with_fewer_tasks_than_shards(
    spark, tables, features, monkeypatch
):
    monkeypatch.setattr(stretches, "_SHARD_SAMPLES", 10)
    monkeypatch.setattr(stretches, "_STRETCH_SAMPLES", 10)
    result = training.train_tree(
        spark, features, tables.path("model"), 3, TreeSettings(max_depth=1, rounds=1)
    )
    assert (
        result.table.count() == PAIRS * (DAYS - 3)
        and len(result.table.inputFiles()) == 2
    )
