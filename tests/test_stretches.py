"""Test that shards of narrow rows yield the same samples as materialized windows while using far less memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from piptide.functions.sql import aggregate, project
from piptide.models import stretches
from piptide.models.shards import Shard, ShardedDataset, sharded
from piptide.models.trees import TreeSettings
from piptide.plans.datasets import read_split_rows
from piptide.sources.schemas import FEATURE_TABLE, MODEL_FEATURES
from tests.builders import collect_sorted, day

SERIES_LENGTHS = {"LONG": 400, "SHORT": 40, "ONE SAMPLE": 31, "NO SAMPLE": 3}
STUMP = TreeSettings(max_depth=1, rounds=1)


@pytest.fixture
def features(tables) -> str:
    rng = np.random.default_rng(0)
    rows = [
        dict(zip(MODEL_FEATURES, rng.normal(size=len(MODEL_FEATURES))))
        | {"pair": pair, "bar_date": day(n), "label_date": day(n + 1)}
        | {"confluence": n % 2, "label": n % 3 - 1, "fwd_return": (n % 3 - 1) / 100}
        for pair, length in SERIES_LENGTHS.items()
        for n in range(length)
    ]
    return tables.land("features", FEATURE_TABLE, rows)


def _get_samples_with_positions(shards: ShardedDataset) -> list[tuple]:
    """Return every sample with its inputs, shard number and row index within the shard."""

    def append_positions(shard: Shard) -> np.ndarray:
        return np.column_stack(
            [
                shard.inputs,
                np.full(len(shard.rows), shard.number),
                np.arange(len(shard.rows)),
            ]
        )

    return collect_sorted(
        shards.predict(
            append_positions, [f"x{n}" for n in range(3 * len(MODEL_FEATURES) + 2)]
        )
    )


def test_shorter_lookback_windows_end_immediately_before_target(spark, features):
    timesteps_df = project(
        read_split_rows(spark, features, 30, with_val=False),
        "*",
        features="array(sample_index)",
    )
    with stretches.window_shards(
        timesteps_df, 2, ["pair", "sample_index"], 381
    ) as shards:
        actual = collect_sorted(
            shards.predict(lambda shard: shard.inputs, ["older", "newer"])
        )
    assert actual == sorted(
        (pair, n, n - 2, n - 1)
        for pair, length in SERIES_LENGTHS.items()
        for n in range(length - 30)
    )


def test_worker_materializes_sequences_only_for_requested_batch():
    num_rows, num_features = 4030, len(MODEL_FEATURES)
    timesteps = np.arange(num_rows * num_features, dtype=np.float32).reshape(
        num_rows, num_features
    )
    rows = pa.table(
        {
            "place": np.arange(num_rows) - 30,
            "share": np.zeros(num_rows, int),
            "draw": -np.arange(num_rows),
        }
    )
    source_table = Shard(0, timesteps, rows).as_table()
    tracemalloc.start()
    shard = stretches._build_sampled_shard(source_table, 0, 30, ["place"], shares=1)
    batch = shard.inputs[np.array([0, 3999])]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert batch.tolist() == [
        timesteps[-31:-1].ravel().tolist(),
        timesteps[:30].ravel().tolist(),
    ]
    assert len(shard.inputs) == 4000 and peak_bytes < 4000 * 30 * num_features * 4 / 10
