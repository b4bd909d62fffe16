"""Helpers for checking boosting against a node-by-node reference and running sharded passes in memory."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from piptide.models import passes
from piptide.models.shards import Shard
from piptide.models.trees import BoostedTrees


def assert_matches_reference(model: BoostedTrees, reference: BoostedTrees) -> None:
    is_split = np.isfinite(reference.threshold)
    np.testing.assert_array_equal(model.threshold, reference.threshold)
    np.testing.assert_array_equal(model.column[is_split], reference.column[is_split])
    np.testing.assert_allclose(model.score, reference.score, atol=1e-7)


@dataclass(frozen=True)
class HeldShards:
    """In-memory test double for the aggregation passes of `ShardedDataset`."""

    shards: list[Shard]

    @property
    def count(self) -> int:
        return len(self.shards)

    def total(self, map_fn, shapes) -> list[np.ndarray]:
        shard_results = list(map(map_fn, self.shards))
        return [
            sum((result[n] for result in shard_results), np.zeros(shape))
            for n, shape in enumerate(shapes)
        ]

    def among(self, shard_ids: range) -> "HeldShards":
        return HeldShards([shard for shard in self.shards if shard.number in shard_ids])


def make_round_robin_shards(
    num_shards: int, inputs: np.ndarray, **columns: np.ndarray
) -> HeldShards:
    partitions = (
        (n, {name: values[n::num_shards] for name, values in columns.items()})
        for n in range(num_shards)
    )
    return HeldShards(
        [
            Shard(n, inputs[n::num_shards], pa.table(partition))
            for n, partition in partitions
        ]
    )
