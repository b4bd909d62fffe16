"""Coarse search index: bounding balls around a limited number of centres, used to route queries to shards."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from piptide.llm.ball_tree import outranks, lengths, score_upper_bounds
from piptide.llm.batches import sizes_to_offsets


def farthest_first_centres(sample: np.ndarray, num_centres: int) -> np.ndarray:
    """Select centres by farthest-first traversal, a 2-approximation for the k-centre problem (Gonzalez, 1985)."""
    centre_indices = [0]
    min_distances = lengths(sample, sample[0])
    while len(centre_indices) < num_centres and min_distances.max() > 0:
        centre_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, lengths(sample, sample[centre_indices[-1]])
        )
    return sample[centre_indices]


def nearest_cells(vectors: np.ndarray, centres: np.ndarray) -> pa.StructArray:
    """Return each vector's nearest `cell` and its `distance` from that cell's centre.

    A suboptimal assignment caused by rounding error affects performance but not correctness.
    """
    with np.errstate(all="ignore"):
        cell = ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)
    return pa.StructArray.from_arrays(
        [cell, lengths(vectors, centres[cell])], ["cell", "distance"]
    )


@dataclass(frozen=True)
class CellIndex:
    """Each cell's bounding ball, smallest vector id, and number of consecutive shards."""

    centres: np.ndarray
    radii: np.ndarray
    least_ids: np.ndarray
    shards: np.ndarray

    def visits(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        threshold_ids: np.ndarray,
        turns: range,
    ) -> pa.ListArray:
        """Return the shard ranges that each query should probe.

        Shards are ranked per query by their cell's score upper bound, highest first. A shard is selected if its rank
        is in `turns` and its cell could outrank the query's top-k threshold. Each entry describes one cell: its `base`
        shard, its shard `count`, and the `first` and `last` shard to probe, relative to `base`.
        """
        # Clipping keeps all products exact, so a query's cell order is the same in every round and on every machine.
        limit = math.isqrt(2**52 // queries.shape[1])
        priorities = score_upper_bounds(
            queries.clip(-limit, limit), self.centres.clip(-limit, limit), self.radii
        )
        order = np.argsort(-priorities, axis=1, kind="stable")
        bounds = score_upper_bounds(queries, self.centres, self.radii)
        is_candidate = np.take_along_axis(
            outranks(
                bounds, self.least_ids, thresholds[:, None], threshold_ids[:, None]
            ),
            order,
            axis=1,
        )
        ends = self.shards[order].cumsum(axis=1)
        query_index, cell_rank = np.nonzero(
            is_candidate
            & (ends > turns.start)
            & (ends - self.shards[order] < turns.stop)
        )
        cell = order[query_index, cell_rank]
        end = ends[query_index, cell_rank]
        start = end - self.shards[cell]
        shard_ranges = {
            "base": sizes_to_offsets(self.shards)[cell],
            "count": self.shards[cell],
            "first": np.maximum(turns.start - start, 0),
            "last": np.minimum(turns.stop, end) - start - 1,
        }
        range_structs = pa.StructArray.from_arrays(
            shard_ranges.values(), list(shard_ranges)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(query_index, minlength=len(queries))),
            range_structs,
        )
