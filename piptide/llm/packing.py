"""Sequence packing: best-fit decreasing bin packing within groups, followed by a tree merge of underfull bins.

Pieces are hash-partitioned into groups, so each group has the corpus's length distribution regardless of input order.
Each group is packed in one task. Nearly full bins are final; underfull bins become the items of the next level, which
combines several groups, until one group remains. Packing uses only lengths, and the full rows are joined back last.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from piptide.errors import InputError, SettingError
from piptide.functions.sql import aggregate, extend, project
from piptide.llm.joins import broadcast_if_small
from piptide.llm.tokens import SEQUENCE_TOKENS
from piptide.operators.partitioning import repartition_by_keys
from piptide.sources.workspace import materialize

_PLACEMENT_SCHEMA = (
    "item BIGINT, bin BIGINT, offset BIGINT, group_id BIGINT, residual BIGINT"
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence capacity and merge tree parameters."""

    capacity: int = SEQUENCE_TOKENS
    # Fill ratio at which a bin is final.
    nearly_full: float = 0.99
    # Approximate number of items packed per task, at every level.
    group_items: int = 32_768
    # Number of groups merged into one group at the next level.
    fan_in: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.group_items:
            raise SettingError(
                f"Need a positive capacity and a fan-in from 2 to the size of a group: {self}"
            )


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Return zero-based bin ids and offsets."""
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    num_bins = 0
    placements = []
    for length in lengths:
        best_index = bisect_left(free_sizes, length)
        if best_index == len(free_sizes):
            free_size = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_size = free_sizes[best_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_index]
        placements.append((bin_id, capacity - free_size))
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)


def _pack_groups(
    items: DataFrame,
    tiebreak_cols: Sequence[str],
    settings: PackingSettings,
    items_are_bins: bool,
) -> DataFrame:
    """Pack each group and materialize every `item`'s bin and offset.

    Each group promotes its emptiest bins, capped so that the next level's groups stay within the size limit. A promoted
    bin's fill is stored in the `residual` of its first item. Leaving the other bins as they are wastes little space:
    best fit leaves at most one bin half empty, and two bins that are more than half full can never be merged.
    A merged bin takes the id of its first bin; first-level bin ids combine the group id and the bin index.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), *((name, "ascending") for name in tiebreak_cols)]
        )
        item_ids, lengths, group_ids = (
            group[name].to_numpy() for name in ("item", "length", "group_id")
        )
        bins, offsets = pack_best_fit(lengths.tolist(), settings.capacity)
        fill = np.bincount(bins, lengths).astype(np.int64)
        first_indices = np.flatnonzero(offsets == 0)
        emptiest = np.argsort(fill, kind="stable")[
            : settings.group_items // settings.fan_in
        ]
        underfull = emptiest[fill[emptiest] < settings.nearly_full * settings.capacity]
        residual = np.zeros_like(item_ids)
        residual[first_indices[underfull]] = fill[underfull]
        bin_ids = (
            item_ids[first_indices][bins] if items_are_bins else group_ids << 32 | bins
        )
        return pa.table(
            {
                "item": item_ids,
                "bin": bin_ids,
                "offset": offsets,
                "group_id": group_ids,
                "residual": residual,
            }
        )

    return materialize(
        repartition_by_keys(items, "group_id")
        .groupBy("group_id")
        .applyInArrow(pack_group, _PLACEMENT_SCHEMA),
        "bins",
    )


def _merge_underfull_bins(
    placements: DataFrame, num_groups: int, settings: PackingSettings
) -> DataFrame:
    """Recursively merge a level's underfull bins and return its final (item, bin, offset) placements."""
    if num_groups == 1:
        return placements.select("item", "bin", "offset")
    parent_group_expr = f"group_id DIV {settings.fan_in}"
    items = project(
        placements.filter("residual > 0"),
        item="bin",
        length="residual",
        group_id=parent_group_expr,
    )
    merged = _merge_underfull_bins(
        _pack_groups(items, ["item"], settings, True),
        math.ceil(num_groups / settings.fan_in),
        settings,
    )
    bin_mapping = project(
        merged.filter("item != bin"), target="bin", shift="offset", bin="item"
    )
    joined = placements.join(broadcast_if_small(bin_mapping), "bin", "left")
    return project(
        joined,
        "item",
        bin="coalesce(target, bin)",
        offset="offset + coalesce(shift, 0)",
    )


def pack(pieces: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Assign each row (doc_id, piece, length) a `sequence_id` and an `offset`, contiguous from 0 within the sequence.

    Other columns are kept, and existing columns with those two names are overwritten. Placement does not depend on row
    order or partitioning; ties in length are broken by doc_id and piece. Duplicate rows and rows with a null id are
    also packed, in input order. Empty input gives empty output. Raises `InputError` if a length is null, not positive
    or above the capacity.
    """
    rows = project(
        pieces.drop("sequence_id", "offset"),
        row="struct(*)",
        item="monotonically_increasing_id()",
    )
    materialized = materialize(rows, "pieces")
    items = project(
        materialized, "item", "row.doc_id", "row.piece", length="bigint(row.length)"
    )
    num_items, num_valid = aggregate(
        items, n="count(*)", fit=f"count_if(length BETWEEN 1 AND {settings.capacity})"
    ).first()
    if num_valid < num_items:
        raise InputError(
            f"{num_items - num_valid} pieces have no length from 1 to {settings.capacity}"
        )

    num_groups = max(math.ceil(num_items / settings.group_items), 1)
    # Fall back to the item id to avoid skew from null doc_ids, which would all hash to the same value.
    bucketed = extend(
        items, group_id=f"pmod(xxhash64(coalesce(doc_id, item), piece), {num_groups})"
    )
    placements = _merge_underfull_bins(
        _pack_groups(bucketed, ["doc_id", "piece", "item"], settings, False),
        num_groups,
        settings,
    )
    return project(
        materialized.join(placements, "item"),
        "row.*",
        sequence_id="bin",
        offset="offset",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated `ids` and per-piece `doc_ids` and `lengths`."""
    grouped = aggregate(
        packed,
        "sequence_id",
        parts="sort_array(collect_list(struct(offset, doc_id, length, ids)))",
    )
    concat_expr = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    return project(
        grouped,
        "sequence_id",
        ids=concat_expr,
        doc_ids="parts.doc_id",
        lengths="parts.length",
    )
