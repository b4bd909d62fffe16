"""Iterative aggregation: hundreds of short passes over the same cached numeric blocks, each summing arrays by key.

Blocks are stored in an RDD because a DataFrame would be replanned and recompiled on every pass, which takes several
times longer than the pass itself on a small table. Blocks are checkpointed to the shared workspace, so partitions
lost with an executor are recovered from the checkpoint by replaying later updates.
"""

import gc
import math
import pickle
import socket
from base64 import b64decode, b64encode
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import partial
from itertools import chain, pairwise
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import SparkSession

from piptide.sources.workspace import get_workspace_dir

# Samples per task: the minimum amortises task startup, and the maximum applies however few cores are available.
_LEAST_TASK_SAMPLES = 10_000
_MOST_TASK_SAMPLES = 1 << 20
# Tree aggregation limits: the maximum fan-in per key, and the memory budget for partial sums on the driver.
_FAN_IN, _DRIVER_BYTES = 32, 256 << 20
# Each checkpoint leaves a full copy of the blocks on disk, so checkpoint only often enough to bound the lineage.
_CHANGES_PER_CHECKPOINT = 64
_BROADCAST_PARAMS_KEY = "piptide.orders"

KeyedSums = Iterable[tuple[Hashable, np.ndarray]]
MapFn = Callable[[Any, Any], KeyedSums]
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Splits a key's sum into one chunk per stripe (shuffle partition). Trailing stripes may be omitted.
SplitFn = Callable[[Hashable, np.ndarray], Iterable[np.ndarray]]
# Reduces one stripe to a small result, given its index and its totals from each recent pass.
FinaliseFn = Callable[[int, list[dict[Hashable, np.ndarray]]], Any]


def reduce_by_key(keyed_sums: KeyedSums, add: CombineFn) -> dict[Hashable, np.ndarray]:
    totals = {}
    for key, value in keyed_sums:
        totals[key] = add(totals[key], value) if key in totals else value
    return totals


def choose_task_count(spark: SparkSession, num_samples: int) -> int:
    """Return the number of tasks for a pass: a single wave where possible, and always at least two tasks."""
    single_wave_tasks = min(
        math.ceil(num_samples / _LEAST_TASK_SAMPLES),
        spark.sparkContext.defaultParallelism,
    )
    return max(single_wave_tasks, math.ceil(num_samples / _MOST_TASK_SAMPLES), 2)


def _prepare_process() -> None:
    """Remove fixed per-process overheads that would each dominate a short pass. This does not affect results."""
    # After freeing an allocation this large, the C allocator reuses memory for smaller ones instead of calling mmap.
    np.empty(30 << 20, np.uint8)
    if TaskContext.get() and gc.get_freeze_count() < 1000:
        # Disable Nagle's algorithm, which often delays the last few bytes of a result by 40 ms.
        for sock in [obj for obj in gc.get_objects() if type(obj) is socket.socket]:
            with suppress(OSError):
                sock.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, True)
        # Workers run garbage collection after every task; freezing avoids rescanning loaded modules each time.
        gc.freeze()


def _with_is_last_flag(blocks: Iterator) -> Iterator[tuple[bool, Any]]:
    return (
        (next_block is None, block)
        for block, next_block in pairwise(chain(blocks, [None]))
    )


def _compute_task_totals(
    work: MapFn, add: CombineFn, task: int, blocks: Iterator[tuple[bool, Any]]
) -> KeyedSums:
    """Yield a task's totals as soon as its last block is processed, without waiting for the end of the stream."""
    _prepare_process()
    params, totals = (
        pickle.loads(
            b64decode(TaskContext.get().getLocalProperty(_BROADCAST_PARAMS_KEY))
        ),
        {},
    )
    for is_last, block in blocks:
        totals = reduce_by_key(chain(totals.items(), work(block, params)), add)
        if is_last:
            yield from (((key, task), value) for key, value in totals.items())


def _compute_task_stripes(
    work: MapFn,
    add: CombineFn,
    cut: SplitFn,
    orders: Any,
    number: int,
    blocks: Iterator,
) -> Iterator[tuple]:
    """Compute a task's totals for pass `number`, keyed by stripe."""
    _prepare_process()
    chunks_by_stripe = defaultdict(list)
    for key, total in reduce_by_key(
        chain.from_iterable(work(block, orders) for _, block in blocks), add
    ).items():
        for stripe, chunk in enumerate(cut(key, total)):
            chunks_by_stripe[stripe].append((key, chunk))
    return (
        (stripe, (number, keyed_sums))
        for stripe, keyed_sums in chunks_by_stripe.items()
    )


def _finalise_stripe(
    add: CombineFn,
    conclude: FinaliseFn,
    numbers: range,
    stripe: int,
    received: Iterator,
) -> list:
    _prepare_process()
    totals_by_pass = {pass_id: {} for pass_id in numbers}
    for _, (pass_id, keyed_sums) in received:
        totals_by_pass[pass_id] = reduce_by_key(
            chain(totals_by_pass[pass_id].items(), keyed_sums), add
        )
    return [conclude(stripe, list(totals_by_pass.values()))]


class CachedBlocks:
    """Blocks cached across passes. `work` maps a block and the pass parameters to keyed sums; `add` merges two sums."""

    def __init__(self, blocks: RDD, work: MapFn, add: CombineFn):
        self._cached = []
        self._changes = 0
        self._tasks = blocks.getNumPartitions()
        self._work = work
        self._add = add
        self._shuffled = []
        self._shuffles = 0
        self._keep(blocks.mapPartitions(_with_is_last_flag))
        _prepare_process()

    def _keep(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        if self._changes % _CHANGES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        self._sums = blocks.mapPartitionsWithIndex(
            partial(_compute_task_totals, self._work, self._add)
        )

    def change(self, update_fn: Callable[[Any], Any]) -> None:
        """Lazily apply `update_fn` to every block. It runs as part of the next pass rather than as a separate job."""
        self._changes += 1
        self._keep(self._cached[-1].mapValues(update_fn))

    def total(self, orders: Any, max_result_bytes: int) -> dict[Hashable, np.ndarray]:
        """Aggregate all blocks by key in one Spark job. `max_result_bytes` is an upper bound on the totals' size.

        The pass parameters (`orders`) must be plain data. They are sent as a job property so the RDD can be reused.
        """
        sums_rdd, add, num_groups, fan_in = self._sums, self._add, self._tasks, _FAN_IN
        while num_groups > min(max(_DRIVER_BYTES // max_result_bytes, 1), fan_in):
            rekeyed_rdd = sums_rdd.map(
                lambda entry: ((entry[0][0], entry[0][1] // fan_in), entry[1])
            )
            sums_rdd, num_groups = rekeyed_rdd.reduceByKey(add, num_groups), math.ceil(
                num_groups / fan_in
            )
        sums_rdd.context.setLocalProperty(
            _BROADCAST_PARAMS_KEY, b64encode(pickle.dumps(orders)).decode()
        )
        try:
            totals = reduce_by_key(
                ((key, value) for (key, _), value in sums_rdd.collect()), add
            )
        finally:
            sums_rdd.context.setLocalProperty(_BROADCAST_PARAMS_KEY, None)
        self.release(but=1)
        return totals

    def conclusions(
        self,
        orders: Any,
        cut: SplitFn,
        num_stripes: int,
        conclude: FinaliseFn,
        num_passes: int,
    ) -> list:
        """Aggregate by stripe on the executors in one Spark job, collecting only each stripe's `conclude` result.

        `conclude` receives the totals of the last `num_passes` passes, including this one. `num_passes` may grow by
        at most one per call. Totals from earlier passes are reread from their shuffle files.
        """
        self.forget_totals(but=num_passes - 1)
        compute_stripes = partial(
            _compute_task_stripes, self._work, self._add, cut, orders, self._shuffles
        )
        self._shuffled.append(
            self._cached[-1].mapPartitions(compute_stripes).partitionBy(num_stripes)
        )
        self._shuffles += 1
        finalise = partial(
            _finalise_stripe,
            self._add,
            conclude,
            range(self._shuffles - num_passes, self._shuffles),
        )
        results = (
            self._sums.context.union(self._shuffled)
            .mapPartitionsWithIndex(finalise)
            .collect()
        )
        self.release(but=1)
        return results

    def forget_totals(self, but: int = 0) -> None:
        while len(self._shuffled) > but:
            self._shuffled.pop(0).cleanShuffleDependencies()

    def release(self, but: int = 0) -> None:
        while len(self._cached) > but:
            self._cached.pop(0).unpersist()


@contextmanager
def kept_between_passes(
    spark: SparkSession, rows: RDD, work: MapFn, add: CombineFn
) -> Iterator[CachedBlocks]:
    """Cache the rows of an RDD as blocks, releasing the cache and shuffle files on exit."""
    get_workspace_dir(spark)
    blocks = CachedBlocks(rows, work, add)
    try:
        yield blocks
    finally:
        blocks.forget_totals()
        blocks.release()
