"""Shards that store compact feature rows and build their sliding windows on demand inside each task.

Consecutive windows overlap in all but one row, so materialized samples take `window` times the space of the feature
table. Instead, each pair's series is split into segments of consecutive samples, each prefixed with the lookback rows
for its first window. Only these narrow rows are shuffled and stored, and a long series can span several shards.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from piptide.functions.sql import extend, project
from piptide.models.shards import (
    COMPACT_FEATURES,
    Shard,
    ShardedDataset,
    draw,
    serialize_partitions,
    compute_shard_count,
)
from piptide.operators.samples import FEATURE_VECTOR
from piptide.session import configured
from piptide.sources.workspace import cached, new_workspace_path

_STRETCH_SAMPLES, _SHARD_SAMPLES = 1024, 8192
_SCALER_COLUMNS = ("mean", "scale")
# Cap the Arrow batch size so that a task receives only a few shards at a time, however many it processes.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
# Each pool file has a single row group, so splitting it for parallelism would only add empty tasks.
_WHOLE_FILE_SCAN_CONF = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
}
# Every buffer between the file and the worker (mostly off-heap) grows to fit the largest value. Pools are therefore
# written in small chunks, one per Parquet page, in a single row group so that one task reads them all.
_CHUNK_BYTES = 256 << 10
_POOL_WRITE_OPTIONS = {
    "maxRecordsPerFile": 0,
    "parquet.block.size": 1 << 40,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": "false",
}
# Maximum number of shards per pool. This bounds the pool size regardless of the number of workers.
_POOL_SHARDS = 8


def _split_into_segments(
    rows: DataFrame, window: int, columns: Sequence[str]
) -> DataFrame:
    """Emit each row once per segment (`stretch`) that needs it, with its offset (`place`), negative for lookback."""
    size = _STRETCH_SAMPLES
    first = f"greatest(sample_index, 0) DIV {size}"
    last = f"least(sample_index + {window}, samples - 1) DIV {size}"
    required_df = rows.filter(f"samples > 0 AND sample_index >= {-window}")
    exploded_df = extend(required_df, stretch=f"explode(sequence({first}, {last}))")
    return project(
        exploded_df,
        *columns,
        "features",
        "stretch",
        place=f"int(sample_index - stretch * {size})",
    )


def _serialize_segments(
    stretches: DataFrame, count: int, piece_bytes: int | None = None
) -> DataFrame:
    sorted_df = stretches.repartition(count, "pair", "stretch").sortWithinPartitions(
        "pair", "stretch", "place"
    )
    return serialize_partitions(sorted_df.drop("stretch"), piece_bytes)


def _sliding_windows(steps: np.ndarray, window: int) -> np.ndarray:
    """Return a view whose row n is the flattened window of `window` time steps starting at step n."""
    return sliding_window_view(steps.ravel(), window * steps.shape[1])[
        :: steps.shape[1]
    ]


def _build_full_shard(
    stretches: pa.Table, number: int, window: int, columns: Sequence[str]
) -> Shard:
    series = Shard.of(stretches)
    windows = _sliding_windows(series.inputs, window)
    target_idx = np.flatnonzero(series.column("place") >= 0)
    target_rows = series.rows.select(columns).take(target_idx)
    if "mean" not in stretches.column_names:
        return Shard(number, windows[target_idx - window], target_rows)

    inputs = np.empty((len(target_idx), windows.shape[1]), np.float32)
    segment_starts = np.flatnonzero(series.column("place")[target_idx] == 0)
    for start, stop in pairwise([*segment_starts, len(target_idx)]):
        mean, scale = (
            stretches[name][target_idx[start]].values.to_numpy()
            for name in _SCALER_COLUMNS
        )
        inputs[start:stop] = (
            windows[target_idx[start] - window :][: stop - start] - mean
        ) / scale
    return Shard(number, inputs, target_rows)


@contextmanager
def window_shards(
    rows: DataFrame,
    window: int,
    columns: Sequence[str],
    samples: int,
    scaler: DataFrame | None = None,
) -> Iterator[ShardedDataset]:
    """Cache the samples in the indexed `rows` with their `columns`, for models that don't depend on sample order.

    Windows are built from the `features` array column if present, otherwise from the model features. If a flattened
    `scaler` is given, windows are standardised and pairs missing from the scaler are dropped.
    """
    features_df = (
        rows if "features" in rows.columns else extend(rows, features=FEATURE_VECTOR)
    )
    segments = _split_into_segments(features_df, window, columns)
    count = compute_shard_count(samples, _SHARD_SAMPLES)
    if scaler is None:
        segments = extend(segments, features=COMPACT_FEATURES)
    else:
        scaler_exprs = {
            name: f"if(place = 0, {name}, NULL)" for name in _SCALER_COLUMNS
        }
        segments = extend(
            segments.join(scaler.select("pair", *_SCALER_COLUMNS), "pair"),
            **scaler_exprs,
        )
    build_shard = partial(_build_full_shard, window=window, columns=list(columns))
    with configured(rows.sparkSession, _SMALL_BATCH_CONF), cached(
        _serialize_segments(segments, count)
    ) as shards_df:
        yield ShardedDataset(
            shards_df, rows.select(*columns).schema, count, samples, build_shard
        )


@dataclass(frozen=True)
class _LazyWindows:
    """Lazy array of the `windows` at the indices in `places`. Only the requested rows are materialized."""

    windows: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, lines: slice | np.ndarray) -> np.ndarray:
        return self.windows[self.places[lines]]

    def __array__(
        self, dtype: np.dtype | None = None, copy: bool | None = None
    ) -> np.ndarray:
        return np.asarray(self[:], dtype)


def _build_sampled_shard(
    pool: pa.Table, number: int, window: int, columns: Sequence[str], shares: int
) -> Shard:
    series = Shard.of(pool)
    assigned_idx = np.flatnonzero(
        (series.column("place") >= 0) & (series.column("share") == number % shares)
    )
    target_idx = assigned_idx[
        series.column("draw")[assigned_idx].argsort(kind="stable")
    ]
    inputs = _LazyWindows(_sliding_windows(series.inputs, window), target_idx - window)
    return Shard(number, inputs, series.rows.select(columns).take(target_idx))


@contextmanager
def shuffled_shards(
    rows: DataFrame,
    window: int,
    columns: Sequence[str],
    samples: int,
    seed: int,
    shard_rows: int,
    workers: int,
) -> Iterator[ShardedDataset]:
    """Shuffle and shard the samples in indexed `rows` with `features`, for data-parallel training on `workers` workers.

    Segments are hash-partitioned into pools, and each pool's samples are randomly assigned to a few consecutive shards
    of up to about `shard_rows` rows. Each pool is written once to the shared workspace, and scanning a subset of shards
    reads only their pools. A shard builds its `inputs` lazily, so a worker holds one batch of windows at a time.
    """
    spark = rows.sparkSession
    count = compute_shard_count(samples, shard_rows, workers)
    shares = max(size for size in range(1, _POOL_SHARDS + 1) if workers % size == 0)
    segments = extend(
        _split_into_segments(rows, window, columns),
        features=COMPACT_FEATURES,
        draw=draw(seed),
    )
    pools = _serialize_segments(
        extend(segments, share=f"pmod(hash(draw), {shares})"),
        count // shares,
        _CHUNK_BYTES,
    )
    pools.write.options(**_POOL_WRITE_OPTIONS).partitionBy("number").parquet(
        path := new_workspace_path(spark, "pools")
    )

    stored_df = spark.read.schema(pools.schema).parquet(path)
    shard_id_exprs = (
        f"number * {shares} + {share} AS number" for share in range(shares)
    )
    scans = (
        project(stored_df, shard_id_expr, "start", "content")
        for shard_id_expr in shard_id_exprs
    )
    build_shard = partial(
        _build_sampled_shard, window=window, columns=list(columns), shares=shares
    )
    with configured(spark, _SMALL_BATCH_CONF | _WHOLE_FILE_SCAN_CONF):
        yield ShardedDataset(
            reduce(DataFrame.union, scans),
            rows.select(*columns).schema,
            count,
            samples,
            build_shard,
        )
