"""Data-parallel training: split samples into cached shards of bounded size and aggregate results across them.

Samples are hash-partitioned by pair and date. This avoids skew from any one pair or day, makes each shard an unbiased
sample, and ensures that a shard recomputed after an executor failure has the same rows in the same order.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from piptide.functions.sql import extend
from piptide.operators.samples import SAMPLE_KEY
from piptide.sources.workspace import cached

SHARD_ROWS = 32_768
# Fixed rather than derived from the core count, so that the trained model doesn't depend on cluster size.
MIN_SHARDS = 8
# Tree aggregation limits: the maximum fan-in, and the memory budget for the partial sums merged in one place.
_FAN_IN, _MEETING_BYTES = 64, 64 << 20

COMPACT_FEATURES = "CAST(features AS ARRAY<FLOAT>)"


@dataclass(frozen=True)
class Shard:
    """In-memory samples within a task: `inputs` is the `features` matrix and `rows` holds the remaining columns."""

    number: int
    inputs: np.ndarray
    rows: pa.Table

    @classmethod
    def of(cls, samples: pa.Table, number: int = 0) -> Self:
        values = samples["features"].combine_chunks().flatten().to_numpy()
        return cls(
            number, values.reshape(len(samples), -1), samples.drop_columns("features")
        )

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy()

    def as_table(self) -> pa.Table:
        offsets = np.arange(len(self.inputs) + 1, dtype=np.int32) * self.inputs.shape[1]
        return self.rows.append_column(
            "features", pa.ListArray.from_arrays(offsets, self.inputs.ravel())
        )

    def with_outputs(self, outputs: np.ndarray, names: Sequence[str]) -> pa.Table:
        return pa.table(
            [*self.rows.columns, *outputs.astype(np.float64).T],
            names=[*self.rows.column_names, *names],
        )


# Returns one row of outputs per sample in a shard.
Predictor = Callable[[Shard], np.ndarray]
# Builds a shard from its deserialised rows and its shard number.
ShardLoader = Callable[[pa.Table, int], Shard]


def _predict_batches(
    shards: Iterable[Shard], predictor: Predictor, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for shard in shards:
        yield from shard.with_outputs(predictor(shard), names).to_batches()


def output_schema(samples: StructType, names: Sequence[str]) -> StructType:
    """Return the sample schema with `features` replaced by the named output columns."""
    passthrough_fields = [field for field in samples if field.name != "features"]
    return StructType(
        passthrough_fields + [StructField(name, DoubleType()) for name in names]
    )


def predict(
    samples: DataFrame, predictor: Predictor, names: Sequence[str]
) -> DataFrame:
    """Replace `features` with the predictor's named outputs, batch by batch and without a shuffle."""

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _predict_batches(
            (Shard.of(pa.table(batch)) for batch in batches if len(batch)),
            predictor,
            names,
        )

    return extend(samples, features=COMPACT_FEATURES).mapInArrow(
        predict_partition, output_schema(samples.schema, names)
    )


def _serialize_batches(
    batches: Iterator[pa.RecordBatch], piece_bytes: int | None
) -> Iterator[pa.RecordBatch]:
    """Serialise a partition to Arrow IPC bytes, which later passes load into numpy without per-value conversion."""
    if non_empty_batches := [batch for batch in batches if len(batch)]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, non_empty_batches[0].schema) as writer:
            writer.write_table(
                pa.Table.from_batches(non_empty_batches).combine_chunks()
            )
        content = sink.getvalue()
        partition_id = TaskContext.get().partitionId()
        chunk_size = piece_bytes or len(content)
        for offset in range(0, len(content), chunk_size):
            chunk = content[offset : offset + chunk_size].to_pybytes()
            yield pa.record_batch(
                {"number": [partition_id], "start": [offset], "content": [chunk]}
            )


def serialize_partitions(rows: DataFrame, piece_bytes: int | None = None) -> DataFrame:
    """Serialise each non-empty partition, optionally in chunks: partition `number`, `start` offset and `content`."""
    return rows.mapInArrow(
        partial(_serialize_batches, piece_bytes=piece_bytes),
        "number BIGINT, start BIGINT, content BINARY",
    )


def _deserialize_shard(
    number: int, content: bytes | pa.Buffer, loader: ShardLoader
) -> Shard:
    return loader(pa.ipc.open_stream(content).read_all(), number)


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch], loader: ShardLoader
) -> Iterator[Shard]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["number"], batch["start"], batch["content"])
    )
    for shard_id, chunk_rows in groupby(rows, lambda row: row[0].as_py()):
        content = b"".join(
            chunk.as_buffer()
            for *_, chunk in sorted(chunk_rows, key=lambda row: row[1].as_py())
        )
        yield _deserialize_shard(shard_id, content, loader)


def _sum_vectors(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(vectors)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"total": [total.tobytes()]})


def _sum_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_vectors(
        np.frombuffer(value.as_py()) for batch in batches for value in batch["total"]
    )


@dataclass(frozen=True)
class ShardedDataset:
    """A dataset of `rows` samples with `schema`, in `count` partitions. A shard's chunks are contiguous in `packed`."""

    packed: DataFrame
    schema: StructType
    count: int
    rows: int
    opener: ShardLoader = Shard.of

    def total(
        self, map_fn: Callable[[Shard], Sequence[np.ndarray]], shapes: Sequence[tuple]
    ) -> list[np.ndarray]:
        """Apply `map_fn` to every shard and sum the resulting arrays, of the given `shapes`, in one Spark job."""
        loader = self.opener

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = map(map_fn, _deserialize_shards(batches, loader))
            return _sum_vectors(
                np.concatenate(arrays, axis=None, dtype=np.float64)
                for arrays in results
            )

        sizes = [math.prod(shape) for shape in shapes]
        fan_in = min(max(_MEETING_BYTES // (8 * sum(sizes)), 2), _FAN_IN)
        partial_sums_df, num_partitions = (
            self.packed.mapInArrow(aggregate_partition, "total BINARY"),
            self.count,
        )
        while num_partitions > fan_in:
            num_partitions = math.ceil(num_partitions / fan_in)
            repartitioned_df = extend(
                partial_sums_df, place=f"int(spark_partition_id() DIV {fan_in})"
            ).repartitionById(num_partitions, "place")
            partial_sums_df = repartitioned_df.mapInArrow(
                _sum_partial_sums, "total BINARY"
            )
        total = sum(
            (np.frombuffer(row.total) for row in partial_sums_df.collect()),
            np.zeros(sum(sizes)),
        )
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(total, np.cumsum(sizes)[:-1]), shapes)
        ]

    def among(self, shard_ids: range) -> Self:
        """Filter the dataset to a contiguous range of shards."""
        filtered_df = self.packed.filter(
            f"number >= {shard_ids.start} AND number < {shard_ids.stop}"
        )
        return replace(self, packed=filtered_df, count=min(len(shard_ids), self.count))

    def dealt_to(self, num_tasks: int) -> Self:
        """Coalesce the shards into at most `num_tasks` partitions. Each task emits one sum for all of its shards."""
        return replace(
            self,
            packed=self.packed.coalesce(num_tasks),
            count=min(num_tasks, self.count),
        )

    def as_rdd(self) -> RDD:
        """Return the shards as an RDD. Each shard must have been serialised as a single chunk."""
        loader = self.opener
        return self.packed.rdd.map(
            lambda row: _deserialize_shard(row.number, row.content, loader)
        )

    def predict(self, predictor: Predictor, names: Sequence[str]) -> DataFrame:
        """Like the module-level `predict`, but read from the cached shards."""
        schema = output_schema(self.schema, names)
        loader = self.opener
        return self.packed.mapInArrow(
            lambda batches: _predict_batches(
                _deserialize_shards(batches, loader), predictor, names
            ),
            schema,
        )


def compute_shard_count(
    rows: int, shard_rows: int, multiple_of: int = MIN_SHARDS
) -> int:
    return multiple_of * max(math.ceil(rows / shard_rows / multiple_of), 1)


def draw(seed: int) -> str:
    """Return a SQL expression that hashes each sample's key to a deterministic pseudo-random number."""
    return f"xxhash64({', '.join(SAMPLE_KEY)}, {seed})"


@contextmanager
def sharded(
    samples: DataFrame,
    rows: int,
    seed: int = 0,
    shard_rows: int = SHARD_ROWS,
    multiple_of: int = MIN_SHARDS,
) -> Iterator[ShardedDataset]:
    """Cache `samples` in shards of up to about `shard_rows` rows until the context exits. `rows` is the row count."""
    num_shards = compute_shard_count(rows, shard_rows, multiple_of)
    hashed_df = extend(samples, features=COMPACT_FEATURES, draw=draw(seed))
    sorted_df = (
        hashed_df.repartition(num_shards, "draw")
        .sortWithinPartitions("draw", *SAMPLE_KEY)
        .drop("draw")
    )
    with cached(serialize_partitions(sorted_df)) as serialized_df:
        yield ShardedDataset(serialized_df, samples.schema, num_shards, rows)
