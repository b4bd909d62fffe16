"""Shared streaming helpers for file sources, deduplication and starting queries."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from piptide.sources.checks import require_path
from piptide.sources.schemas import INPUT_TABLES


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of the given input table."""
    require_path(spark, path)
    return (
        spark.readStream.schema(INPUT_TABLES[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key. State never expires, because a duplicate can arrive at any time.

    Streaming deduplication has no map-side step, so exact duplicates are first dropped within each Arrow batch.
    Otherwise every duplicate of a hot key would be shuffled to the same partition.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates(list(key))


def _start_query(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    writer_with_trigger = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer_with_trigger.option(
        "checkpointLocation", f"{output}/checkpoint"
    ).start()


def start_parquet_sink(
    df: DataFrame, output: str, name: str, interval: str | None
) -> StreamingQuery:
    """Append to a Parquet table. The sink's metadata log hides files of uncommitted batches from Spark readers."""
    return _start_query(
        df.writeStream.format("parquet").option("path", f"{output}/{name}"),
        output,
        interval,
    )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass new and updated rows to `process_batch`, which must be idempotent: a crash can replay the last batch."""
    return _start_query(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
        interval,
    )
