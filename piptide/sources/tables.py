"""Read and write tables with declared schemas."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from piptide.errors import InputError
from piptide.session import configured
from piptide.sources import files
from piptide.sources.checks import (
    claim_output_path,
    get_feed_column_renames,
    require_columns,
    require_path,
    with_missing_columns,
)
from piptide.sources.csv_files import read_csv
from piptide.sources.schemas import INPUT_TABLES

# A job input: a table path, or a DataFrame that is cheap to evaluate more than once.
TableSource = str | DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit partition discovery to one task per core instead of one task per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return configured(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def disable_partition_coalescing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily stop AQE coalescing small shuffle partitions, as partitioned writes cost per file, not per byte."""
    return configured(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    )


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a known schema."""
    try:
        with limit_listing_parallelism(spark):
            df = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        require_path(spark, path)
        raise
    return df if df.columns == schema.names else df.selectExpr(*schema.names)


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory using its declared schema."""
    return scan_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_current_manifest(spark: SparkSession, path: str) -> dict | None:
    """Return the latest manifest of a `VersionedTable`, or None if the path has no manifest."""
    manifest_names = [
        name
        for name in files.list_names(spark, f"{path}/versions")
        if name.endswith(".json")
    ]
    return (
        files.read_json(spark, f"{path}/versions/{max(manifest_names)}")
        if manifest_names
        else None
    )


def read_table(
    spark: SparkSession,
    source: TableSource,
    schema: StructType,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read and validate a job input. Paths ending in '.csv' are read as CSV, others as plain or versioned Parquet.

    The news feed's column names are accepted as aliases. Missing columns are filled with nulls unless they are
    `required`. All columns are required by default.
    """
    required = schema.names if required is None else required
    if isinstance(source, DataFrame):
        renames = get_feed_column_renames(source.columns, schema)
        for feed_name, name in renames.items():
            source = source.withColumn(
                feed_name, source[feed_name].try_cast(schema[name].dataType)
            )
        source = source.withColumnsRenamed(renames) if renames else source
        require_columns(source.columns, required, "The input")
        return with_missing_columns(source, schema)
    if source.rstrip("/").endswith(".csv"):
        return read_csv(spark, source, schema, required)
    manifest = read_current_manifest(spark, source)
    paths = (
        [
            f"{source}/data/{folder}/{partition}"
            for partition, folder in manifest["folders"].items()
        ]
        if manifest
        else [source]
    )
    try:
        with limit_listing_parallelism(spark):
            stored_df = spark.read.parquet(*paths)
    except AnalysisException as error:
        require_path(spark, source)
        raise InputError(f"{source} holds no Parquet files") from error
    if manifest or get_feed_column_renames(stored_df.columns, schema):
        return read_table(spark, stored_df, schema, required).select(*schema.names)
    require_columns(stored_df.columns, required, source)
    return scan_parquet(spark, source, schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    claim_output_path(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(
    df: DataFrame, path: str, columns: Sequence[str], keep_others: bool = False
) -> None:
    """Write Parquet partitioned by `columns`. With `keep_others`, overwrite only the partitions present in `df`."""
    claim_output_path(df.sparkSession, path)
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    with disable_partition_coalescing(df.sparkSession):
        writer.partitionBy(*columns).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, column: str, keep_others: bool = False
) -> DataFrame:
    """Call `write_partitions` with a single partition column and read back the full table."""
    write_partitions(df, path, [column], keep_others)
    return scan_parquet(df.sparkSession, path, df.schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame by scanning zero files. Unlike an empty list, this needs no Python worker."""
    return spark.read.schema(schema).parquet()


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, such as a loss curve, without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=spark_schema.names), spark_schema
    ).coalesce(1)
