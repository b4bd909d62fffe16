"""Input and output validation that fails fast with a clear error message."""

import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from piptide.errors import InputError, SettingError
from piptide.sources import files
from piptide.sources.schemas import FEED_COLUMN_NAMES


def require_path(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise InputError(f"Input not found: {path}")


def require_columns(
    columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    columns = list(columns)
    missing_columns = [name for name in required_columns if name not in columns]
    if missing_columns:
        raise InputError(
            f"{source} lacks the required columns {missing_columns}; it has {columns}"
        )


def get_feed_column_renames(
    columns: Sequence[str], schema: StructType
) -> dict[str, str]:
    """Map news feed column names to schema names for columns that are present only under their feed name."""
    missing_columns = [name for name in schema.names if name not in columns]
    return {
        FEED_COLUMN_NAMES[name]: name
        for name in missing_columns
        if FEED_COLUMN_NAMES.get(name) in columns
    }


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Claim an output path with a hidden sibling marker file, so that piptide only overwrites its own tables."""
    parent_dir, table_name = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent_dir, f".{table_name}.piptide")
    if not files.exists(spark, marker_path):
        if files.list_names(spark, path):
            raise SettingError(
                f"{path} holds data that piptide didn't write; choose another output folder"
            )
        files.write_bytes(spark, marker_path, b"")


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any schema columns missing from the DataFrame as typed nulls."""
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(null_columns) if null_columns else df
