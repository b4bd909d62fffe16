"""Intermediate tables stored under the cluster's `spark.checkpoint.dir` so that they survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from piptide.errors import SettingError
from piptide.sources import files


def get_workspace_dir(spark: SparkSession) -> str:
    """Return this application's directory in shared storage. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise SettingError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="piptide-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return f"{root.rstrip('/')}/piptide/{context.applicationId}"


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the workspace directory."""
    return f"{get_workspace_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to the workspace and read them back, truncating the lineage and freezing the values."""
    path = new_workspace_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def distribute_file(spark: SparkSession, path: str) -> str:
    """Distribute a file to each executor's local disk once and return its `SparkFiles` name."""
    # Spark identifies added files by name only, so use a uniquely named copy to avoid collisions between models.
    staged_path = new_workspace_path(spark, posixpath.basename(path))
    files.copy(spark, path, staged_path)
    spark.sparkContext.addFile(staged_path)
    return posixpath.basename(staged_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
