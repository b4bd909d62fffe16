"""CSV export for downstream tools."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from piptide.plans.reporting import JobResult, finish_job, observe_metrics
from piptide.sources.checks import require_columns, require_path
from piptide.sources.csv_files import scan_csv, write_csv


def export_csv(
    spark: SparkSession, table: str, output: str, partition_by: Sequence[str] = ()
) -> JobResult:
    """Export any stage's Parquet table to `table.csv`, optionally partitioned by columns such as pair or date."""
    require_path(spark, table)
    source_df = spark.read.parquet(table)
    require_columns(source_df.columns, partition_by, table)
    observed_df, observation = observe_metrics(source_df, exported="count(*)")
    write_csv(observed_df, f"{output}/table.csv", partition_by=partition_by)
    return finish_job(
        "export_csv",
        output,
        scan_csv(spark, f"{output}/table.csv", source_df.schema),
        **observation.get,
    )
