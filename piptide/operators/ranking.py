"""Distributed row numbering for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from piptide.sources.workspace import materialize

# Top-N results of up to this many rows are ranked in a single task.
SINGLE_TASK_ROWS = 10_000


def with_rank(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, for groups of any size. `order_by` must have no ties, and keys no nulls.

    Rows are range-partitioned into roughly equal parts. A row's rank is its row number within its partition plus the
    group's row count in earlier partitions. Range boundaries come from sampling, so the partitioned data is
    materialized: a retried task must see the same boundaries.
    """
    range_df = df.repartitionByRange(*group_keys, *order_by).withColumn(
        "range_id", spark_partition_id()
    )
    range_df = materialize(range_df, "ranges")
    range_keys = [*group_keys, "range_id"]
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("range_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = coalesce(F.sum("count").over(preceding_window), lit(0)).alias(
        "rows_before"
    )
    offsets_df = range_df.groupBy(*range_keys).count().select(*range_keys, rows_before)
    rank = col("rows_before") + row_number().over(
        Window.partitionBy(*range_keys).orderBy(*order_by)
    )
    return range_df.join(offsets_df, range_keys).select(
        *df.columns, rank.alias(rank_col)
    )


def top_n_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
    single_task_rows: int = SINGLE_TASK_ROWS,
) -> DataFrame:
    """Return the top `n` rows with a 1-based rank. `order_by` must define a total order."""
    if n <= single_task_rows:
        return (
            df.orderBy(*order_by)
            .limit(n)
            .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
        )
    return (
        with_rank(df, (), order_by, rank_col)
        .filter(col(rank_col) <= n)
        .withColumn(rank_col, col(rank_col).cast("int"))
    )
