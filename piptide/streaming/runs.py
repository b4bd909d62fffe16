"""Streaming job that monitors model runs as they log predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from piptide.functions.classes import PROBABILITY_COLUMNS
from piptide.functions.sql import aggregate, project
from piptide.operators.metrics import ACCURACY
from piptide.operators.outcomes import (
    PREDICTION_KEY,
    USABLE_PROBABILITIES,
    realised_moves,
    with_moves,
    with_profit,
)
from piptide.sources.schemas import BARS
from piptide.sources.tables import TableSource, read_table
from piptide.sources.versioned import VersionedTable, partition_by_quarter
from piptide.sources.workspace import materialize
from piptide.streaming.runtime import deduplicate_stream, start_foreach_batch


def weekly_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of `monitor_runs`."""
    schema = "run_id BIGINT, week_start DATE, outcomes BIGINT, accuracy DOUBLE, profit DOUBLE"
    return VersionedTable(
        spark, f"{output}/weekly", schema, partition_by_quarter("week_start")
    )


def monitor_runs(
    predictions: DataFrame, bars: TableSource, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each run's weekly accuracy and profit in `weekly`. The price `bars` are read once, at startup."""
    spark = predictions.sparkSession
    table = weekly_table(spark, output)
    moves = materialize(realised_moves(read_table(spark, bars, BARS)), "moves")
    valid_predictions = project(
        predictions.filter(USABLE_PROBABILITIES), *PREDICTION_KEY, *PROBABILITY_COLUMNS
    )
    weekly_metrics = aggregate(
        with_profit(
            with_moves(deduplicate_stream(valid_predictions, PREDICTION_KEY), moves)
        ),
        "run_id",
        "date_sub(target_date, weekday(target_date)) AS week_start",
        outcomes="count(*)",
        accuracy=ACCURACY,
        profit="sum(profit)",
    )
    key = ["run_id", "week_start"]
    return start_foreach_batch(
        weekly_metrics,
        lambda batch_df, batch_id: table.upsert(batch_df, key, batch_id),
        output,
        interval,
    )
