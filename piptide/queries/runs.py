"""Queries over logged model runs: prediction metrics, backtests and training history."""

from pyspark.sql import DataFrame, SparkSession

from piptide.operators import metrics, outcomes
from piptide.plans import runs as jobs
from piptide.sources.histories import history_rows
from piptide.sources.tables import read_input_table
from piptide.sources.workspace import new_workspace_path


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input_table(spark, data_dir, name)
        for name in ("run_predictions", "price_bars")
    ]


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.outcomes(*_read_inputs(spark, data_dir))


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and the actual price movement for each valid prediction."""
    return jobs.match_outcomes(
        spark, *_read_inputs(spark, data_dir), new_workspace_path(spark, "outcomes")
    ).table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes by actual and predicted class for each run."""
    return metrics.confusion(
        metrics.count_matrices(_load_outcomes(spark, data_dir), "run_id")
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and class."""
    return jobs.report_classes(
        spark, *_read_inputs(spark, data_dir), new_workspace_path(spark, "reports")
    ).table


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, macro averages and weighted averages for each run, in long format."""
    return metrics.summary(
        metrics.count_matrices(_load_outcomes(spark, data_dir), "run_id")
    )


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's log loss, averaged both over predictions and over batch means, as in a training loop."""
    return metrics.cross_entropy(_load_outcomes(spark, data_dir))


def backtest_cumulative_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative profit per run and pair, with a buy-and-hold baseline."""
    metric_columns = (
        "position",
        "fwd_return",
        "profit",
        "cumulative_profit",
        "buy_and_hold",
    )
    return outcomes.backtest(_load_outcomes(spark, data_dir)).select(
        *outcomes.PREDICTION_KEY, *metric_columns
    )


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total profit, trade count, win count and maximum drawdown per run and pair."""
    return jobs.report_backtests(
        spark, *_read_inputs(spark, data_dir), new_workspace_path(spark, "reports")
    ).table


def backtest_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether profit per run and pair significantly beats random timing, correcting for multiple testing."""
    return jobs.report_significance(
        spark, *_read_inputs(spark, data_dir), new_workspace_path(spark, "reports")
    ).table


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by accuracy within each pair, including their hyperparameters and the majority-class baseline."""
    return metrics.leaderboard(
        _load_outcomes(spark, data_dir), read_input_table(spark, data_dir, "model_runs")
    )


def training_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss curves of all runs in long format."""
    result = jobs.load_histories(
        spark,
        read_input_table(spark, data_dir, "model_runs"),
        new_workspace_path(spark, "histories"),
    )
    return result.table.drop("model_type")


def best_training_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's best step and early stopping step, to help detect overfitting."""
    return metrics.best_steps(
        history_rows(read_input_table(spark, data_dir, "model_runs"))
    )
