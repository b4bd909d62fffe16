"""Jobs that report on the predictions and training histories of logged model runs."""

from pyspark.sql import DataFrame, SparkSession

from piptide.functions.classes import PROBABILITY_COLUMNS, class_name, class_probability
from piptide.functions.sql import extend, literal, project
from piptide.operators import metrics, outcomes, significance
from piptide.operators.outcomes import PREDICTION_KEY, USABLE_PROBABILITIES
from piptide.plans.reporting import (
    JobResult,
    finish_job,
    observe_metrics,
    write_with_metrics,
)
from piptide.sources import schemas
from piptide.sources.histories import history_rows, runs_without_history
from piptide.sources.tables import TableSource, read_table
from piptide.sources.workspace import materialize


def _read_inputs(
    spark: SparkSession, predictions: TableSource, bars: TableSource
) -> tuple[DataFrame, DataFrame]:
    predictions_df = read_table(
        spark,
        predictions,
        schemas.RUN_PREDICTIONS,
        (*PREDICTION_KEY, *PROBABILITY_COLUMNS),
    )
    return predictions_df, read_table(spark, bars, schemas.BARS)


def match_outcomes(
    spark: SparkSession, predictions: TableSource, bars: TableSource, output: str
) -> JobResult:
    """Join predictions to realised price moves and write the predicted and actual classes to `outcomes`.

    Predictions with invalid probabilities or no outcome yet are excluded and counted in the report.
    """
    predictions_df, prices = _read_inputs(spark, predictions, bars)
    joined = outcomes.with_moves(
        outcomes.distinct_predictions(predictions_df),
        outcomes.realised_moves(prices),
        "left",
    )
    observed_df, observation = observe_metrics(
        extend(joined, usable=f"{USABLE_PROBABILITIES} IS TRUE"),
        unusable="count_if(NOT usable)",
        without_outcome="count_if(usable AND y IS NULL)",
    )
    outcomes_df = project(
        observed_df.filter("usable AND y IS NOT NULL"),
        *PREDICTION_KEY,
        "fwd_return",
        actual=class_name("y"),
        predicted=class_name("predicted"),
        p_actual=class_probability("y"),
    )
    table, totals = write_with_metrics(
        outcomes_df, f"{output}/outcomes", outcomes="count(*)"
    )
    return finish_job("match_outcomes", output, table, **totals, **observation.get)


def report_classes(
    spark: SparkSession, predictions: TableSource, bars: TableSource, report_dir: str
) -> JobResult:
    """Write precision, recall, F1 and support per run and class to `classes`."""
    confusion_matrices = metrics.count_matrices(
        outcomes.outcomes(*_read_inputs(spark, predictions, bars)), "run_id"
    )
    report = project(
        metrics.class_report(confusion_matrices),
        "run_id",
        "class_name",
        "precision",
        "recall",
        "f1",
        "support",
    )
    table, totals = write_with_metrics(
        report, f"{report_dir}/classes", outcomes="coalesce(sum(support), 0)"
    )
    return finish_job("report_classes", report_dir, table, **totals)


def report_backtests(
    spark: SparkSession, predictions: TableSource, bars: TableSource, report_dir: str
) -> JobResult:
    """Write profit, trades, wins and maximum drawdown per run and pair to `backtests`."""
    summary = outcomes.backtest_summary(
        outcomes.outcomes(*_read_inputs(spark, predictions, bars))
    )
    metric_exprs = {"backtests": "count(*)", "profitable": "count_if(total_profit > 0)"}
    table, totals = write_with_metrics(
        summary, f"{report_dir}/backtests", **metric_exprs
    )
    return finish_job("report_backtests", report_dir, table, **totals)


def report_significance(
    spark: SparkSession,
    predictions: TableSource,
    bars: TableSource,
    report_dir: str,
    level: float = 0.05,
) -> JobResult:
    """Test each run's profit on each pair against random trade timing, and write the results to `significance`.

    `p_value` is unadjusted, and `q_value` is corrected for multiple testing. For each, the report counts the
    backtests that are significant at `level`.
    """
    test_results = materialize(
        significance.rotation_test(
            outcomes.outcomes(*_read_inputs(spark, predictions, bars))
        ),
        "tests",
    )
    table, totals = write_with_metrics(
        significance.with_q_values(test_results),
        f"{report_dir}/significance",
        backtests="count(*)",
        significant_alone=f"count_if(p_value <= {literal(level)})",
        discoveries=f"count_if(q_value <= {literal(level)})",
    )
    return finish_job("report_significance", report_dir, table, **totals)


def load_histories(spark: SparkSession, runs: TableSource, output: str) -> JobResult:
    """Write all loss curves to `history`. Runs without one are written to `unreadable` with the reason."""
    runs_df = read_table(
        spark, runs, schemas.MODEL_RUNS, ("run_id", "model_type", "history")
    )
    table, totals = write_with_metrics(
        history_rows(runs_df), f"{output}/history", steps="count(*)"
    )
    unreadable_runs = runs_without_history(runs_df, table)
    _, unreadable_counts = write_with_metrics(
        unreadable_runs, f"{output}/unreadable", unreadable_runs="count(*)"
    )
    return finish_job("load_histories", output, table, **totals, **unreadable_counts)
