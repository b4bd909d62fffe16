"""Queries for price ingestion, data quality and technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from piptide.functions.sql import project
from piptide.operators import bars, diagnostics, indicators
from piptide.operators.partitioning import repartition_by_keys
from piptide.plans import prices as jobs
from piptide.sources.schemas import BAR_KEY
from piptide.sources.tables import read_input_table, table_path
from piptide.sources.workspace import new_workspace_path


def ingest_price_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily bars from each pair's latest valid payload."""
    return jobs.ingest_payloads(
        spark,
        table_path(data_dir, "price_payloads"),
        new_workspace_path(spark, "prices"),
    ).table


def price_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed payload, reporting its date range if valid or its rejection reason otherwise."""
    return jobs.audit_payloads(
        spark,
        table_path(data_dir, "price_payloads"),
        new_workspace_path(spark, "audit"),
    ).table


def upsert_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all valid payloads into the price history and return it with each bar's change type."""
    payloads_df, history_df = (
        read_input_table(spark, data_dir, name)
        for name in ("price_payloads", "price_bars")
    )
    return jobs.merge_payloads(
        spark, payloads_df, new_workspace_path(spark, "history"), history_df
    ).table.drop("fetched_at")


def price_bar_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, invalid, inconsistent, flat and late bars in the stored history, per pair."""
    return bars.quality(read_input_table(spark, data_dir, "price_bars"))


def load_valid_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated bars with valid prices, partitioned by pair."""
    return repartition_by_keys(
        bars.filter_valid_bars(read_input_table(spark, data_dir, "price_bars")), "pair"
    )


def price_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business-day gaps in each series, where a one-day return actually spans several days."""
    return bars.find_calendar_gaps(load_valid_series(spark, data_dir))


def return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns, their 7-day rolling mean and volatility, and intraday price changes."""
    df = indicators.with_returns(
        indicators.with_bar_index(load_valid_series(spark, data_dir))
    )
    rolling_columns = ("log_return_7d_mean", "log_return_7d_std")
    return project(
        df, *BAR_KEY, "log_return", *rolling_columns, "daily_range", "open_close_change"
    )


def band_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the close's 30-day moving average, standard deviation and Bollinger Band position."""
    df = indicators.with_bollinger_band(
        indicators.with_bar_index(load_valid_series(spark, data_dir))
    )
    return project(df, *BAR_KEY, "close_30d_ma", "close_30d_std", "bb_pos")


def _select_smoothed_indicators(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    df = indicators.with_smoothed_indicators(
        indicators.with_bar_index(load_valid_series(spark, data_dir))
    )
    return project(df, *BAR_KEY, *columns)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index (RSI) over each pair's full history."""
    return _select_smoothed_indicators(spark, data_dir, "rsi")


def convergence_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12/26-day MACD with its 9-day signal line and histogram."""
    return _select_smoothed_indicators(
        spark, data_dir, "macd", "macd_signal", "macd_hist"
    )


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and its 14-day smoothed average (ATR)."""
    return _select_smoothed_indicators(spark, data_dir, "true_range", "atr")


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as sell (-1), hold (0) or buy (1) based on the log return to the next bar."""
    return project(
        indicators.with_labels(load_valid_series(spark, data_dir)),
        *BAR_KEY,
        "fwd_return",
        "label"
    )


def approx_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-pair thresholds that would roughly balance the three label classes."""
    return diagnostics.estimate_balanced_thresholds(
        indicators.with_labels(load_valid_series(spark, data_dir))
    )
