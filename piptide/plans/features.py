"""Jobs that build the feature table."""

from pyspark.sql import DataFrame, SparkSession

from piptide.functions.classes import CLASS_NAMES, LABEL_THRESHOLD
from piptide.operators import sentiment
from piptide.operators.bars import VALID_PRICES, deduplicate_bars, invalid_bars
from piptide.operators.features import filter_complete_rows, with_all_features
from piptide.operators.indicators import with_bar_index
from piptide.operators.partitioning import repartition_by_keys
from piptide.plans.reporting import (
    JobResult,
    finish_job,
    observe_metrics,
    write_with_metrics,
)
from piptide.sources import schemas
from piptide.sources.tables import TableSource, read_table


def _read_daily_sentiment(spark: SparkSession, logits: TableSource) -> DataFrame:
    logits_df = read_table(
        spark, logits, schemas.ARTICLE_LOGITS, ("article_id", "published_at", "logits")
    )
    return sentiment.aggregate_daily_sentiment(sentiment.get_distinct_scores(logits_df))


def _write_features(
    job: str, prices: DataFrame, series: DataFrame, output: str, threshold: float
) -> JobResult:
    _, validation_metrics = write_with_metrics(
        invalid_bars(prices), f"{output}/invalid_bars", invalid_bars="count(*)"
    )
    label_count_exprs = {
        name: f"count_if(label = {index - 1})" for index, name in enumerate(CLASS_NAMES)
    }
    features_df, observation = observe_metrics(
        with_all_features(with_bar_index(series), threshold), **label_count_exprs
    )
    table, totals = write_with_metrics(
        filter_complete_rows(features_df), f"{output}/features", feature_rows="count(*)"
    )
    label_counts = observation.get
    label_pct = {
        name: 100 * count / max(sum(label_counts.values()), 1)
        for name, count in label_counts.items()
    }
    return finish_job(
        job,
        output,
        table,
        **totals,
        **validation_metrics,
        label_rows=label_counts,
        label_pct=label_pct,
    )


def build_features(
    spark: SparkSession,
    bars: TableSource,
    logits: TableSource,
    output: str,
    threshold: float = LABEL_THRESHOLD,
) -> JobResult:
    """Build the feature table from price bars and language model logits, and overwrite `features` with it.

    Invalid bars go to `invalid_bars`. The label distribution is measured before incomplete rows are dropped.
    """
    prices = read_table(spark, bars, schemas.BARS)
    series = sentiment.build_merged_series(prices, _read_daily_sentiment(spark, logits))
    return _write_features("build_features", prices, series, output, threshold)


def build_features_from_merged(
    spark: SparkSession,
    merged: TableSource,
    output: str,
    threshold: float = LABEL_THRESHOLD,
) -> JobResult:
    """Like `build_features`, but from bars already joined with sentiment, such as the output of `score_and_merge`."""
    prices = read_table(spark, merged, schemas.MERGED_SERIES)
    series = deduplicate_bars(
        prices.filter(VALID_PRICES).fillna(0.0, "sentiment"), "sentiment"
    )
    return _write_features(
        "build_features_from_merged",
        prices,
        repartition_by_keys(series, "pair"),
        output,
        threshold,
    )
