"""The feature table: indicators, sentiment features and labels computed from prices joined with daily sentiment."""

from pyspark.sql import DataFrame

from piptide.functions.classes import LABEL_THRESHOLD
from piptide.functions.sql import extend, project
from piptide.operators import indicators
from piptide.operators.bars import BY_DATE
from piptide.operators.indicators import (
    LONG_WINDOW,
    SHORT_WINDOW,
    SIGNAL_PERIOD,
    SLOW_PERIOD,
    rolling,
)
from piptide.sources.schemas import FEATURE_TABLE

# The net price change has the same sign as the rolling mean log return, without its floating-point rounding errors.
_PRICE_TREND = f"sign(close - lag(close, {LONG_WINDOW}) OVER ({BY_DATE}))"

# Rolling mean and volatility of sentiment, its deviation from that mean, and its agreement with price moves.
SENTIMENT_COLUMNS = {
    "sentiment_7d_mean": rolling("avg(sentiment)", SHORT_WINDOW),
    "sentiment_7d_std": rolling("stddev_samp(sentiment)", SHORT_WINDOW),
    "sentiment_delta": "sentiment - sentiment_7d_mean",
    "return_x_sentiment": "log_return * sentiment",
    "confluence": f"if({_PRICE_TREND} = sign({rolling('avg(sentiment)', LONG_WINDOW)}), 1, 0)",
}
SENTIMENT_FEATURES = ("sentiment", *SENTIMENT_COLUMNS)

# The MACD signal line has the longest warm-up of any feature.
WARM_UP_ROWS = SLOW_PERIOD + SIGNAL_PERIOD - 2


def with_sentiment_features(series: DataFrame) -> DataFrame:
    """Add the sentiment features to an indexed series (see `with_bar_index`) with a `sentiment` column."""
    return extend(series, **SENTIMENT_COLUMNS)


def with_all_features(
    series: DataFrame, threshold: float = LABEL_THRESHOLD
) -> DataFrame:
    """Add all features and the label to an indexed series with sentiment. Values are null where not yet defined."""
    # Add these in one projection so that aggregates over the same window frame share a single pass.
    rolling_exprs = (
        indicators.RETURN_COLUMNS | indicators.BAND_COLUMNS | SENTIMENT_COLUMNS
    )
    return indicators.with_smoothed_indicators(
        extend(series, **rolling_exprs, **indicators.label_columns(threshold))
    )


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no null features or labels.

    After the warm-up, only `bb_pos` (in a flat market) and `fwd_return` (on a series' last row) can be null.
    Checking only these lets Spark prune every indicator that the caller doesn't select.
    """
    complete_df = df.filter(
        f"bar_index >= {WARM_UP_ROWS} AND bb_pos IS NOT NULL AND fwd_return IS NOT NULL"
    )
    return project(complete_df, *FEATURE_TABLE.names)


def feature_table(series: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Build the feature table from a series of valid bars with sentiment."""
    return filter_complete_rows(
        with_all_features(indicators.with_bar_index(series), threshold)
    )
