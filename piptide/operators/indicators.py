"""Technical indicators over a price series with one valid bar per pair and day.

Window sizes are in bars, not calendar days, and all windows share one shuffle by pair. Each transformation adds
columns; Spark prunes those that the caller doesn't select.
"""

from pyspark.sql import DataFrame

from piptide.functions.classes import LABEL_THRESHOLD, direction_label
from piptide.functions.numbers import log_ratio
from piptide.functions.sql import extend, literal
from piptide.operators.bars import BY_DATE
from piptide.operators.smoothing import (
    DecayedSum,
    block_window_spec,
    carried_state_or,
    with_decayed_sums,
)

SHORT_WINDOW, LONG_WINDOW = 7, 30
WILDER_PERIOD = 14
FAST_PERIOD = 12
SLOW_PERIOD = 26
SIGNAL_PERIOD = 9

# State columns that summarise a pair's full history for the smoothed indicators.
SMOOTHING_STATE = (
    "gain_sum",
    "loss_sum",
    "gain_share",
    "range_sum",
    "fast_average",
    "slow_average",
    "signal_average",
)


def rolling(agg_expr: str, size: int, first_index: int = 0) -> str:
    """Aggregate the last `size` values of a column that starts at `first_index`; null until the window is full."""
    return f"if(bar_index >= {first_index + size - 1}, {agg_expr} OVER ({BY_DATE} ROWS {size - 1} PRECEDING), NULL)"


RETURN_COLUMNS = {
    "log_return_7d_mean": rolling("avg(log_return)", SHORT_WINDOW, first_index=1),
    "log_return_7d_std": rolling(
        "stddev_samp(log_return)", SHORT_WINDOW, first_index=1
    ),
    "daily_range": "high - low",
    "open_close_change": "close - open",
}
BAND_COLUMNS = {
    "close_30d_ma": rolling("avg(close)", LONG_WINDOW),
    "close_30d_std": rolling("stddev_samp(close)", LONG_WINDOW),
    "bb_pos": "try_divide(close - close_30d_ma, close_30d_std)",
}


def with_bar_index(series: DataFrame) -> DataFrame:
    """Add the columns that the indicators require: `bar_index` (0-based per pair), `previous_close`, `log_return`."""
    return extend(
        series,
        bar_index=f"row_number() OVER ({BY_DATE}) - 1",
        previous_close=f"lag(close) OVER ({BY_DATE})",
        log_return=log_ratio("close", "previous_close"),
    )


def with_returns(series: DataFrame) -> DataFrame:
    """Add the short-term mean and volatility of the log return, the daily range and the open-to-close change."""
    return extend(series, **RETURN_COLUMNS)


def with_bollinger_band(series: DataFrame) -> DataFrame:
    """Add the moving average and standard deviation of the close, and its z-score as `bb_pos`."""
    return extend(series, **BAND_COLUMNS)


def _seeded_ema(value: str, period: int, first_index: int = 0) -> DecayedSum:
    """Define an exponential moving average seeded with the simple average of its first `period` values.

    Each of those values is scaled up to cancel exactly the decay that it accumulates by the seed index.
    """
    decay = 1 - 2 / (period + 1)
    seed_index = first_index + period - 1
    seed_weight = f"pow({literal(decay)}, bar_index - {seed_index}) / {period}"
    return DecayedSum(
        f"({value} * if(bar_index <= {seed_index}, {seed_weight}, {literal(1 - decay)}))",
        decay,
    )


def with_smoothed_indicators(
    series: DataFrame,
    period: int = WILDER_PERIOD,
    fast: int = FAST_PERIOD,
    slow: int = SLOW_PERIOD,
    signal: int = SIGNAL_PERIOD,
) -> DataFrame:
    """Add true range, RSI and ATR over `period`, and the MACD line, signal and histogram, from full pair history."""
    wilder_decay = 1 - 1 / period
    max_range = (
        "greatest(high - low, abs(high - previous_close), abs(low - previous_close))"
    )
    true_range = f"if(previous_close IS NULL, NULL, {max_range})"
    macd = f"if(bar_index >= {slow - 1}, fast_average - slow_average, NULL)"
    df = with_decayed_sums(
        series,
        gain_sum=DecayedSum("greatest(close - previous_close, 0D)", wilder_decay),
        loss_sum=DecayedSum("greatest(previous_close - close, 0D)", wilder_decay),
        range_sum=DecayedSum(true_range, wilder_decay),
        fast_average=_seeded_ema("close", fast),
        slow_average=_seeded_ema("close", slow),
    )
    df = with_decayed_sums(df, signal_average=_seeded_ema(macd, signal, slow - 1))
    # While the price is flat, both sums decay towards zero at the same rate, so forward-fill the last gain ratio.
    ratio_on_change = (
        "if(close != previous_close, try_divide(gain_sum, gain_sum + loss_sum), NULL)"
    )
    gain_ratio = carried_state_or(df, "gain_share", ratio_on_change)
    weight_sum = f"(1 - pow({literal(wilder_decay)}, bar_index)) * {period}"
    return extend(
        df,
        gain_share=f"last({gain_ratio}, true) OVER ({block_window_spec(wilder_decay)} ROWS UNBOUNDED PRECEDING)",
        rsi=f"if(bar_index >= {period}, 100 * gain_share, NULL)",
        true_range=true_range,
        atr=f"if(bar_index >= {period}, try_divide(range_sum, {weight_sum}), NULL)",
        macd=macd,
        macd_signal=f"if(bar_index >= {slow + signal - 2}, signal_average, NULL)",
        macd_hist="macd - macd_signal",
    )


def label_columns(threshold: float) -> dict[str, str]:
    return {
        "fwd_return": log_ratio(f"lead(close) OVER ({BY_DATE})", "close"),
        "label": direction_label("fwd_return", threshold),
        "label_date": f"lead(bar_date) OVER ({BY_DATE})",
    }


def with_labels(series: DataFrame, threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Add the log return to the next bar, its direction as `label`, and that bar's date as `label_date`."""
    return extend(series, **label_columns(threshold))
