"""Test whether backtest profit is due to timing, using a circular permutation test and multiple-testing correction."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from piptide.functions.sql import aggregate, extend, literal, project
from piptide.operators.outcomes import BACKTEST, with_profit
from piptide.operators.skew import salted_join
from piptide.sources.workspace import materialize

# A rotation whose profit is within this tolerance of the observed profit counts as a tie.
PROFIT_TOLERANCE = 1e-12
# P-values are ranked within this many equal-width buckets, one task each; the driver combines the bucket totals.
_NUM_BUCKETS = 256


def _rotation_p_values(positions: pa.Array, returns: pa.Array) -> pa.Array:
    """Compute rotation p-values using FFT circular cross-correlation, in O(n log n) rather than O(n^2)."""
    p_values = []
    for position_series, return_series in zip(positions, returns):
        positions_fft, returns_fft = (
            np.fft.rfft(series.values.to_numpy())
            for series in (position_series, return_series)
        )
        profits = np.fft.irfft(positions_fft.conj() * returns_fft, len(position_series))
        p_values.append(np.mean(profits >= profits[0] - PROFIT_TOLERANCE))
    return pa.array(p_values, pa.float64())


def rotation_test(
    decisions_df: DataFrame, series_keys: Sequence[str] = BACKTEST
) -> DataFrame:
    """Compute `outcomes`, `total_profit`, `chance_profit` and `p_value` for each series of decisions.

    Rotating returns against positions preserves position frequency and holding periods, and removes only the timing.
    `chance_profit` is the mean profit over all rotations, including the observed one; `p_value` is the fraction that
    match or beat the observed profit. A series has one row per day, so the date range bounds the collected array.
    """
    per_series_df = aggregate(
        with_profit(decisions_df),
        *series_keys,
        outcomes="count(*)",
        total_profit="sum(profit)",
        chance_profit="sum(position) * avg(fwd_return)",
        days="sort_array(collect_list(struct(target_date, position, fwd_return)))",
    )
    p_value = arrow_udf(_rotation_p_values, "double")(
        "days.position", "days.fwd_return"
    )
    return per_series_df.withColumn("p_value", p_value).drop("days")


def _values_by_bucket(p_values_df: DataFrame, agg_expr: str, default: float) -> list:
    bucket_values = dict(aggregate(p_values_df, "band", figure=agg_expr).collect())
    return [bucket_values.get(bucket, default) for bucket in range(_NUM_BUCKETS + 1)]


def with_q_values(tests_df: DataFrame, key_cols: Sequence[str] = BACKTEST) -> DataFrame:
    """Add `q_value`, the lowest false discovery rate at which each test is significant (Benjamini and Hochberg, 1995).

    This needs an ascending running count and a descending running minimum over all p-values. Ties are grouped first,
    then each running aggregate is windowed per bucket and combined with the other buckets' totals. `tests_df` should
    be materialised.
    """
    p_values_df = extend(
        aggregate(tests_df, "p_value", ties="count(*)"),
        band=f"int(p_value * {_NUM_BUCKETS})",
    )
    p_values_df = materialize(p_values_df, "p-values")
    *rank_offsets, num_tests = accumulate(
        _values_by_bucket(p_values_df, "sum(ties)", 0), initial=0
    )
    rank_expr = f"{literal(rank_offsets)}[band] + sum(ties) OVER (PARTITION BY band ORDER BY p_value)"
    adjusted_df = extend(p_values_df, adjusted=f"p_value * {num_tests} / ({rank_expr})")

    suffix_mins = list(
        accumulate(
            _values_by_bucket(adjusted_df, "min(adjusted)", 1.0)[:0:-1],
            min,
            initial=1.0,
        )
    )[::-1]
    q_value = f"least({literal(suffix_mins)}[band], min(adjusted) OVER (PARTITION BY band ORDER BY p_value DESC))"
    joined_df = salted_join(
        tests_df,
        project(adjusted_df, "p_value", q_value=q_value),
        ["p_value"],
        (", ".join(key_cols), "p_value"),
    )
    return joined_df.select(*tests_df.columns, "q_value")
