"""Compute the recurrence y[t] = decay * y[t-1] + x[t] per pair using only window functions.

Unrolled, y[t] = decay^t * sum(x[i] / decay^i for i <= t), which is a running sum. Because decay^-t overflows on long
series, t restarts in each block, and each block adds the previous block's final sum. Blocks are long enough that older
terms have weights below 1e-30, far below double precision. The cost is linear in the row count, with no joins, no
Python UDFs and no shuffle beyond partitioning by pair.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from piptide.functions.sql import extend, literal

_NEGLIGIBLE_WEIGHT = 1e-30


class DecayedSum(NamedTuple):
    """A recurrence's input expression x (nulls count as 0) and its decay factor between 0 and 1."""

    term: str
    decay: float


def _block_rows(decay: float) -> int:
    """Return the block size, rounded up to a power of four so that similar decays share blocks and a single sort."""
    return 4 ** max(
        0, math.ceil(math.log(math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay), 4))
    )


def _block_column(decay: float) -> str:
    return f"block_of_{_block_rows(decay)}"


def block_window_spec(decay: float) -> str:
    """Return a per-pair, date-ordered window spec that avoids another sort after `with_decayed_sums`."""
    return f"PARTITION BY pair ORDER BY {_block_column(decay)}, bar_index"


def carried_state_or(df: DataFrame, name: str, default_expr: str) -> str:
    """Return SQL that reads the `carried` state on `replayed` rows of a resumed series, else `default_expr`."""
    return (
        f"if(replayed, carried.{name}, {default_expr})"
        if "carried" in df.columns
        else default_expr
    )


def with_decayed_sums(df: DataFrame, **sums: DecayedSum) -> DataFrame:
    """Add one column per named recurrence. Requires a zero-based `bar_index` within each pair."""
    block_exprs = {}
    running_sum_exprs = {}
    result_exprs = {}
    for name, (term, decay) in sums.items():
        block_size = _block_rows(decay)
        block_col = _block_column(decay)
        block_sum_col = f"{name}_in_block"
        if block_col not in df.columns:
            block_exprs[block_col] = f"bar_index DIV {block_size}"
        weight = f"pow({literal(decay)}, bar_index % {block_size})"
        running_sum_exprs[
            block_sum_col
        ] = f"""sum(coalesce({carried_state_or(df, name, term)}, 0D) / {weight})
            OVER (PARTITION BY pair, {block_col} ORDER BY bar_index ROWS UNBOUNDED PRECEDING)"""
        prev_block_sum = f"""last(if(bar_index % {block_size} = {block_size - 1}, {block_sum_col}, NULL), true)
            OVER ({block_window_spec(decay)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        result_exprs[name] = (
            f"{weight} * ({block_sum_col} + coalesce({prev_block_sum}, 0D) * {literal(decay**block_size)})"
        )
    return extend(
        extend(extend(df, **block_exprs) if block_exprs else df, **running_sum_exprs),
        **result_exprs,
    )
