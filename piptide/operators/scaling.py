"""Standardisation of model inputs, fitted per pair on training samples only.

A scaler is a DataFrame with one row per pair: `observations` and the arrays `mean` and `scale`. It grows with the
number of pairs, so it is never collected. It is joined on pair, the samples' existing partition key.
"""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from piptide.functions.sql import aggregate, extend, literal, project
from piptide.operators.samples import FEATURE_VECTOR, HAS_SPLIT, WINDOW, lookback
from piptide.sources.schemas import MODEL_FEATURES

# Inputs with a standard deviation below this are treated as constant: centred but not scaled.
MIN_SCALE = 1e-12


def _safe_scale(stddev: str) -> str:
    return f"if({stddev} < {literal(MIN_SCALE)}, 1D, {stddev})"


def _fit_weighted_scaler(
    df: DataFrame, values_expr: str, weight_col: str, *keys: str
) -> DataFrame:
    """Compute the element-wise mean and population standard deviation, using `weight_col` as frequency weights."""
    weight = expr(f"double({weight_col})")
    moments = Summarizer.metrics("mean", "variance").summary(
        array_to_vector(expr(values_expr)), weight
    )
    stats_df = df.groupBy("pair", *keys).agg(
        expr(f"sum({weight_col}) AS observations"),
        expr(f"sum({weight_col} * {weight_col}) AS squared_copies"),
        moments.alias("moments"),
    )
    arrays_df = stats_df.withColumns(
        {
            name: vector_to_array(expr(f"moments.{name}"))
            for name in ("mean", "variance")
        }
    )
    # Summarizer returns the unbiased weighted variance; undo the bias correction to get the population variance.
    stddevs = "transform(variance, unbiased -> sqrt(unbiased * (1 - squared_copies / pow(observations, 2))))"
    scale = f"transform({stddevs}, deviation -> {_safe_scale('deviation')})"
    return project(arrays_df, "pair", *keys, "observations", "mean", scale=scale)


def _compute_range_contributions(df: DataFrame, window: int) -> DataFrame:
    """Compute head and tail contributions to the sum and sum of squares per pair, window step and feature.

    With n training samples, step s covers the n rows starting at row s. With rows grouped into blocks of n, that range
    is a suffix of one block (`head`) plus a prefix of the next (tail). Values are centred on the last head row. This
    `pivot` lies within the range, which avoids catastrophic cancellation and makes a constant range sum to exactly 0.
    """
    indexed_df = project(
        df,
        "pair",
        n="train_samples",
        place=f"sample_index + {window}",
        features=FEATURE_VECTOR,
    )
    head_tail_expr = f"stack(2, true, least(place, {window - 1}), false, place - n + 1) AS (head, step)"
    ranges_df = project(
        indexed_df.filter(f"n > 0 AND place < n + {window - 1}"), "*", head_tail_expr
    )
    ranges_df = extend(ranges_df, block="step DIV greatest(n, 1)")
    ranges_df = ranges_df.filter(
        "step >= 0 AND head = (block = place DIV greatest(n, 1))"
    )
    pivots_df = extend(
        ranges_df,
        pivots="max_by(features, if(head, place, NULL)) OVER (PARTITION BY pair, block)",
    )
    exploded_df = project(
        pivots_df, "* EXCEPT (features)", "posexplode(features) AS (feature, value)"
    )
    sum_exprs = {
        f"{side}_{name}": f"sum(if({condition}, {term}, 0))"
        for side, condition in (("head", "head"), ("tail", "NOT head"))
        for name, term in (("sum", "offset"), ("squares", "offset * offset"))
    }
    offsets_df = extend(exploded_df, pivot="pivots[feature]", offset="value - pivot")
    return aggregate(
        offsets_df,
        "pair",
        "n",
        "block",
        "step",
        "feature",
        pivot="max(pivot)",
        **sum_exprs,
    )


def fit_flat_scaler(df: DataFrame, window: int = WINDOW) -> DataFrame:
    """Fit a mean and scale for each position in the flattened training windows.

    Expects all indexed rows with their split. The moments of every step come from running sums over the narrow rows,
    so windows are never materialised and the cost doesn't grow with the window size.
    """

    def moment_expr(name: str) -> str:
        window_spec = "PARTITION BY pair, feature, block ORDER BY step"
        return f"(sum(head_{name}) OVER ({window_spec} DESC) + sum(tail_{name}) OVER ({window_spec})) / n"

    moments_df = extend(
        _compute_range_contributions(df, window),
        shift=moment_expr("sum"),
        square=moment_expr("squares"),
    )
    stats_df = extend(
        moments_df,
        mean="pivot + shift",
        scale=_safe_scale("sqrt(greatest(square - shift * shift, 0))"),
    )
    sorted_stats = "sort_array(collect_list(struct(step, feature, mean, scale)))"
    per_pair_df = aggregate(stats_df, "pair", observations="max(n)", cells=sorted_stats)
    return project(per_pair_df, "pair", "observations", "cells.mean", "cells.scale")


def _fit_stacked(df: DataFrame, window: int, *keys: str) -> DataFrame:
    """Fit on the first `fitted` windows without building them, weighting each row by how many windows contain it."""
    weighted_df = extend(
        df,
        copies=f"least(sample_index + {window}, fitted - 1) - greatest(sample_index + 1, 0) + 1",
    )
    return _fit_weighted_scaler(
        weighted_df.filter("train_samples > 0 AND copies > 0"),
        FEATURE_VECTOR,
        "copies",
        *keys,
    )


def fit_sequence_scaler(
    df: DataFrame, window: int = WINDOW, include_val: bool = False
) -> DataFrame:
    """Fit a mean and scale per feature over the stacked training windows, optionally including validation windows.

    Expects all indexed rows with their train/validation/test split.
    """
    return _fit_stacked(
        extend(df, fitted="train_and_val_samples" if include_val else "train_samples"),
        window,
    )


def _join_scaler(df: DataFrame, scaler_df: DataFrame) -> DataFrame:
    return df.join(project(scaler_df, "pair", "mean", "scale"), "pair")


def _standardise(values_expr: str) -> str:
    return f"transform({values_expr}, (value, n) -> (value - mean[n]) / scale[n])"


def scale_flat_windows(samples_df: DataFrame, scaler_df: DataFrame) -> DataFrame:
    """Standardise `features` with each pair's scaler. Pairs without a scaler are dropped."""
    return extend(
        _join_scaler(samples_df, scaler_df), features=_standardise("features")
    ).drop("mean", "scale")


def scale_steps(df: DataFrame, scaler_df: DataFrame) -> DataFrame:
    """Add each row's standardised model features as the `features` array. Pairs without a scaler are dropped."""
    return scale_flat_windows(extend(df, features=FEATURE_VECTOR), scaler_df)


def build_scaled_sequences(
    df: DataFrame, scaler_df: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return samples that have a split, with their standardised window as `inputs`. Scaling precedes windowing."""
    windows_df = extend(
        _join_scaler(df, scaler_df),
        inputs=lookback(_standardise(FEATURE_VECTOR), window),
    )
    return windows_df.drop("mean", "scale").filter(HAS_SPLIT)


def explode_scaler_by_position(scaler_df: DataFrame) -> DataFrame:
    """Explode a scaler into one row per pair and `feature_index`."""
    exploded_df = project(
        scaler_df,
        "* EXCEPT (mean, scale)",
        "posexplode(arrays_zip(mean, scale)) AS (feature_index, cell)",
    )
    return project(exploded_df, "* EXCEPT (cell)", "cell.*")


def explode_scaler_by_feature(scaler_df: DataFrame) -> DataFrame:
    """Explode a sequence scaler into one row per pair and `feature` name."""
    return extend(
        explode_scaler_by_position(scaler_df),
        feature=f"{literal(MODEL_FEATURES)}[feature_index]",
    )


def compute_refit_skew(df: DataFrame, window: int = WINDOW) -> DataFrame:
    """Compute the mean shift and scale ratio per pair and feature from refitting the sequence scaler on train + val."""
    fits_df = project(
        df,
        "*",
        "stack(2, 'train', train_samples, 'refit', train_and_val_samples) AS (fit, fitted)",
    )
    agg_exprs = {
        f"{fit}_{name}": f"max(if(fit = '{fit}', {name}, NULL))"
        for fit in ("train", "refit")
        for name in ("mean", "scale")
    }
    return extend(
        aggregate(
            explode_scaler_by_feature(_fit_stacked(fits_df, window, "fit")),
            "pair",
            "feature",
            **agg_exprs,
        ),
        mean_shift="(refit_mean - train_mean) / train_scale",
        scale_ratio="refit_scale / train_scale",
    )
