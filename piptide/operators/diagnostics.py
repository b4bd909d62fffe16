"""Feature and label diagnostics to review before training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from piptide.functions.classes import direction_label
from piptide.functions.numbers import correlation_from_moments, pearson_corr
from piptide.functions.sql import aggregate, array, extend, literal, project, struct
from piptide.operators.bars import BY_DATE
from piptide.sources.schemas import MODEL_FEATURES

LABELS = (-1, 0, 1)


def label_distribution(
    labelled_df: DataFrame, thresholds_bp: Sequence[int] = (10, 20, 40)
) -> DataFrame:
    """Compute the row count and percentage of each label, per pair and threshold in basis points."""
    count_exprs = (
        struct(
            threshold_bp=literal(threshold),
            label=literal(label),
            label_rows=f"count_if({direction_label('fwd_return', threshold / 10_000)} = {label})",
        )
        for threshold in thresholds_bp
        for label in LABELS
    )
    per_pair = aggregate(
        labelled_df, "pair", cells=array(count_exprs), total="count(*)"
    )
    return extend(
        project(per_pair, "pair", "inline(cells)", "total"),
        pct="100 * label_rows / total",
    ).drop("total")


def estimate_balanced_thresholds(
    labelled_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the terciles of each pair's forward returns, with a relative rank error of at most 1 / accuracy."""
    terciles = f"percentile_approx(fwd_return, {literal([1 / 3, 2 / 3])}, {accuracy})"
    per_pair = aggregate(
        labelled_df.filter("fwd_return IS NOT NULL"),
        "pair",
        observations="count(*)",
        cuts=terciles,
    )
    return project(
        per_pair, "pair", "observations", sell_below="cuts[0]", buy_above="cuts[1]"
    )


def correlations(
    features: DataFrame, columns: Sequence[str] = (*MODEL_FEATURES, "fwd_return")
) -> DataFrame:
    """Compute the pairwise Pearson correlations of `columns` for each currency pair.

    The covariance matrix is aggregated one row at a time, which keeps the generated code small enough to compile.
    """
    exploded_df = project(
        features, "pair", *columns, f"posexplode({array(columns)}) AS (a, value)"
    )
    covariance_row = array(f"covar_pop(value, {other})" for other in columns)
    window_spec = "PARTITION BY pair ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    covariance_df = aggregate(
        exploded_df, "pair", "a", observations="count(*)", line=covariance_row
    )
    covariance_df = extend(
        covariance_df, variances=f"collect_list(line[a]) OVER ({window_spec})"
    )
    return project(
        project(covariance_df, "*", "posexplode(line) AS (b, covariance)").filter(
            "a < b"
        ),
        "pair",
        feature_a=f"{literal(columns)}[a]",
        feature_b=f"{literal(columns)}[b]",
        observations="observations",
        correlation=correlation_from_moments(
            "covariance", "variances[a]", "variances[b]", "observations"
        ),
    )


def sentiment_lead_lag(series: DataFrame, max_lag: int = 5) -> DataFrame:
    """Cross-correlate sentiment with the log return `lead_rows` rows later, per pair and offset within `max_lag`."""
    leads = array(
        f"lead(log_return, {offset}) OVER ({BY_DATE})"
        for offset in range(-max_lag, max_lag + 1)
    )
    exploded_df = project(
        extend(series, shifted=leads),
        "pair",
        "sentiment",
        "posexplode(shifted) AS (n, later_return)",
    )
    return aggregate(
        exploded_df,
        "pair",
        f"n - {max_lag} AS lead_rows",
        observations="count(later_return)",
        correlation=pearson_corr("sentiment", "later_return"),
    )
