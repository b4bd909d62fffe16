"""Jobs that build training data from the feature table: samples, splits and scalers."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from piptide.errors import SettingError
from piptide.functions.sql import project
from piptide.operators import samples, scaling
from piptide.operators.partitioning import repartition_by_keys
from piptide.operators.samples import HAS_SPLIT, SAMPLE_KEY, WINDOW
from piptide.plans.reporting import (
    JobResult,
    finish_job,
    observe_metrics,
    write_with_metrics,
)
from piptide.session import configured
from piptide.sources.schemas import BAR_KEY, BARS, FEATURE_TABLE, MODEL_FEATURES
from piptide.sources.tables import (
    TableSource,
    read_table,
    write_partitioned,
    write_table,
)

SPLIT_SIZES = {
    f"{name}_samples": f"count_if(split = '{name}')"
    for name in ("train", "val", "test")
}
# Consecutive windows repeat long runs of values, so compression alone is smaller and faster than dictionary encoding.
_WINDOW_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
# Target rows per task, kept low because each task sorts and buffers its feature rows several times.
_TASK_ROWS = 100_000


def read_features(
    spark: SparkSession, features: TableSource, also_required: Sequence[str] = ()
) -> DataFrame:
    """Read the feature table, repartitioned by pair.

    For a stored table, which is cheap to count, the number of partitions scales with the row count.
    """
    df = read_table(
        spark,
        features,
        FEATURE_TABLE,
        (*BAR_KEY, *MODEL_FEATURES, "label", *also_required),
    )
    min_partitions = (
        1 if isinstance(features, DataFrame) else math.ceil(df.count() / _TASK_ROWS)
    )
    return repartition_by_keys(df, "pair", at_least=min_partitions)


def read_indexed_rows(
    spark: SparkSession,
    features: TableSource,
    window: int,
    also_required: Sequence[str] = (),
) -> DataFrame:
    """Read the feature table and add each row's sample index within its pair."""
    if window < 1:
        raise SettingError(f"The window must hold at least one row, not {window}")
    return samples.with_sample_index(
        read_features(spark, features, also_required), window
    )


def read_split_rows(
    spark: SparkSession,
    features: TableSource,
    window: int,
    with_val: bool,
    also_required: Sequence[str] = (),
) -> DataFrame:
    """Read the indexed feature rows and assign a train/test split, or train/val/test if `with_val` is set."""
    assign_split = (
        samples.with_train_val_test_split if with_val else samples.with_train_test_split
    )
    return assign_split(read_indexed_rows(spark, features, window, also_required))


def write_samples(
    spark: SparkSession,
    features: TableSource,
    output: str,
    window: int = WINDOW,
    include_current: bool = False,
) -> JobResult:
    """Write each pair's flattened windows with their target class to `samples`."""
    flat_windows = samples.with_flat_windows(
        read_indexed_rows(spark, features, window), window, include_current
    )
    samples_df = project(flat_windows, *SAMPLE_KEY, "sample_index", "features", "y")
    with configured(spark, _WINDOW_WRITE_OPTIONS):
        table, totals = write_with_metrics(
            samples_df, f"{output}/samples", samples="count(*)"
        )
    return finish_job("write_samples", output, table, **totals)


def split_samples(
    spark: SparkSession,
    features: TableSource,
    output: str,
    with_val: bool = False,
    window: int = WINDOW,
    bars: TableSource | None = None,
) -> JobResult:
    """Write each sample's split assignment to `split`, and pairs with too few samples to split to `left_out`.

    If `bars` is given, `left_out` also includes pairs that have prices but are missing from the feature table.
    """
    split_df = read_split_rows(spark, features, window, with_val)
    assignments = project(
        split_df.filter(HAS_SPLIT), *SAMPLE_KEY, "sample_index", "y", "split"
    )
    table, totals = write_with_metrics(assignments, f"{output}/split", **SPLIT_SIZES)
    pairs = split_df if bars is None else read_table(spark, bars, BARS, ["pair"])
    _, excluded_counts = write_with_metrics(
        samples.find_missing_pairs(pairs, table),
        f"{output}/left_out",
        pairs_left_out="count(*)",
    )
    return finish_job("split_samples", output, table, **totals, **excluded_counts)


def fit_flat_scaler(
    spark: SparkSession, features: TableSource, output: str, window: int = WINDOW
) -> JobResult:
    """Fit a standard scaler for flattened windows on each pair's first 80% of samples, and save it as `scaler`."""
    scaler = scaling.fit_flat_scaler(
        read_split_rows(spark, features, window, with_val=False), window
    )
    table, totals = write_with_metrics(scaler, f"{output}/scaler", pairs="count(*)")
    return finish_job("fit_flat_scaler", output, table, **totals)


def fit_sequence_scaler(
    spark: SparkSession,
    features: TableSource,
    output: str,
    window: int = WINDOW,
    include_val: bool = False,
) -> JobResult:
    """Fit one mean and scale per feature on each pair's stacked training sequences, and save them as `scaler`."""
    scaler = scaling.fit_sequence_scaler(
        read_split_rows(spark, features, window, with_val=True), window, include_val
    )
    table, totals = write_with_metrics(scaler, f"{output}/scaler", pairs="count(*)")
    return finish_job("fit_sequence_scaler", output, table, **totals)


def export_sequences(
    spark: SparkSession, features: TableSource, output: str, window: int = WINDOW
) -> JobResult:
    """Write standardised sequences to `sequences`, partitioned by split, and the fitted scaler to `scaler`."""
    split_df = read_split_rows(spark, features, window, with_val=True)
    scaler = write_table(
        scaling.fit_sequence_scaler(split_df, window), f"{output}/scaler"
    )
    sequences = project(
        scaling.build_scaled_sequences(split_df, scaler, window),
        *SAMPLE_KEY,
        "split",
        "y",
        "inputs",
    )
    sequences, observation = observe_metrics(sequences, **SPLIT_SIZES)
    with configured(spark, _WINDOW_WRITE_OPTIONS):
        table = write_partitioned(sequences, f"{output}/sequences", "split")
    return finish_job("export_sequences", output, table, **observation.get)
