"""Build model samples (a lookback window of features and the next row's label) and split them chronologically."""

from pyspark.sql import DataFrame

from piptide.functions.sql import aggregate, array, extend, literal, project
from piptide.operators.bars import BY_DATE, FULL_SERIES_WINDOW
from piptide.sources.schemas import MODEL_FEATURES

WINDOW = 30
TRAIN_SHARE = 0.8
# Fractions for the train/validation/test split. The validation fraction equals the test fraction.
TRAIN_AND_VAL_SHARE, TEST_SHARE = 0.85, 0.15
FOLDS = 5

SAMPLE_KEY = ("pair", "target_date")
IS_SAMPLE_ROW = "(sample_index >= 0)"
HAS_SPLIT = "(split IS NOT NULL)"
FEATURE_VECTOR = array(MODEL_FEATURES)


def with_sample_index(features_df: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add `target_date`, the class label `y`, `sample_index`, and the per-pair sample count `samples`.

    The first `window` rows of each pair get negative indexes: they are not samples and only provide lookback history.
    """
    return extend(
        features_df,
        target_date="bar_date",
        y="label + 1",
        sample_index=f"row_number() OVER ({BY_DATE}) - {window + 1}L",
        samples=f"count(*) OVER ({FULL_SERIES_WINDOW}) - {window}",
    )


def lookback(
    step_expr: str, window: int = WINDOW, include_current: bool = False
) -> str:
    """Return SQL collecting `step_expr` over `window` rows ending at the previous (or current) row, oldest first."""
    end_lag = 0 if include_current else 1
    return f"collect_list({step_expr}) OVER ({BY_DATE} ROWS BETWEEN {end_lag + window - 1} PRECEDING AND {end_lag} PRECEDING)"


def with_flat_windows(
    rows: DataFrame, window: int = WINDOW, include_current: bool = False
) -> DataFrame:
    """Filter indexed rows to samples, with each lookback window flattened into `features` in row-major order."""
    return extend(
        rows, features=f"flatten({lookback(FEATURE_VECTOR, window, include_current)})"
    ).filter(IS_SAMPLE_ROW)


def get_latest_windows(features_df: DataFrame, window: int = WINDOW) -> DataFrame:
    """Flatten each pair's last `window` rows into `features` for the next forecast. Shorter series are dropped."""
    recent_df = extend(features_df, age=f"row_number() OVER ({BY_DATE} DESC)").filter(
        f"age <= {window}"
    )
    windows_df = aggregate(
        recent_df,
        "pair",
        window_start="min(bar_date)",
        window_end="max(bar_date)",
        steps=f"sort_array(collect_list(struct(bar_date, {FEATURE_VECTOR} AS step)))",
    )
    return extend(
        windows_df.filter(f"size(steps) = {window}"), features="flatten(steps.step)"
    ).drop("steps")


def with_train_test_split(rows: DataFrame) -> DataFrame:
    """Add `split`: a chronological 80% train, 20% test split per pair. It is null if either set would be empty."""
    return extend(
        rows,
        train_samples=f"floor({literal(TRAIN_SHARE)} * samples)",
        split=f"""CASE
            WHEN NOT {IS_SAMPLE_ROW} OR train_samples <= 0 THEN NULL
            WHEN sample_index < train_samples THEN 'train'
            ELSE 'test'
        END""",
    )


def with_train_val_test_split(rows: DataFrame) -> DataFrame:
    """Add `split`: 70% train, 15% val and 15% test per pair. It is null if any set would be empty."""
    val_fraction = literal(TEST_SHARE / TRAIN_AND_VAL_SHARE)
    return extend(
        rows,
        train_and_val_samples=f"floor({literal(TRAIN_AND_VAL_SHARE)} * samples)",
        train_samples=f"train_and_val_samples - ceil({val_fraction} * train_and_val_samples)",
        split=f"""CASE
            WHEN NOT {IS_SAMPLE_ROW} OR train_samples <= 0 THEN NULL
            WHEN sample_index < train_samples THEN 'train'
            WHEN sample_index < train_and_val_samples THEN 'val'
            ELSE 'test'
        END""",
    )


def assign_test_folds(rows: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add `test_fold` to indexed rows (0 for the earliest, never-tested rows), dropping pairs with too few samples.

    Each pair's series ends in `num_folds` equal-sized test blocks. Fold k trains on samples with test_fold < k.
    """
    blocks_from_end = (
        f"(samples - 1 - sample_index) DIV greatest(samples DIV {num_folds + 1}, 1)"
    )
    return extend(
        rows.filter(f"samples > {num_folds}"),
        test_fold=f"int(greatest({num_folds} - {blocks_from_end}, 0))",
    )


def get_fold_samples(rows: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Return only the sample rows from `assign_test_folds`."""
    return assign_test_folds(rows, num_folds).filter(IS_SAMPLE_ROW)


def expand_fold_roles(rows: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Return one row per sample in each expanding-window fold, with its train or test `role`."""
    folds_df = project(
        get_fold_samples(rows, num_folds),
        "*",
        fold=f"explode(sequence(greatest(test_fold, 1), {num_folds}))",
    )
    return extend(folds_df, role="if(fold = test_fold, 'test', 'train')")


def find_missing_pairs(pairs_df: DataFrame, included_df: DataFrame) -> DataFrame:
    """Return the distinct pairs in `pairs_df` that are missing from `included_df`."""
    union_df = project(pairs_df, "pair", included="false").unionByName(
        project(included_df, "pair", included="true")
    )
    return (
        aggregate(union_df, "pair", included="max(included)")
        .filter("NOT included")
        .drop("included")
    )


def check_training_readiness(
    pairs_df: DataFrame, features_df: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return sample and class counts per pair, with `status` set to the first failed training check or 'ok'."""
    counts_df = aggregate(
        with_train_test_split(with_sample_index(features_df, window)),
        "pair",
        feature_rows="count(*)",
        samples=f"count_if({IS_SAMPLE_ROW})",
        train_samples="count_if(split = 'train')",
        classes=f"bit_count(bit_or(if({IS_SAMPLE_ROW}, shiftleft(1, y), 0)))",
        train_classes="bit_count(bit_or(if(split = 'train', shiftleft(1, y), 0)))",
    )
    status = """CASE
        WHEN samples = 0 THEN 'no_samples'
        WHEN train_samples = 0 THEN 'empty_split'
        WHEN train_classes < 3 THEN 'missing_class'
        ELSE 'ok'
    END"""
    return extend(
        project(pairs_df, "pair").distinct().join(counts_df, "pair", "left").fillna(0),
        status=status,
    )
