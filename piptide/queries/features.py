"""Queries for the feature table and the samples, splits and scalers derived from it."""

from pyspark.sql import DataFrame, SparkSession

from piptide.functions.sql import project
from piptide.operators import (
    diagnostics,
    features,
    indicators,
    samples,
    scaling,
    sentiment,
)
from piptide.plans import datasets, rebuild
from piptide.plans import features as jobs
from piptide.queries.sentiment import daily_sentiment
from piptide.sources.schemas import BAR_KEY
from piptide.sources.tables import read_input_table, table_path
from piptide.sources.workspace import materialize, new_workspace_path


def _load_merged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.build_merged_series(
        read_input_table(spark, data_dir, "price_bars"),
        daily_sentiment(spark, data_dir),
    )


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table as a lazy plan, so Spark can prune unused columns."""
    return features.feature_table(_load_merged_series(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: prices, daily sentiment, 19 model features, the forward return and a label."""
    input_dfs = (
        read_input_table(spark, data_dir, name)
        for name in ("price_bars", "article_logits")
    )
    return jobs.build_features(
        spark, *input_dfs, new_workspace_path(spark, "features")
    ).table.drop("label_date")


def rebuild_dataset_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table end to end from raw prices, payloads, news and pages."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("price_bars", "price_payloads", "news_records", "stored_pages")
    )
    model_spec = f"terms:{table_path(data_dir, 'term_weights')}"
    return rebuild.rebuild_dataset(
        spark, *input_paths, model_spec, new_workspace_path(spark, "dataset")
    ).table.drop("label_date")


def sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment's rolling mean, deviation from that mean, volatility and interactions with returns."""
    df = features.with_sentiment_features(
        indicators.with_bar_index(_load_merged_series(spark, data_dir))
    )
    return project(df, *BAR_KEY, *features.SENTIMENT_FEATURES)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution per pair at 0.5x, 1x and 2x the default threshold."""
    return diagnostics.label_distribution(
        indicators.with_labels(_load_merged_series(spark, data_dir))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate features with each other (to detect redundancy) and with the next-day return, per pair."""
    return diagnostics.correlations(feature_rows(spark, data_dir))


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate sentiment and returns per pair, at leads and lags of up to five bars."""
    return diagnostics.sentiment_lead_lag(
        indicators.with_bar_index(_load_merged_series(spark, data_dir))
    )


def lookback_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build samples of flattened 30-day lookback windows with their target class."""
    return datasets.write_samples(
        spark, feature_rows(spark, data_dir), new_workspace_path(spark, "samples")
    ).table


def _split_samples(spark: SparkSession, data_dir: str, with_val: bool) -> DataFrame:
    features_df = feature_rows(spark, data_dir)
    bars_df = read_input_table(spark, data_dir, "price_bars")
    return datasets.split_samples(
        spark, features_df, new_workspace_path(spark, "split"), with_val, bars=bars_df
    ).table


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each pair's samples 80/20 chronologically, for the tree model."""
    return _split_samples(spark, data_dir, with_val=False)


def split_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each pair's samples 70/15/15 chronologically, for the sequence model."""
    return _split_samples(spark, data_dir, with_val=True)


def flat_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale of each flattened input over each pair's training samples."""
    scaler_df = datasets.fit_flat_scaler(
        spark, feature_rows(spark, data_dir), new_workspace_path(spark, "scaler")
    ).table
    exploded_df = scaling.explode_scaler_by_position(scaler_df)
    return project(
        exploded_df,
        "pair",
        "feature_index",
        "observations AS train_samples",
        "mean",
        "scale",
    )


def sequence_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale of each feature over each pair's stacked training sequences."""
    scaler_df = datasets.fit_sequence_scaler(
        spark, feature_rows(spark, data_dir), new_workspace_path(spark, "scaler")
    ).table
    return project(
        scaling.explode_scaler_by_feature(scaler_df),
        "pair",
        "feature",
        "observations AS stacked_rows",
        "mean",
        "scale",
    )


def scaler_refit_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the input shift caused by refitting the sequence scaler on the train and val splits at evaluation."""
    return scaling.compute_refit_skew(
        samples.with_train_val_test_split(
            samples.with_sample_index(feature_rows(spark, data_dir))
        )
    )


def scaled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build standardised sequences of 30 days by 19 features, with their target class and split."""
    features_df = materialize(feature_rows(spark, data_dir), "features")
    return datasets.export_sequences(
        spark, features_df, new_workspace_path(spark, "sequences")
    ).table


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples to five expanding-window folds, with no look-ahead within a pair."""
    folds_df = samples.expand_fold_roles(
        samples.with_sample_index(feature_rows(spark, data_dir))
    )
    return project(folds_df, "fold", *samples.SAMPLE_KEY, "sample_index", "y", "role")


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pair has enough samples and all three classes for training, reporting any failure reason."""
    return samples.check_training_readiness(
        read_input_table(spark, data_dir, "price_bars"), feature_rows(spark, data_dir)
    )
