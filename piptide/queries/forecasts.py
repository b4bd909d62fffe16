"""Queries for price direction models trained on the data directory's prices and logged sentiment."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from piptide.operators import metrics, outcomes
from piptide.plans import evaluation, experiments, study, training
from piptide.queries.features import feature_rows
from piptide.sources import files
from piptide.sources.histories import SEQUENCE, TREE
from piptide.sources.tables import create_empty_df, table_path, write_table
from piptide.sources.workspace import new_workspace_path, get_workspace_dir

_TRAINERS = {TREE: training.train_tree, SEQUENCE: training.train_sequence}
_HISTORY_SCHEMA = "split STRING, metric STRING, step INT, value DOUBLE"
_SIGNALS_SCHEMA = "pair STRING, window_start DATE, window_end DATE, p_sell DOUBLE, p_hold DOUBLE, p_buy DOUBLE, signal STRING"


def _materialize_features(spark: SparkSession, data_dir: str) -> str:
    features_path = new_workspace_path(spark, "features")
    write_table(feature_rows(spark, data_dir), features_path)
    return features_path


def _get_model_pointer_path(spark: SparkSession, data_dir: str, model_type: str) -> str:
    """Return the path of this application's latest-model pointer, keyed by fingerprint so data changes invalidate it."""
    fingerprints = [
        files.fingerprint(spark, table_path(data_dir, name))
        for name in ("price_bars", "article_logits")
    ]
    return f"{get_workspace_dir(spark)}/latest-{model_type}-{hashlib.sha256(str(fingerprints).encode()).hexdigest()[:16]}.json"


def _train(
    spark: SparkSession, data_dir: str, model_type: str, features_path: str
) -> DataFrame:
    model_path = new_workspace_path(spark, model_type)
    result = _TRAINERS[model_type](spark, features_path, model_path)
    if result.succeeded:
        files.write_json(
            spark, _get_model_pointer_path(spark, data_dir, model_type), model_path
        )
    return result.table


def _get_or_train_model(
    spark: SparkSession, data_dir: str, model_type: str, features_path: str
) -> str | None:
    """Return the saved model's path, training it first if needed, or None if there is too little training data."""
    pointer_path = _get_model_pointer_path(spark, data_dir, model_type)
    if files.read_json(spark, pointer_path) is None:
        _train(spark, data_dir, model_type, features_path)
    return files.read_json(spark, pointer_path)


def train_tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted-tree model, returning each sample's probabilities and predicted class."""
    return _train(spark, data_dir, TREE, _materialize_features(spark, data_dir))


def train_sequence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the recurrent network, returning each sample's probabilities and predicted class."""
    return _train(spark, data_dir, SEQUENCE, _materialize_features(spark, data_dir))


def tree_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted-tree model and return its training and test log loss after each boosting round."""
    model_path = new_workspace_path(spark, "tree")
    trained = training.train_tree(
        spark, _materialize_features(spark, data_dir), model_path
    ).succeeded
    return (
        spark.read.parquet(f"{model_path}/loss_curve")
        if trained
        else create_empty_df(spark, training.LOSS_CURVE_SCHEMA)
    )


def sequence_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved recurrent network's training and validation loss per epoch."""
    model_path = _get_or_train_model(
        spark, data_dir, SEQUENCE, _materialize_features(spark, data_dir)
    )
    return (
        evaluation.saved_history(spark, model_path, SEQUENCE).drop("model_type")
        if model_path
        else create_empty_df(spark, _HISTORY_SCHEMA)
    )


def saved_tree_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved tree model over its test period and return the profit per pair."""
    features_path = _materialize_features(spark, data_dir)
    if model_path := _get_or_train_model(spark, data_dir, TREE, features_path):
        return evaluation.backtest_model(
            spark,
            model_path,
            TREE,
            features_path,
            new_workspace_path(spark, "backtest"),
        ).table
    return outcomes.backtest_summary(
        create_empty_df(spark, training.FORECASTS_SCHEMA), ["pair"]
    )


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the saved tree and sequence models over their test periods and return daily profit and drawdown."""
    features_path = _materialize_features(spark, data_dir)
    model_paths = (
        _get_or_train_model(spark, data_dir, model_type, features_path)
        for model_type in (TREE, SEQUENCE)
    )
    return evaluation.backtest_models(
        spark, features_path, new_workspace_path(spark, "backtests"), *model_paths
    ).table


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tree model's feature importance on held-out data."""
    features_path = _materialize_features(spark, data_dir)
    if model_path := _get_or_train_model(spark, data_dir, TREE, features_path):
        return evaluation.rank_features(
            spark, model_path, features_path, new_workspace_path(spark, "importance")
        ).table
    return create_empty_df(spark, evaluation.IMPORTANCE)


def run_study_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study from raw data, scored by the latest language model, and return both models' per-sample results."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("price_bars", "price_payloads", "news_records", "stored_pages")
    )
    model_spec = f"newest:{table_path(data_dir, 'language_model')}"
    return study.run_study(
        spark, *input_paths, model_spec, new_workspace_path(spark, "study")
    ).table


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics for the saved tree and sequence models on their respective test sets."""
    features_path = _materialize_features(spark, data_dir)
    reports_path = new_workspace_path(spark, "reports")

    def build_class_report(model_type: str) -> DataFrame:
        if model_path := _get_or_train_model(
            spark, data_dir, model_type, features_path
        ):
            return evaluation.evaluate_model(
                spark, model_path, model_type, features_path, reports_path
            ).table
        zero_counts_df = metrics.count_matrices(
            create_empty_df(spark, training.PREDICTIONS_SCHEMA)
        )
        return metrics.class_report(
            zero_counts_df.withColumn("model_type", lit(model_type))
        )

    return build_class_report(TREE).unionByName(build_class_report(SEQUENCE))


def predict_latest_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sell, hold or buy signal for each pair's latest window using the saved tree model."""
    features_path = _materialize_features(spark, data_dir)
    if model_path := _get_or_train_model(spark, data_dir, TREE, features_path):
        return evaluation.publish_signals(
            spark, model_path, features_path, new_workspace_path(spark, "signals")
        ).table
    return create_empty_df(spark, _SIGNALS_SCHEMA)


def cross_validate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted-tree model's out-of-sample predictions over five expanding-window folds."""
    return experiments.cross_validate(
        spark,
        _materialize_features(spark, data_dir),
        new_workspace_path(spark, "folds"),
    ).table


def tune_tree_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation loss of three tree hyperparameter configurations and the test accuracy of the best."""
    return experiments.tune(
        spark,
        _materialize_features(spark, data_dir),
        new_workspace_path(spark, "tuned"),
    ).table


def sentiment_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from the same model trained with and without the sentiment features."""
    return experiments.ablate_sentiment(
        spark,
        _materialize_features(spark, data_dir),
        new_workspace_path(spark, "ablation"),
    ).table


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions and profit of a model retrained quarterly on point-in-time data."""
    return experiments.walk_forward(
        spark,
        _materialize_features(spark, data_dir),
        new_workspace_path(spark, "walk-forward"),
    ).table


def per_pair_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate boosted-tree model for each pair and return the predictions."""
    return training.train_per_pair(
        spark,
        _materialize_features(spark, data_dir),
        new_workspace_path(spark, "pair-models"),
    ).table


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial logistic regression to convergence and return its class probabilities."""
    result = training.train_linear(
        spark,
        _materialize_features(spark, data_dir),
        new_workspace_path(spark, "linear"),
    )
    return result.table.drop("predicted")


def gaussian_process_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day returns from full lookback windows, with uncertainty and implied class probabilities."""
    features_path = _materialize_features(spark, data_dir)
    return training.train_gaussian_process(
        spark, features_path, new_workspace_path(spark, "gaussian")
    ).table
