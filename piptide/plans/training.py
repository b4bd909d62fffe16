"""Jobs that train direction models on the feature table. Test samples are never used to fit a scaler or a model."""

from contextlib import AbstractContextManager

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from piptide.errors import SettingError
from piptide.functions.classes import (
    CLASS_NAMES,
    LABEL_THRESHOLD,
    PREDICTED_CLASS_EXPR,
    PROBABILITY_COLUMNS,
)
from piptide.functions.sql import array, extend, literal, project
from piptide.models import gaussian, linear, store
from piptide.models.boosting import Fit, fit_boosted_trees, loss_curves
from piptide.models.passes import choose_task_count
from piptide.models.per_pair import PAIR_TREE_SETTINGS, fit_per_pair, predict_per_pair
from piptide.models.recurrent import SequenceSettings, fit_network
from piptide.models.shards import Shard, ShardedDataset
from piptide.models.stretches import shuffled_shards, window_shards
from piptide.models.trees import TreeSettings
from piptide.models.windows import SAMPLE_COLUMNS
from piptide.operators import samples, scaling
from piptide.operators.samples import IS_SAMPLE_ROW, WINDOW
from piptide.plans.datasets import SPLIT_SIZES, read_split_rows
from piptide.plans.reporting import (
    JobResult,
    finish_job,
    compute_metrics,
    skip_job,
    write_with_metrics,
)
from piptide.sources.histories import SEQUENCE, TREE
from piptide.sources.schemas import MODEL_FEATURES
from piptide.sources.tables import (
    TableSource,
    create_empty_df,
    create_small_df,
    write_table,
)
from piptide.sources.workspace import materialize

PREDICTIONS_SCHEMA = "pair STRING, target_date DATE, split STRING, y INT, p_sell DOUBLE, p_hold DOUBLE, p_buy DOUBLE, predicted INT"
LOSS_CURVE_SCHEMA = "boosting_round INT, train_samples BIGINT, test_samples BIGINT, train_loss DOUBLE, test_loss DOUBLE"
FORECASTS_SCHEMA = (
    f"{PREDICTIONS_SCHEMA}, fwd_return DOUBLE, forecast DOUBLE, forecast_std DOUBLE"
)

# A sample's `stage` is the index of its split in this tuple.
STAGES = ("train", "val", "test")
_STAGE_INDEX = f"array_position({literal(STAGES)}, split) - 1"
_STAGED_COLUMNS = (*SAMPLE_COLUMNS, "stage")
_ACCURACY_METRICS = {
    f"{name}_accuracy": f"avg(if(split = '{name}', double(predicted = y), NULL))"
    for name in ("train", "test")
}


def count_samples(split_df: DataFrame) -> dict:
    """Count samples in total, per split, and per class within the train split."""
    class_counts_expr = array(
        f"count_if(split = 'train' AND y = {index})"
        for index in range(len(CLASS_NAMES))
    )
    return compute_metrics(
        split_df,
        samples=f"count_if({IS_SAMPLE_ROW})",
        **SPLIT_SIZES,
        train_classes=class_counts_expr,
    )


def skip_untrainable_job(
    spark: SparkSession, job: str, counts: dict, schema: str = PREDICTIONS_SCHEMA
) -> JobResult:
    """Return an empty result for a job with no training samples, with the reason as its status."""
    return skip_job(
        job,
        "empty_split" if counts["samples"] else "too_few_rows",
        create_empty_df(spark, schema),
        **counts,
    )


def materialize_flat_scaler(split_df: DataFrame, window: int) -> DataFrame:
    """Fit the flat-window scaler on the train split and materialise it, so that every use sees the same values."""
    return materialize(scaling.fit_flat_scaler(split_df, window), "scaler")


def cache_scaled_shards(
    split_df: DataFrame, scaler: DataFrame, window: int, counts: dict
) -> AbstractContextManager[ShardedDataset]:
    """Cache the samples as shards of standardised flat windows, with each sample's split index as `stage`."""
    return window_shards(
        extend(split_df, stage=_STAGE_INDEX),
        window,
        _STAGED_COLUMNS,
        counts["samples"],
        scaler,
    )


def _write_predictions(
    probabilities: DataFrame, output: str, *extra_columns: str
) -> tuple[DataFrame, dict]:
    columns = (
        *SAMPLE_COLUMNS,
        *PROBABILITY_COLUMNS,
        f"{PREDICTED_CLASS_EXPR} AS predicted",
        *extra_columns,
    )
    return write_with_metrics(
        project(probabilities, *columns), f"{output}/predictions", **_ACCURACY_METRICS
    )


def _predict_probabilities(
    shards: ShardedDataset, classifier: store.Classifier | linear.LinearClassifier
) -> DataFrame:
    return shards.predict(
        lambda shard: classifier.probabilities(shard.inputs), PROBABILITY_COLUMNS
    )


def train_tree(
    spark: SparkSession,
    features: TableSource,
    model_path: str,
    window: int = WINDOW,
    settings: TreeSettings = TreeSettings(),
) -> JobResult:
    """Train boosted trees on the flattened windows of all pairs, and save them with the scaler and settings.

    Also write `predictions` and `loss_curve`, which holds the train and test log loss after each boosting round.
    """
    split_df = read_split_rows(spark, features, window, with_val=False)
    counts = count_samples(split_df)
    if not counts["train_samples"]:
        return skip_untrainable_job(spark, "train_tree", counts)

    scaler = materialize_flat_scaler(split_df, window)
    with cache_scaled_shards(split_df, scaler, window, counts) as shards:
        [trees] = fit_boosted_trees(
            shards, [Fit(settings)], window * len(MODEL_FEATURES)
        )
        repartitioned = shards.dealt_to(choose_task_count(spark, shards.rows))
        train_loss, _, test_loss = loss_curves(
            repartitioned, trees, len(STAGES)
        ).T.tolist()
        table, accuracies = _write_predictions(
            _predict_probabilities(repartitioned, trees), model_path
        )

    split_sizes = counts["train_samples"], counts["test_samples"]
    loss_curve = [
        (boosting_round, *split_sizes, *losses)
        for boosting_round, losses in enumerate(zip(train_loss, test_loss), start=1)
    ]
    write_table(
        create_small_df(spark, loss_curve, LOSS_CURVE_SCHEMA),
        f"{model_path}/loss_curve",
    )
    history = {"test": {"mlogloss": test_loss}, "train": {"mlogloss": train_loss}}
    model = store.SavedModel(TREE, trees, scaler, window, has_val_split=False)
    store.save_model(model_path, model, settings, history)
    return finish_job(
        "train_tree", model_path, table, **counts, **accuracies, test_loss=test_loss[-1]
    )


def train_sequence(
    spark: SparkSession,
    features: TableSource,
    model_path: str,
    window: int = WINDOW,
    settings: SequenceSettings = SequenceSettings(),
) -> JobResult:
    """Train the recurrent network on all pairs' sequences, and save the best epoch with the scaler and settings."""
    split_df = read_split_rows(spark, features, window, with_val=True)
    counts = count_samples(split_df)
    if not counts["train_samples"]:
        return skip_untrainable_job(spark, "train_sequence", counts)

    settings = settings.completed()
    shard_options = {
        "shard_rows": settings.averaging_steps * settings.batch_size,
        "workers": settings.workers,
    }
    scaler = materialize(scaling.fit_sequence_scaler(split_df, window), "scaler")
    scaled_df = extend(scaling.scale_steps(split_df, scaler), stage=_STAGE_INDEX)
    with shuffled_shards(
        scaled_df,
        window,
        _STAGED_COLUMNS,
        counts["samples"],
        settings.seed,
        **shard_options,
    ) as shards:
        network, history = fit_network(
            shards, len(MODEL_FEATURES), np.array(counts["train_classes"]), settings
        )
        table, accuracies = _write_predictions(
            _predict_probabilities(shards, network), model_path
        )

    model = store.SavedModel(SEQUENCE, network, scaler, window, has_val_split=True)
    store.save_model(model_path, model, settings, history)
    epoch_metrics = {
        "epochs": len(history["val_loss"]),
        "best_epoch": int(np.argmin(history["val_loss"])) + 1,
    }
    return finish_job(
        "train_sequence", model_path, table, **counts, **accuracies, **epoch_metrics
    )


def train_per_pair(
    spark: SparkSession,
    features: TableSource,
    output: str,
    window: int = WINDOW,
    settings: TreeSettings = PAIR_TREE_SETTINGS,
) -> JobResult:
    """Train one boosted tree model per pair, save the models and scalers to `models`, and write their predictions.

    Pairs with too few samples are listed in `left_out`.
    """
    split_df = read_split_rows(spark, features, window, with_val=False)
    fitted = fit_per_pair(
        split_df, materialize_flat_scaler(split_df, window), window, settings
    )
    models, totals = write_with_metrics(fitted, f"{output}/models", models="count(*)")
    table, accuracies = _write_predictions(
        predict_per_pair(split_df, models, window), output
    )
    _, excluded_counts = write_with_metrics(
        samples.find_missing_pairs(split_df, models),
        f"{output}/left_out",
        pairs_left_out="count(*)",
    )
    return finish_job(
        "train_per_pair",
        output,
        table,
        **totals,
        **excluded_counts,
        **accuracies,
        settings=vars(settings),
    )


def train_linear(
    spark: SparkSession,
    features: TableSource,
    output: str,
    window: int = WINDOW,
    penalty: float = linear.PENALTY,
) -> JobResult:
    """Fit a multinomial logistic regression to convergence on the standardised windows of all pairs."""
    split_df = read_split_rows(spark, features, window, with_val=False)
    counts = count_samples(split_df)
    if not counts["train_samples"]:
        return skip_untrainable_job(spark, "train_linear", counts)

    input_dim = window * len(MODEL_FEATURES)
    scaler = write_table(scaling.fit_flat_scaler(split_df, window), f"{output}/scaler")
    with cache_scaled_shards(split_df, scaler, window, counts) as shards:
        repartitioned = shards.dealt_to(choose_task_count(spark, shards.rows))
        model, fit_metrics = linear.fit_linear(
            repartitioned, input_dim, counts["train_classes"], penalty
        )
        table, accuracies = _write_predictions(
            _predict_probabilities(repartitioned, model), output
        )
    store.save_weights(spark, output, model)
    return finish_job(
        "train_linear", output, table, **counts, **accuracies, **fit_metrics
    )


def train_gaussian_process(
    spark: SparkSession,
    features: TableSource,
    output: str,
    window: int = WINDOW,
    recent_rows: int | None = None,
    threshold: float = LABEL_THRESHOLD,
    seed: int = 42,
) -> JobResult:
    """Train a Gaussian process to forecast each sample's forward return, with uncertainty, from its window.

    It uses the same samples and split as the tree model and also outputs class probabilities, so the two are directly
    comparable. Pairs are pooled, with returns normalised by each pair's volatility. If `recent_rows` is set, only
    that many rows from the end of each window are used.
    """
    recent_rows = window if recent_rows is None else recent_rows
    if not 1 <= recent_rows <= window:
        raise SettingError(f"recent_rows must lie between 1 and the window of {window}")
    split_df = read_split_rows(
        spark, features, window, with_val=False, also_required=["fwd_return"]
    )
    counts = count_samples(split_df)
    if not counts["train_samples"]:
        return skip_untrainable_job(
            spark, "train_gaussian_process", counts, FORECASTS_SCHEMA
        )

    scaler = write_table(
        scaling.fit_sequence_scaler(split_df, window), f"{output}/scaler"
    )
    volatility = project(
        scaler, "pair", volatility=f"scale[{MODEL_FEATURES.index('log_return')}]"
    )
    scaled_df = scaling.scale_steps(split_df, scaler).join(volatility, "pair")
    regression_df = extend(
        scaled_df, target="fwd_return / volatility", stage=_STAGE_INDEX
    )
    shard_columns = (*_STAGED_COLUMNS, "fwd_return", "volatility", "target")
    with window_shards(
        regression_df, recent_rows, shard_columns, counts["samples"]
    ) as shards:
        repartitioned = shards.dealt_to(choose_task_count(spark, shards.rows))
        model = gaussian.fit_gaussian_process(
            repartitioned, recent_rows * len(MODEL_FEATURES), seed
        )

        def forecast_shard(shard: Shard) -> np.ndarray:
            mean, std = (
                values * shard.column("volatility")
                for values in model.forecast(shard.inputs)
            )
            return np.column_stack(
                [mean, std, gaussian.direction_probabilities(mean, std, threshold)]
            )

        forecasts = repartitioned.predict(
            forecast_shard, ("forecast", "forecast_std", *PROBABILITY_COLUMNS)
        )
        table, accuracies = _write_predictions(
            forecasts, output, "fwd_return", "forecast", "forecast_std"
        )
    store.save_weights(spark, output, model)
    rmse_metrics = compute_metrics(
        table.filter("split = 'test'"),
        test_rmse="sqrt(avg(pow(forecast - fwd_return, 2)))",
        zero_forecast_rmse="sqrt(avg(pow(fwd_return, 2)))",
    )
    metrics = counts | accuracies | rmse_metrics
    return finish_job(
        "train_gaussian_process",
        output,
        table,
        **metrics,
        length_scale=model.length_scale,
    )
