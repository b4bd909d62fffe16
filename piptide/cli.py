"""Command-line interface: `python -m piptide <job> --help`. Options are derived from each job function's signature."""

import argparse
import dataclasses
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from piptide.errors import PiptideError
from piptide.models.trees import TreeSettings
from piptide.plans import (
    articles,
    corrections,
    datasets,
    evaluation,
    exchange,
    experiments,
    features,
    news,
    prices,
    rebuild,
    runs,
    sentiment,
    study,
    training,
)
from piptide.plans.reporting import JobResult
from piptide.session import build_session
from piptide.streaming import downloads
from piptide.streaming import news as news_streams
from piptide.streaming import prices as price_streams
from piptide.streaming import runs as run_streams
from piptide.streaming import sentiment as sentiment_streams
from piptide.streaming.runtime import read_stream

JOB_FUNCTIONS = (
    prices.ingest_payloads,
    prices.audit_payloads,
    prices.merge_payloads,
    prices.load_price_files,
    news.load_daily_files,
    news.extract_daily_news,
    news.select_from_archives,
    news.select_from_exports,
    news.store_selection,
    news.backfill_selection,
    news.report_coverage,
    articles.list_pending_links,
    articles.extract_content,
    articles.extract_downloads,
    articles.clean_archive,
    sentiment.score_articles,
    sentiment.score_and_merge,
    sentiment.score_pairs,
    sentiment.train_text_scorer,
    features.build_features,
    features.build_features_from_merged,
    corrections.refresh_features,
    corrections.restate_features,
    rebuild.rebuild_dataset,
    rebuild.build_period_dataset,
    study.run_study,
    datasets.write_samples,
    datasets.split_samples,
    datasets.fit_flat_scaler,
    datasets.fit_sequence_scaler,
    datasets.export_sequences,
    training.train_tree,
    training.train_sequence,
    training.train_per_pair,
    training.train_linear,
    training.train_gaussian_process,
    experiments.cross_validate,
    experiments.tune,
    experiments.ablate_sentiment,
    experiments.walk_forward,
    evaluation.evaluate_model,
    evaluation.backtest_model,
    evaluation.backtest_models,
    evaluation.rank_features,
    evaluation.publish_signals,
    runs.match_outcomes,
    runs.report_classes,
    runs.report_backtests,
    runs.report_significance,
    runs.load_histories,
    exchange.export_csv,
    news_streams.maintain_daily_news,
    news_streams.queue_links,
    downloads.match_downloads,
    sentiment_streams.score_pages,
    sentiment_streams.maintain_daily_sentiment,
    price_streams.maintain_bars,
    price_streams.maintain_indicators,
    run_streams.monitor_runs,
)

# Source table for each DataFrame parameter of a streaming job. The option's value is the table's landing directory.
_STREAMING_PARAM_TABLES = {
    "records": "news_records",
    "pages": "stored_pages",
    "logits": "article_logits",
    "payloads": "price_payloads",
    "bars": "price_bars",
    "predictions": "run_predictions",
}


def _tree_settings(text: str) -> TreeSettings:
    depth, learning_rate, num_trees = text.split(",")
    return TreeSettings(int(depth), float(learning_rate), int(num_trees))


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    float | None: {"type": float},
    Sequence[str]: {"nargs": "+"},
    Sequence[TreeSettings]: {
        "nargs": "+",
        "type": _tree_settings,
        "metavar": "DEPTH,RATE,TREES",
    },
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    """Add the option for a job parameter, expanding a settings dataclass into one option per field."""
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
        return
    optional_kwargs = {"default": default, "help": "default: %(default)s"}
    kwargs = (
        {"required": True} if default is inspect.Parameter.empty else optional_kwargs
    )
    parser.add_argument(
        "--" + name.replace("_", "-"),
        **_ARGPARSE_KWARGS_BY_TYPE.get(kind, {}),
        **kwargs,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="piptide", description="Currency prices, news sentiment and forecasts."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOB_FUNCTIONS:
        docstring = inspect.getdoc(job).replace("%", " percent")
        # A field shared by two settings dataclasses, such as the seed, resolves to a single option that sets both.
        help_kwargs = {"help": docstring.splitlines()[0], "description": docstring}
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), **help_kwargs, conflict_handler="resolve"
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name != "spark":
                _add_option(subparser, name, parameter.annotation, parameter.default)
    return parser


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: dict[str, Any]
) -> Any:
    if parameter.annotation is SparkSession:
        return spark
    if parameter.annotation is DataFrame:
        return read_stream(
            spark, options[parameter.name], _STREAMING_PARAM_TABLES[parameter.name]
        )
    if dataclasses.is_dataclass(parameter.default):
        fields = dataclasses.fields(parameter.default)
        return parameter.annotation(
            **{field.name: options[field.name] for field in fields}
        )
    return options[parameter.name]


def _run_job(spark: SparkSession, job: Callable, options: dict[str, Any]) -> int:
    result = job(
        *(
            _resolve_argument(spark, parameter, options)
            for parameter in inspect.signature(job).parameters.values()
        )
    )
    if not isinstance(result, JobResult):
        result.awaitTermination()
        return 0
    print(json.dumps(result.report, indent=2, default=str))
    return 0 if result.succeeded else 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print its report. The exit code is 1 if there was nothing to process and 2 for invalid input."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        options = vars(build_parser().parse_args(argv))
        return _run_job(build_session(options["master"]), options["job"], options)
    except PiptideError as error:
        print(f"piptide: {error}", file=sys.stderr)
        return 2
