"""Test the operational behaviour of jobs: validation, quarantining, reporting, reruns and restarts."""

import json
import math
from pathlib import Path

import numpy as np
import pytest

from piptide import cli
from piptide.plans import datasets, exchange, features, prices
from piptide.sources import schemas
from tests.builders import (
    make_bars,
    collect_sorted,
    day,
    make_logits,
    payload,
    random_walk,
    make_news_record,
)

WEIGHTS = [
    ("gain", math.log(3), 0, 0),
    ("спад", 0, 1000, 0),
    ("broken", math.nan, 5, 0),
]


def test_reingest_overwrites_only_incoming_pair_partitions(spark, tables):
    output = tables.path("out")
    first_batch = [
        payload(1, {1: "1", 0: "1"}, fetched=5),
        payload(2, {2: "9"}, fetched=1),
        payload(3, {0: "2"}, "gbp/jpy"),
    ]
    prices.ingest_payloads(
        spark, tables.land("first", schemas.PRICE_PAYLOADS, first_batch), output
    )
    second_batch = [payload(4, {5: "3"}, "GBP/JPY"), payload(5, {0: "x"})]
    result = prices.ingest_payloads(
        spark, tables.land("second", schemas.PRICE_PAYLOADS, second_batch), output
    )

    assert collect_sorted(result.table, "pair", "close") == [
        ("EUR/USD", 1),
        ("EUR/USD", 1),
        ("GBP/JPY", 3),
    ]
    rows_in_file_order = spark.read.parquet(
        f"{output}/bars/pair_name=EUR_USD"
    ).collect()
    assert [row.bar_date for row in rows_in_file_order] == [day(0), day(1)]
    assert collect_sorted(spark.read.parquet(f"{output}/rows_per_pair")) == [
        ("GBP/JPY", 1)
    ]
    assert collect_sorted(
        spark.read.parquet(f"{output}/quarantine"), "reason", "body"
    ) == [("bad_entry", second_batch[1]["body"])]
    assert (
        json.loads(Path(f"{output}/report.json").read_text())["rejected_payloads"] == 1
    )


def test_merge_is_idempotent_and_ignores_stale_updates(spark, tables):
    existing_bars = [
        ("EUR/USD", day(n), 1.0, 2.0, 0.5, close)
        for n, close in enumerate([1.5, 1.5, math.nan, None])
    ]
    newer_df = tables.frame(
        schemas.PRICE_PAYLOADS,
        [payload(1, {0: "1.5", 1: "7", 2: "1.5", 200: "1.5"}, fetched=9)],
    )
    older_df = tables.frame(schemas.PRICE_PAYLOADS, [payload(2, {1: "8"}, fetched=1)])
    expected = [
        (1.5, "confirmed"),
        (7, "updated"),
        (1.5, "updated"),
        (None, "kept"),
        (1.5, "inserted"),
    ]
    for payloads_df in (newer_df, newer_df.union(older_df), older_df):
        merged_df = prices.merge_payloads(
            spark,
            payloads_df,
            tables.path("out"),
            tables.frame(schemas.BARS, existing_bars * 2),
        ).table
        assert [
            row[1:] for row in collect_sorted(merged_df, "bar_date", "close", "change")
        ] == expected


def test_build_features_reports_labels_and_split_reports_pairs_with_short_history(
    spark, tables
):
    bars_df = tables.frame(
        schemas.BARS,
        make_bars("UP", 1.01 ** np.arange(70)) + make_bars("BAD", [-1, 1]) * 2,
    )
    build_result = features.build_features(
        spark,
        bars_df,
        tables.frame(schemas.ARTICLE_LOGITS, make_logits([1] * 70)),
        tables.path("f"),
    )
    assert (
        build_result.report["feature_rows"],
        build_result.report["invalid_bars"],
    ) == (36, 1)
    assert build_result.report["label_rows"] == {"SELL": 0, "HOLD": 2, "BUY": 69}
    split_result = datasets.split_samples(
        spark, tables.path("f/features"), tables.path("s"), bars=bars_df
    )
    assert (
        split_result.report["train_samples"],
        split_result.report["test_samples"],
    ) == (4, 2)
    assert collect_sorted(spark.read.parquet(tables.path("s/left_out"))) == [("BAD",)]


def test_csv_export_partitioned_by_pair_round_trips(spark, tables):
    bars_path = tables.land(
        "bars",
        schemas.BARS,
        make_bars("EUR/USD", random_walk(5)) + make_bars("GBP/JPY", [150]),
    )
    assert (
        exchange.export_csv(spark, bars_path, tables.path("csv"), ["pair"]).report[
            "exported"
        ]
        == 6
    )
    loaded_df = prices.load_price_files(
        spark, tables.path("csv/table.csv"), tables.path("out")
    ).table
    assert collect_sorted(loaded_df) == collect_sorted(spark.read.parquet(bars_path))


def test_cli_output_and_exit_codes(spark, tables, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    records_path = tables.land(
        "in",
        schemas.NEWS_RECORDS,
        [make_news_record(n, themes="Weather") for n in range(4)],
    )
    command = [
        "extract-daily-news",
        "--output",
        tables.path("out"),
        "--daily-limit",
        "3",
        "--keywords",
        "rain",
        "weather",
    ]

    assert cli.main([*command, "--records", records_path]) == 0
    assert json.loads(capsys.readouterr().out)["records"] == 3
    assert cli.main([*command, "--records", records_path, "--start-date", "never"]) == 1
    assert cli.main([*command, "--records", tables.path("absent")]) == 2
    assert "Input not found" in capsys.readouterr().err


def test_cli_runs_streaming_jobs_and_validates_options(spark, tables, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    records_path = tables.land(
        "in", schemas.NEWS_RECORDS, [make_news_record(1, sourceurls="http://a")]
    )
    assert (
        cli.main(
            ["queue-links", "--records", records_path, "--output", tables.path("out")]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(tables.path("out/queue"))) == [
        ("http://a", "a")
    ]

    path_args = ["--features", "unused", "--model-path", "unused"]
    assert cli.main(["train-sequence", *path_args, "--dropout", "1"]) == 2
    assert cli.main(["tune", *path_args, "--candidates", "3,0.1,50", "0,0.1,50"]) == 2


@pytest.mark.parametrize("job", cli.JOB_FUNCTIONS, ids=lambda job: job.__name__)
def test_every_job_has_help_text(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert (
        exc_info.value.code == 0 and job.__doc__.split()[0] in capsys.readouterr().out
    )
