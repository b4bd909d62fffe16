"""Test queries on a small synthetic dataset against values computed by hand or with pandas rather than SQL."""

import math

import numpy as np
import pandas as pd
import pytest

from piptide.errors import InputError
from piptide.queries import articles, features, news, prices, runs, sentiment
from piptide.sources.schemas import INPUT_TABLES, MODEL_FEATURES
from tests.builders import (
    TableFactory,
    make_bars,
    collect_sorted,
    day,
    make_logits,
    timestamp_at,
    random_walk,
    make_news_record,
)

CLOSES = pd.Series(random_walk(90))
LEANINGS = np.sin(np.arange(90))
RETURNS = np.log(CLOSES).diff()
MOODS = pd.Series((np.exp(LEANINGS) - 1) / (np.exp(LEANINGS) + 2))
SHORT = [(0, 1.0), (1, 1.003), (1, 1.003), (2, -1.0), (7, 0.9), (95, 0.9)]
TABLES = {
    "price_bars": [
        *(bar | {"loaded_at": timestamp_at(0)} for bar in make_bars("LONG", CLOSES)),
        *(
            ("SHORT", day(n), 1.0, 1.003, 1.0, close, timestamp_at(30))
            for n, close in SHORT
        ),
    ],
    "article_logits": make_logits(LEANINGS),
    "news_records": [
        make_news_record(
            1,
            0,
            "2,0",
            themes="GDP;interest_rates",
            sourceurls="http://a; ;ftp://b;http://a",
        ),
        make_news_record(
            2,
            0,
            "-4",
            themes="gdp;ECB",
            locations="1#BRUSSELS#BE#",
            sourceurls="http://c;http://a;http://d",
        ),
        make_news_record(
            3, 1, "9", themes="weather", raw_date="never", sourceurls="http://e"
        ),
    ],
    "raw_articles": [
        (1, "20240101", "http://a", "", "up\ndown down", True, 1, "3"),
        (
            2,
            "20240101",
            "http://c\nhttp://x",
            "",
            "flat\nup\nup and up",
            False,
            1,
            "-1",
        ),
        (4, "20240102", "http://y", "", "down", True, 1, "-2"),
        (5, "soon", "http://z", "", "up", True, 1, "n/a"),
        (200, "20240102", None, "", None, None, 1, "1"),
    ],
    "stored_pages": [
        (1, "http://d", timestamp_at(0), "<p>"),
        (2, "http://c", timestamp_at(0), None),
    ],
    "term_weights": [("up", 1000, 0, 0), ("down", 0, 1000, 0)],
    "pair_watchlist": [("P", ["US"], ["GDP"]), ("Q", ["Town"], ["_rates"])],
    "model_runs": [(1, "tree"), (2, "sequence")],
    "run_predictions": [
        (1, "SHORT", day(0), 0.25, 0.25, 0.5),
        (1, "SHORT", day(1), 0.125, 0.125, 0.75),
        (2, "SHORT", day(1), 1, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = TableFactory(spark, tmp_path_factory.mktemp("examples"))
    for name, rows in TABLES.items():
        tables.land(f"{name}.parquet", INPUT_TABLES[name], rows)
    return lambda query, condition="true": query(spark, str(tables.folder)).where(
        condition
    )


def _run_for_long_pair(run, query, *sort_columns):
    return (
        run(query, "pair = 'LONG'")
        .toArrow()
        .to_pandas()
        .sort_values(list(sort_columns or ["bar_date"]), ignore_index=True)
    )


def _assert_columns(actual_pdf, **expected):
    for column, values in expected.items():
        np.testing.assert_allclose(
            actual_pdf[column], values, atol=1e-9, err_msg=column
        )


def test_rolling_price_features(run):
    returns_7d = RETURNS.rolling(7)
    closes_30d = CLOSES.rolling(30)
    expected_intraday = {
        "daily_range": 0.007 * CLOSES,
        "open_close_change": 0.001 * CLOSES,
    }
    expected_returns = {
        "log_return": RETURNS,
        "log_return_7d_mean": returns_7d.mean(),
        "log_return_7d_std": returns_7d.std(),
    }
    _assert_columns(
        _run_for_long_pair(run, prices.return_features),
        **expected_intraday,
        **expected_returns,
    )
    expected_bollinger = {
        "close_30d_ma": closes_30d.mean(),
        "close_30d_std": closes_30d.std(),
        "bb_pos": (CLOSES - closes_30d.mean()) / closes_30d.std(),
    }
    _assert_columns(_run_for_long_pair(run, prices.band_position), **expected_bollinger)


def test_sentiment_features_and_lead_lag_correlations(run):
    _assert_columns(
        _run_for_long_pair(run, features.sentiment_features),
        sentiment_7d_std=MOODS.rolling(7).std(),
        sentiment_delta=MOODS - MOODS.rolling(7).mean(),
        return_x_sentiment=RETURNS * MOODS,
        confluence=np.sign(RETURNS.rolling(30).mean())
        == np.sign(MOODS.rolling(30).mean()),
    )
    expected_correlations = [
        MOODS.corr(RETURNS.shift(-lead_rows)) for lead_rows in range(-5, 6)
    ]
    _assert_columns(
        _run_for_long_pair(run, features.sentiment_lead_lag, "lead_rows"),
        correlation=expected_correlations,
    )


def test_correlations_scalers_and_sequences_are_consistent_with_feature_table(run):
    features_pdf = _run_for_long_pair(run, features.feature_rows)
    actual_pdf = _run_for_long_pair(run, features.feature_correlations, "feature_a")
    corr_matrix = features_pdf[[*MODEL_FEATURES, "fwd_return"]].corr()
    _assert_columns(
        actual_pdf,
        correlation=[
            corr_matrix.loc[a, b]
            for a, b in zip(actual_pdf.feature_a, actual_pdf.feature_b)
        ],
    )

    # 56 rows yield 26 samples: 18 train, 4 val and 4 test.
    windows = np.array(
        [features_pdf[list(MODEL_FEATURES)][n : n + 30] for n in range(26)]
    )
    (mean, scale), (refit_mean, refit_scale) = (
        (windows[:n].mean((0, 1)), windows[:n].std((0, 1))) for n in (18, 22)
    )
    skew_pdf = (
        _run_for_long_pair(run, features.scaler_refit_skew, "feature")
        .set_index("feature")
        .loc[list(MODEL_FEATURES)]
    )
    _assert_columns(
        skew_pdf,
        mean_shift=(refit_mean - mean) / scale,
        scale_ratio=refit_scale / scale,
    )
    scaled_inputs = [
        inputs
        for _, inputs in collect_sorted(
            run(features.scaled_sequences), "target_date", "inputs"
        )
    ]
    np.testing.assert_allclose(scaled_inputs, (windows - mean) / scale, atol=1e-9)


def test_short_series_with_duplicates_gaps_and_invalid_prices(run):
    def run_for_short_pair(query, *columns):
        return collect_sorted(run(query, "pair = 'SHORT'").drop("pair"), *columns)

    assert run_for_short_pair(prices.price_bar_quality) == [
        (6, 5, 1, 2, 0, 1, day(0), day(95))
    ]
    assert run_for_short_pair(
        prices.price_calendar_gaps, "previous_date", "missing_days"
    ) == [(day(1), 3), (day(7), 63)]
    # The last bar has no news, which leaves a rise of 30 basis points, a fall, and a bar with no forward return.
    label_counts = run_for_short_pair(
        features.label_distribution, "threshold_bp", "label", "label_rows"
    )
    assert [count for *_, count in label_counts] == [*(1, 1, 1), *(1, 1, 1), *(1, 2, 0)]
    summary_columns = (
        "price_days",
        "merged_days",
        "lost_days",
        "nonzero_days",
        "mean_sentiment",
    )
    assert run_for_short_pair(sentiment.merged_sentiment_summary, *summary_columns) == [
        (4, 3, 1, 2, pytest.approx(MOODS[[0, 1, 7]].mean()))
    ]
    scores_by_bar = {0: MOODS[:1], 1: MOODS[1:2], 7: MOODS[2:8], 95: MOODS[8:]}
    expected = [
        (day(n), len(scores), pytest.approx(scores.mean()))
        for n, scores in scores_by_bar.items()
    ]
    assert run_for_short_pair(sentiment.sentiment_to_next_bar) == expected


def test_model_run_cross_entropy_and_leaderboard(run):
    assert collect_sorted(run(runs.cross_entropy), "run_id", "mean_loss") == [
        (1, pytest.approx(math.log(4))),
        (2, 0),
    ]
    leaderboard = collect_sorted(
        run(runs.run_leaderboard), "place", "model_type", "accuracy", "majority_share"
    )
    assert leaderboard == [(1, "sequence", 1, 1), (2, "tree", 0.5, 0.5)]


def test_news_filters(run):
    actual = collect_sorted(
        run(news.relevant_news), "record_id", "countries", "keywords", "tone_value"
    )
    assert actual == [(1, ["US"], ["gdp"], 2), (2, ["US"], ["ecb", "gdp"], -4)]
    hits = collect_sorted(
        run(news.keyword_monthly_hits, "loose_hits > 0").drop("month_start")
    )
    assert hits == [
        ("ecb", 1, 1, -4),
        ("gdp", 2, 2, -1),
        ("interest rates", 0, 1, None),
    ]
    assert collect_sorted(run(news.exact_country_changes), "record_id", "change") == [
        (1, "kept"),
        (2, "removed"),
    ]


def test_unique_and_pending_article_urls(run):
    assert collect_sorted(run(articles.unique_article_urls).drop("news_date")) == [
        ("ftp://b", 1, 2, 1, False),
        ("http://a", 1, 0, 3, True),
        ("http://c", 2, 0, 1, True),
        ("http://d", 2, 2, 1, True),
    ]
    pending = collect_sorted(run(articles.pending_article_urls))
    assert pending == [("http://c", day(0), 2, "retry"), ("http://e", day(1), 0, "new")]


def test_article_cleaning_and_sentiment(run):
    expected_losses = [
        ("bad_date", 1, 2),
        ("complete", 1, 4),
        ("no_text", 0, 0),
        ("no_url", 1, 0),
        ("shortened", 2, 29),
    ]
    assert collect_sorted(run(articles.cleaning_loss_report)) == expected_losses
    assert collect_sorted(run(sentiment.full_text_sentiment)) == [
        (day(0), 1, -1, 1, 1),
        (day(1), 1, -1, 1, -1),
    ]
    assert collect_sorted(run(sentiment.pair_daily_sentiment)) == [
        ("P", day(0), 4, 2, 0.5),
        ("Q", day(0), 2, 1, 1),
    ]
    expected_correlation = pytest.approx(
        np.corrcoef([3, -1, -2], MOODS[[1, 2, 4]])[0, 1]
    )
    assert collect_sorted(run(sentiment.tone_sentiment_agreement)) == [
        (day(0), 3, 2, expected_correlation)
    ]


def test_whole_text_scores_count_all_tokens_including_multi_url_articles(run):
    token_counts = collect_sorted(
        run(sentiment.whole_text_scores).groupBy("article_id").sum("tokens")
    )
    assert token_counts == [
        (row[0], len(row[4].split())) for row in TABLES["raw_articles"][:3]
    ]


@pytest.mark.parametrize("kept, absent", [("raw_date", "text"), ("text", "raw_date")])
def test_scoring_raises_on_missing_text_or_date_column(spark, tables, kept, absent):
    tables.land(
        "raw_articles.parquet",
        f"article_id BIGINT, url STRING, {kept} STRING",
        [(1, "a", "20240101")],
    )
    tables.land("term_weights.parquet", INPUT_TABLES["term_weights"], [])
    scoring_queries = (
        sentiment.score_and_merge_sentiment,
        sentiment.score_article_texts,
        sentiment.pair_daily_sentiment,
    )
    for query in (
        *scoring_queries,
        sentiment.full_text_sentiment,
        sentiment.whole_text_scores,
    ):
        with pytest.raises(InputError, match=f"required columns \\['{absent}'"):
            query(spark, str(tables.folder))
