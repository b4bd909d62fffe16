"""Compare every query that can be expressed in SQL with its DuckDB reference result."""

from functools import partial

import pytest

from piptide.queries import (
    articles,
    articles_sql,
    features,
    features_sql,
    news,
    news_sql,
    prices,
    prices_sql,
    runs,
    runs_sql,
    sentiment,
    sentiment_sql,
)
from tests.builders import run_concurrently
from tests.comparison import assert_same_rows, run_sql

# Maps each query to its reference SQL and the absolute tolerance for numeric comparisons.
EXPECTED = {
    prices.ingest_price_payloads: (prices_sql.NEWEST_PAYLOAD_BARS, 1e-12),
    prices.price_payload_audit: (prices_sql.PAYLOAD_AUDIT, 1e-12),
    prices.upsert_price_bars: (prices_sql.UPSERTED_BARS, 1e-12),
    prices.price_bar_quality: (prices_sql.BAR_QUALITY, 1e-12),
    prices.price_calendar_gaps: (prices_sql.CALENDAR_GAPS, 1e-12),
    prices.return_features: (prices_sql.RETURN_FEATURES, 1e-12),
    prices.band_position: (prices_sql.BAND_POSITION, 1e-9),
    prices.relative_strength: (prices_sql.RELATIVE_STRENGTH, 1e-12),
    prices.convergence_divergence: (prices_sql.CONVERGENCE_DIVERGENCE, 1e-10),
    prices.average_true_range: (prices_sql.AVERAGE_TRUE_RANGE, 1e-12),
    prices.direction_labels: (prices_sql.DIRECTION_LABELS, 1e-12),
    news.extract_daily_news: (news_sql.DAILY_NEWS, 1e-12),
    news.relevant_news: (news_sql.RELEVANT_NEWS, 1e-12),
    news.news_day_coverage: (news_sql.DAY_COVERAGE, 1e-12),
    news.country_match_audit: (news_sql.COUNTRY_AUDIT, 1e-12),
    news.exact_country_changes: (news_sql.EXACT_COUNTRY_CHANGES, 1e-12),
    news.keyword_monthly_hits: (news_sql.KEYWORD_HITS, 1e-12),
    news.pair_news_selection: (news_sql.PAIR_SELECTION, 1e-12),
    news.frequent_themes: (news_sql.FREQUENT_THEMES, 1e-12),
    articles.extract_article_content: (articles_sql.ARTICLE_CONTENT, 1e-12),
    articles.clean_articles: (articles_sql.CLEANED_ARTICLES, 1e-12),
    articles.article_csv_round_trip: (articles_sql.ARCHIVE_WITHOUT_EMPTY_TEXT, 1e-12),
    articles.unique_article_urls: (articles_sql.UNIQUE_LINKS, 1e-12),
    articles.article_url_sample: (articles_sql.LINK_SAMPLE, 1e-12),
    articles.pending_article_urls: (articles_sql.PENDING_LINKS, 1e-12),
    articles.page_lead_text: (articles_sql.LEAD_TEXTS, 1e-12),
    articles.page_main_article: (articles_sql.MAIN_ARTICLES, 1e-12),
    articles.extraction_stats: (articles_sql.EXTRACTION_STATS, 1e-12),
    articles.cleaning_loss_report: (articles_sql.CLEANING_LOSS, 1e-12),
    sentiment.score_and_merge_sentiment: (
        sentiment_sql.BARS_WITH_TEXT_SENTIMENT,
        1e-12,
    ),
    sentiment.pair_daily_sentiment: (sentiment_sql.PAIR_DAILY_SENTIMENT, 1e-12),
    sentiment.score_article_texts: (sentiment_sql.ARTICLE_SCORES, 1e-12),
    sentiment.full_text_sentiment: (sentiment_sql.FULL_TEXT_SENTIMENT, 1e-12),
    sentiment.whole_text_scores: (sentiment_sql.WHOLE_TEXT_SCORES, 1e-12),
    sentiment.logit_polarity: (sentiment_sql.LOGIT_POLARITY, 1e-12),
    sentiment.daily_sentiment: (sentiment_sql.DAILY_SENTIMENT, 1e-12),
    sentiment.tone_sentiment_agreement: (sentiment_sql.TONE_AGREEMENT, 1e-12),
    sentiment.merged_sentiment_summary: (sentiment_sql.MERGE_SUMMARY, 1e-12),
    sentiment.sentiment_to_next_bar: (sentiment_sql.SENTIMENT_SINCE_LAST_BAR, 1e-12),
    features.build_feature_table: (features_sql.FEATURE_TABLE, 1e-9),
    features.rebuild_dataset_from_raw: (features_sql.REBUILT_FEATURE_TABLE, 1e-9),
    features.sentiment_features: (features_sql.SENTIMENT_FEATURES, 1e-12),
    features.label_distribution: (features_sql.LABEL_DISTRIBUTION, 1e-12),
    features.feature_correlations: (features_sql.FEATURE_CORRELATIONS, 1e-9),
    features.sentiment_lead_lag: (features_sql.SENTIMENT_LEAD_LAG, 1e-9),
    features.lookback_samples: (features_sql.LOOKBACK_SAMPLES, 1e-9),
    features.split_train_test: (features_sql.TRAIN_TEST_SPLIT, 1e-12),
    features.split_train_val_test: (features_sql.TRAIN_VAL_TEST_SPLIT, 1e-12),
    features.flat_scaler: (features_sql.FLAT_SCALER, 1e-9),
    features.sequence_scaler: (features_sql.SEQUENCE_SCALER, 1e-9),
    features.scaler_refit_skew: (features_sql.SCALER_REFIT_SKEW, 1e-9),
    features.scaled_sequences: (features_sql.SCALED_SEQUENCES, 1e-9),
    features.time_series_folds: (features_sql.TIME_SERIES_FOLDS, 1e-12),
    features.training_readiness: (features_sql.TRAINING_READINESS, 1e-12),
    runs.prediction_outcomes: (runs_sql.PREDICTION_OUTCOMES, 1e-12),
    runs.confusion_matrix: (runs_sql.CONFUSION_MATRIX, 1e-12),
    runs.class_report: (runs_sql.CLASS_REPORT, 1e-12),
    runs.summary_metrics: (runs_sql.SUMMARY_METRICS, 1e-12),
    runs.cross_entropy: (runs_sql.CROSS_ENTROPY, 1e-12),
    runs.training_history_rows: (runs_sql.HISTORY_ROWS, 1e-12),
    runs.best_training_step: (runs_sql.BEST_TRAINING_STEP, 1e-12),
    runs.backtest_cumulative_profit: (runs_sql.CUMULATIVE_PROFIT, 1e-12),
    runs.backtest_summary: (runs_sql.BACKTEST_SUMMARY, 1e-12),
    runs.backtest_significance: (runs_sql.BACKTEST_SIGNIFICANCE, 1e-12),
    runs.run_leaderboard: (runs_sql.RUN_LEADERBOARD, 1e-12),
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    def run_query_and_reference(query):
        return query(spark, data_dir).toArrow(), run_sql(EXPECTED[query][0], data_dir)

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    return run_concurrently(
        {query: partial(run_query_and_reference, query) for query in selected_queries}
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_sql(results, query):
    assert_same_rows(*results[query].result(), tolerance=EXPECTED[query][1])
