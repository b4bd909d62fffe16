"""Queries for selecting records from the news feed and auditing its filters."""

from pyspark.sql import DataFrame, SparkSession

from piptide.functions.sql import project
from piptide.operators import feed_profile, news, watchlist
from piptide.plans import news as jobs
from piptide.sources.tables import read_input_table, table_path
from piptide.sources.workspace import new_workspace_path


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "news_records")


def extract_daily_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each business day's top five records by absolute tone for the tracked countries and topics."""
    result = jobs.extract_daily_news(
        spark, table_path(data_dir, "news_records"), new_workspace_path(spark, "news")
    )
    return project(result.table, *news.SELECTION_COLUMNS)


def relevant_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all relevant records with their matched countries and keywords, without a daily limit."""
    return news.explain_relevance(_read_records(spark, data_dir))


def news_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records received and the records passing each filter, per business day."""
    return jobs.report_coverage(
        spark, _read_records(spark, data_dir), new_workspace_path(spark, "coverage")
    ).table


def country_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the substring filter's false positives and false negatives per country."""
    return feed_profile.audit_country_filter(_read_records(spark, data_dir))


def exact_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which records the daily selection would keep, add or remove under exact country matching."""
    records_df = _read_records(spark, data_dir)
    exact_match_df = news.select_daily_news(
        records_df, interests=news.RelevanceFilter(exact_countries=True)
    )
    return news.diff_selections(news.select_daily_news(records_df), exact_match_df)


def keyword_monthly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each keyword's monthly hits and tone, and the matches missed because theme codes use underscores."""
    return feed_profile.count_keyword_hits(_read_records(spark, data_dir))


def pair_news_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top five records by absolute tone per pair and business day, using the pair's countries and keywords."""
    return watchlist.select_news_per_pair(
        _read_records(spark, data_dir),
        read_input_table(spark, data_dir, "pair_watchlist"),
    )


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct cited URLs, to size the crawl."""
    return feed_profile.estimate_distinct_links(_read_records(spark, data_dir))


def approx_tone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentiles of absolute tone."""
    return feed_profile.estimate_tone_quantiles(_read_records(spark, data_dir))


def frequent_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find themes that account for at least 1% of all theme occurrences, as keyword candidates."""
    return feed_profile.find_frequent_themes(_read_records(spark, data_dir))
