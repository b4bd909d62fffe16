"""Queries for article URLs, stored pages and the article archive."""

from pyspark.sql import DataFrame, SparkSession

from piptide.functions.sql import project
from piptide.operators import cleaning, links, pages
from piptide.operators.partitioning import rebalance_scan
from piptide.plans import articles as jobs
from piptide.sources.csv_files import read_csv, write_csv
from piptide.sources.schemas import RAW_ARTICLES
from piptide.sources.tables import read_input_table, table_path
from piptide.sources.workspace import new_workspace_path

LINK_SAMPLE_SIZE = 500


def unique_article_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated URLs to download, each with the first record that cites it."""
    return links.first_citations(read_input_table(spark, data_dir, "news_records"))


def article_url_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first distinct URLs in input order, for a trial run of content extraction."""
    return links.link_sample(
        read_input_table(spark, data_dir, "news_records"), LINK_SAMPLE_SIZE
    )


def pending_article_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cited URLs that have neither a successfully archived article nor a stored page."""
    input_dfs = (
        read_input_table(spark, data_dir, name)
        for name in ("news_records", "raw_articles", "stored_pages")
    )
    return jobs.list_pending_links(
        spark, *input_dfs, new_workspace_path(spark, "pending")
    ).table


def _read_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_scan(
        project(read_input_table(spark, data_dir, "stored_pages"), "fetch_id", "html")
    )


def page_lead_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and first five paragraphs from each stored page."""
    return pages.lead_texts(_read_html(spark, data_dir))


def page_main_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headline and full body of each stored page's main article."""
    return pages.main_articles(_read_html(spark, data_dir))


def extract_article_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct cited URL, with the extracted title and text or the failure reason."""
    input_paths = (
        table_path(data_dir, name) for name in ("news_records", "stored_pages")
    )
    return jobs.extract_content(
        spark, *input_paths, new_workspace_path(spark, "articles")
    ).table


def extraction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute content extraction success metrics, overall and per host."""
    records_df, pages_df = (
        read_input_table(spark, data_dir, name)
        for name in ("news_records", "stored_pages")
    )
    return pages.extraction_stats(
        pages.articles(
            links.work_list(records_df), records_df, rebalance_scan(pages_df)
        )
    )


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned archive, with valid dates, no missing values and one URL per row."""
    return jobs.clean_archive(
        spark,
        table_path(data_dir, "raw_articles"),
        new_workspace_path(spark, "cleaned"),
    ).table


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived articles dropped or truncated during cleaning, by reason."""
    return cleaning.loss_report(read_input_table(spark, data_dir, "raw_articles"))


def article_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive to CSV and read it back. Empty strings become null; other values are unchanged."""
    path = f"{new_workspace_path(spark, 'exchange')}/articles.csv"
    write_csv(read_input_table(spark, data_dir, "raw_articles"), path)
    return read_csv(spark, path, RAW_ARTICLES)
