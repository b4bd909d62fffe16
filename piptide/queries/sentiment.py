"""Queries that compute sentiment from article texts or logged language model outputs and join it to prices."""

from pyspark.sql import DataFrame, SparkSession

from piptide.models.language_model import LanguageModel
from piptide.models.term_weights import TermWeightModel
from piptide.operators import cleaning, sentiment
from piptide.operators.bars import filter_valid_bars
from piptide.operators.partitioning import rebalance_scan
from piptide.plans import sentiment as jobs
from piptide.queries.prices import load_valid_series
from piptide.sources.schemas import RAW_ARTICLES
from piptide.sources.tables import read_input_table, read_table, table_path
from piptide.sources.workspace import new_workspace_path


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    required_columns = ("article_id", "raw_date", "url", "text")
    return rebalance_scan(
        read_table(
            spark, table_path(data_dir, "raw_articles"), RAW_ARTICLES, required_columns
        )
    )


def _load_term_model(spark: SparkSession, data_dir: str) -> TermWeightModel:
    return TermWeightModel(read_input_table(spark, data_dir, "term_weights"))


def _read_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.get_distinct_scores(
        read_input_table(spark, data_dir, "article_logits")
    )


def score_article_texts(
    spark: SparkSession, data_dir: str, model: sentiment.TextModel | None = None
) -> DataFrame:
    """Score the sentiment of each cleaned article, using the term weights in `data_dir` by default."""
    cleaned_df = cleaning.clean(_read_archive(spark, data_dir))
    return jobs.score_articles(
        spark,
        cleaned_df,
        model or _load_term_model(spark, data_dir),
        new_workspace_path(spark, "scores"),
    ).table


def transformer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cleaned article with the latest language model in `data_dir`, truncating input to 512 tokens."""
    return score_article_texts(
        spark,
        data_dir,
        LanguageModel.newest(spark, table_path(data_dir, "language_model")),
    )


def score_and_merge_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score article texts and join the daily mean to the price bars, keeping only days with news."""
    cleaned_df = cleaning.clean(_read_archive(spark, data_dir))
    bars_path = table_path(data_dir, "price_bars")
    return jobs.score_and_merge(
        spark,
        cleaned_df,
        bars_path,
        _load_term_model(spark, data_dir),
        new_workspace_path(spark, "merged"),
    ).table


def full_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily full-text sentiment with the default, which scores only the first line of each text."""
    return sentiment.compare_full_text_sentiment(
        cleaning.usable_rows(_read_archive(spark, data_dir)),
        _load_term_model(spark, data_dir),
    )


def whole_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full text of each cleaned article, using all lines and no token limit."""
    model = TermWeightModel(
        read_input_table(spark, data_dir, "term_weights"), max_tokens=None
    )
    return sentiment.scored_articles(
        cleaning.clean(_read_archive(spark, data_dir), keep_full_text=True), model
    )


def pair_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment per pair from the archived articles that its selected news records link to."""
    records_path, watchlist_path = (
        table_path(data_dir, name) for name in ("news_records", "pair_watchlist")
    )
    model = _load_term_model(spark, data_dir)
    output_path = new_workspace_path(spark, "pair-sentiment")
    return jobs.score_pairs(
        spark,
        records_path,
        watchlist_path,
        cleaning.clean(_read_archive(spark, data_dir)),
        model,
        output_path,
    ).table


def train_text_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distill the language model into a lightweight model and return both models' scores per article."""
    input_paths = (
        table_path(data_dir, name) for name in ("raw_articles", "article_logits")
    )
    return jobs.train_text_scorer(
        spark, *input_paths, new_workspace_path(spark, "text-scorer")
    ).table


def logit_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the language model's three logits per article into class probabilities and a sentiment score."""
    return sentiment.compute_article_probabilities(
        read_input_table(spark, data_dir, "article_logits")
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the language model's scores per calendar day."""
    return sentiment.aggregate_daily_sentiment(_read_logged_scores(spark, data_dir))


def tone_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly agreement between the feed's tone, used to select articles, and the language model's scores."""
    return sentiment.compute_tone_agreement(
        *(
            read_input_table(spark, data_dir, name)
            for name in ("raw_articles", "article_logits")
        )
    )


def merged_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise joined sentiment per pair and count the price days that the join drops because they have no news."""
    valid_bars_df = filter_valid_bars(read_input_table(spark, data_dir, "price_bars"))
    return sentiment.summarise_merge(valid_bars_df, daily_sentiment(spark, data_dir))


def sentiment_to_next_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment per bar, assigning news from weekends and gaps to the next bar. Bars without news get 0."""
    return sentiment.sentiment_since_last_bar(
        load_valid_series(spark, data_dir), _read_logged_scores(spark, data_dir)
    )
