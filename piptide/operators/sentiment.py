"""Sentiment per article and per day, and its way onto the price series.

A table of daily sentiment has one narrow row per calendar day however much news there is, so it is broadcast.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from piptide.functions.classes import sentiment_probabilities, polarity_score
from piptide.functions.dates import date_sequence
from piptide.functions.numbers import mean_tone, pearson_corr, ratio_or_zero
from piptide.functions.sql import (
    aggregate,
    with_columns_no_pushdown,
    extend,
    project,
    struct,
)
from piptide.functions.text import (
    first_line,
    is_not_blank,
    is_single_line,
    null_to_empty,
    strip,
)
from piptide.operators.bars import BY_DATE, filter_valid_bars
from piptide.operators.partitioning import repartition_by_keys
from piptide.sources.schemas import BAR_KEY, PRICE_COLUMNS

# Aggregates of one day's article scores.
DAILY_AGGREGATES = {
    "articles": "count(*)",
    "scored_articles": "count(sentiment_score)",
    "sentiment": "avg(sentiment_score)",
}


class TextModel(Protocol):
    """Anything that turns texts into sentiment scores between -1 and 1."""

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace the `text` column by `tokens` and `sentiment_score`. The other columns must identify a row."""


def scored_articles(cleaned: DataFrame, model: TextModel) -> DataFrame:
    """The model's score for every cleaned article that has text. Titles aren't scored."""
    texts = cleaned.filter("text != ''")
    return model.score(
        project(
            texts,
            "article_id",
            "piece",
            "text",
            news_date="date(news_date)",
            url=null_to_empty("url"),
        )
    )


def compute_article_probabilities(logged: DataFrame) -> DataFrame:
    """Class probabilities and score per distinct article of a language model's output log."""
    positive, negative, neutral = sentiment_probabilities("logits")
    rows = project(
        logged,
        "article_id",
        p_positive=positive,
        p_negative=negative,
        p_neutral=neutral,
    )
    return extend(
        rows.dropDuplicates(["article_id"]), sentiment_score="p_positive - p_negative"
    )


def get_published_scores(logged: DataFrame, **columns: str) -> DataFrame:
    """article_id, `news_date`, `sentiment_score` and further `columns` of the log's published rows; copies stay."""
    published = logged.filter("published_at IS NOT NULL")
    return project(
        published,
        "article_id",
        news_date="date(published_at)",
        sentiment_score=polarity_score("logits"),
        **columns,
    )


def get_distinct_scores(logged: DataFrame, **columns: str) -> DataFrame:
    """`published_scores` with one row per article."""
    return get_published_scores(logged, **columns).dropDuplicates(["article_id"])


def aggregate_daily_sentiment(scores: DataFrame) -> DataFrame:
    """Per news_date, the number of articles, how many have a score, and the mean score."""
    return aggregate(scores, "news_date", **DAILY_AGGREGATES)


def _join_daily_sentiment(bars: DataFrame, daily: DataFrame, how: str) -> DataFrame:
    days = project(daily, bar_date="news_date", sentiment="coalesce(sentiment, 0D)")
    return bars.join(broadcast(days), "bar_date", how)


def with_sentiment(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """The bars of the days that have news, with the day's sentiment, or 0 if none of its articles has a score."""
    return project(
        _join_daily_sentiment(bars, daily, "inner"),
        *BAR_KEY,
        *PRICE_COLUMNS,
        "sentiment",
    )


def with_sentiment_or_neutral(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """As `with_sentiment`, but without any news every bar stays, with 0. Reads `daily`, so pass a stored table."""
    return (
        extend(bars, sentiment="0D") if daily.isEmpty() else with_sentiment(bars, daily)
    )


def build_merged_series(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """The valid bars of the days that have news, with their sentiment, partitioned for windows by pair."""
    return with_sentiment(repartition_by_keys(filter_valid_bars(bars), "pair"), daily)


def summarise_merge(series: DataFrame, daily: DataFrame) -> DataFrame:
    """Per pair, the range of the sentiment that its bars get and the bars lost for lack of news."""
    return aggregate(
        _join_daily_sentiment(series, daily, "left"),
        "pair",
        price_days="count(*)",
        merged_days="count(sentiment)",
        lost_days="count_if(sentiment IS NULL)",
        nonzero_days="count_if(sentiment != 0)",
        min_sentiment="min(sentiment)",
        max_sentiment="max(sentiment)",
        mean_sentiment="avg(sentiment)",
    )


def sentiment_since_last_bar(series: DataFrame, scores: DataFrame) -> DataFrame:
    """For every bar, the number and mean score of the articles since the pair's previous bar.

    Each bar lists the days that it covers, which turns a range join on articles into an equi-join on daily sums.
    """
    days = aggregate(
        scores,
        "news_date",
        scored="count(sentiment_score)",
        total="sum(sentiment_score)",
    )
    spans = extend(
        series,
        first_day=f"coalesce(date_add(lag(bar_date) OVER ({BY_DATE}), 1), bar_date)",
    )
    covered = project(
        spans, *BAR_KEY, news_date=f"explode({date_sequence('first_day', 'bar_date')})"
    )
    return aggregate(
        covered.join(broadcast(days), "news_date", "left"),
        *BAR_KEY,
        articles="coalesce(sum(scored), 0)",
        sentiment=ratio_or_zero("sum(total)", "sum(scored)"),
    )


def compare_full_text_sentiment(usable: DataFrame, model: TextModel) -> DataFrame:
    """Per day, the sentiment of single-link articles scored on their whole text and on their first line alone."""
    # A text of one line is both versions at once and is scored only once.
    whole = struct(is_whole="true", is_first="one_line", text="text")
    first = struct(
        is_whole="false",
        is_first="true",
        text=f"if(one_line, NULL, {first_line('text')})",
    )
    single_links = extend(
        usable.filter(is_single_line("url")), one_line=is_single_line("text")
    )
    versions = project(
        single_links, "article_id", "news_date", f"inline(array({whole}, {first}))"
    )
    return aggregate(
        model.score(versions.filter(is_not_blank("text"))),
        "news_date",
        full_articles="count_if(is_whole)",
        full_sentiment="avg(if(is_whole, sentiment_score, NULL))",
        first_line_articles="count_if(is_first)",
        first_line_sentiment="avg(if(is_first, sentiment_score, NULL))",
    )


def compute_tone_agreement(archive: DataFrame, logged: DataFrame) -> DataFrame:
    """Per month, how often the feed's tone has the sign of the language model's verdict, and their correlation."""
    leaning = "sign(get(logits, 0) - get(logits, 1))"
    verdicts = get_distinct_scores(logged, leaning=leaning).filter(
        "sentiment_score IS NOT NULL"
    )
    tones = with_columns_no_pushdown(archive, tone_value=mean_tone("tone")).filter(
        "tone_value IS NOT NULL"
    )
    return aggregate(
        verdicts.join(project(tones, "article_id", "tone_value"), "article_id"),
        "trunc(news_date, 'month') AS month_start",
        articles="count(*)",
        same_sign="count_if(sign(tone_value) = leaning)",
        correlation=pearson_corr("tone_value", "sentiment_score"),
    )


def get_selected_links(selection: DataFrame, records: DataFrame) -> DataFrame:
    """The trimmed links of the selected records, by record_id. A blank part, or a record without links, gives null."""
    selected = records.join(project(selection, "record_id").distinct(), "record_id")
    parts = project(selected, "record_id", part="explode_outer(split(sourceurls, ';'))")
    return project(parts, "record_id", url=f"nullif({strip('part')}, '')")


def aggregate_sentiment_per_pair(
    selection: DataFrame, links: DataFrame, scores: DataFrame
) -> DataFrame:
    """Per pair and day of a news selection: its distinct links, those with a score, and the mean of these.

    Links get their score while each record still occurs once, before it is repeated for all the pairs it serves.
    """
    scored = links.join(
        aggregate(scores, "url", score="avg(sentiment_score)"), "url", "left"
    )
    cited = selection.join(scored, "record_id").repartition("pair", "file_date")
    return aggregate(
        cited.dropDuplicates(["pair", "file_date", "url"]),
        "pair",
        "file_date",
        links="count(url)",
        scored_links="count(score)",
        sentiment="avg(score)",
    )
