"""DuckDB reference SQL for the `sentiment` queries."""

from piptide.queries.articles_sql import ARCHIVE_DATE, CLEANED_ARTICLES
from piptide.queries.news_sql import PAIR_SELECTION
from piptide.queries.prices_sql import BY_DATE, DISTINCT_BARS, VALID_BARS
from piptide.queries.shared_sql import TONE_VALUE, correlation, share, trim_whitespace


def scored(texts_sql: str, max_tokens: int = 512) -> str:
    """Build SQL that keeps rows with non-blank text and adds `tokens` and a term-weight `sentiment_score`."""
    return rf"""
    WITH texts AS MATERIALIZED (SELECT * FROM ({texts_sql}) WHERE {trim_whitespace("text")} != ''),
    split AS (SELECT DISTINCT text, regexp_extract_all(text, '\pL+')[:{max_tokens}] AS words FROM texts),
    sums AS (
        SELECT text, [sum(w_positive), sum(w_negative), sum(w_neutral)] AS z
        FROM (SELECT text, lower(unnest(words)) AS term FROM split) JOIN term_weights USING (term)
        WHERE isfinite(w_positive + w_negative + w_neutral) GROUP BY text
    )
    SELECT texts.*, len(words)::INT AS tokens,
        coalesce({share("z[1]", "z")} - {share("z[2]", "z")}, 0) AS sentiment_score
    FROM texts JOIN split USING (text) LEFT JOIN sums USING (text)"""


ARTICLE_SCORES = f"""
SELECT article_id, piece, news_date::DATE AS news_date, url, tokens, sentiment_score
FROM ({scored(CLEANED_ARTICLES)})"""

_FULL_TEXTS = f"""
SELECT c.* REPLACE (if(
    piece + 1 < len(string_split(r.url, chr(10))), c.text,
    array_to_string(string_split(r.text, chr(10))[piece + 1:], chr(10))
) AS text)
FROM ({CLEANED_ARTICLES}) c JOIN raw_articles r USING (article_id)"""
WHOLE_TEXT_SCORES = f"""
SELECT article_id, piece, news_date::DATE AS news_date, url, tokens, sentiment_score
FROM ({scored(_FULL_TEXTS, -1)})"""


def merge_with_text_scores(bars_sql: str, articles_sql: str) -> str:
    return f"""
    WITH daily AS MATERIALIZED (
        SELECT news_date::DATE AS bar_date, avg(sentiment_score) AS mean FROM ({scored(articles_sql)}) GROUP BY ALL
    )
    SELECT b.*, coalesce(mean, 0) AS sentiment FROM ({bars_sql}) b LEFT JOIN daily USING (bar_date)
    WHERE mean IS NOT NULL OR NOT EXISTS (FROM daily)"""


BARS_WITH_TEXT_SENTIMENT = merge_with_text_scores(DISTINCT_BARS, CLEANED_ARTICLES)

_TEXT_VARIANTS = f"""
SELECT {ARCHIVE_DATE} AS news_date, unnest([true, false]) AS whole, unnest([text, split_part(text, chr(10), 1)]) AS text
FROM raw_articles WHERE NOT contains(url, chr(10))"""
FULL_TEXT_SENTIMENT = f"""
SELECT news_date, count(*) FILTER (whole) AS full_articles, avg(sentiment_score) FILTER (whole) AS full_sentiment,
    count(*) FILTER (NOT whole) AS first_line_articles, avg(sentiment_score) FILTER (NOT whole) AS first_line_sentiment
FROM ({scored(_TEXT_VARIANTS)}) WHERE news_date IS NOT NULL GROUP BY news_date"""

PAIR_DAILY_SENTIMENT = f"""
SELECT pair, file_date, count(url) AS links, count(score) AS scored_links, avg(score) AS sentiment
FROM (
    SELECT DISTINCT pair, file_date, nullif({trim_whitespace("unnest(string_split(coalesce(sourceurls, ''), ';'))")}, '') AS url
    FROM ({PAIR_SELECTION}) JOIN news_records USING (record_id, file_date)
) LEFT JOIN (SELECT url, avg(sentiment_score) AS score FROM ({ARTICLE_SCORES}) GROUP BY url) USING (url)
GROUP BY pair, file_date"""

LOGGED_SCORES = f"""
SELECT *, published_at::DATE AS news_date, {share("z[1]", "z")} AS p_positive, {share("z[2]", "z")} AS p_negative,
    {share("z[3]", "z")} AS p_neutral, p_positive - p_negative AS sentiment_score
FROM (
    SELECT DISTINCT *, CASE WHEN len(logits) = 3 AND len([x FOR x IN logits IF isfinite(x)]) = 3 THEN logits END AS z
    FROM article_logits
)"""

LOGIT_POLARITY = f"SELECT article_id, p_positive, p_negative, p_neutral, sentiment_score FROM ({LOGGED_SCORES})"

DAILY_SENTIMENT = f"""
SELECT news_date, count(*) AS articles, count(sentiment_score) AS scored_articles, avg(sentiment_score) AS sentiment
FROM ({LOGGED_SCORES}) WHERE news_date IS NOT NULL GROUP BY news_date"""

TONE_AGREEMENT = f"""
SELECT date_trunc('month', news_date)::DATE AS month_start, count(*) AS articles,
    count(*) FILTER (sign(tone_value) = sign(z[1] - z[2])) AS same_sign,
    {correlation("tone_value", "sentiment_score")} AS correlation
FROM ({LOGGED_SCORES}) JOIN (SELECT article_id, {TONE_VALUE} AS tone_value FROM raw_articles) USING (article_id)
WHERE news_date IS NOT NULL AND tone_value + sentiment_score IS NOT NULL GROUP BY month_start"""

MERGED_SERIES = f"""
SELECT b.*, coalesce(sentiment, 0) AS sentiment FROM ({VALID_BARS}) b
JOIN ({DAILY_SENTIMENT}) ON bar_date = news_date"""

MERGE_SUMMARY = f"""
SELECT pair, count(*) AS price_days, count(sentiment) AS merged_days, price_days - merged_days AS lost_days,
    count(*) FILTER (sentiment != 0) AS nonzero_days,
    min(sentiment) AS min_sentiment, max(sentiment) AS max_sentiment, avg(sentiment) AS mean_sentiment
FROM ({VALID_BARS}) LEFT JOIN ({MERGED_SERIES}) USING (pair, bar_date) GROUP BY pair"""

SENTIMENT_SINCE_LAST_BAR = f"""
SELECT pair, bar_date, count(sentiment_score) AS articles, coalesce(avg(sentiment_score), 0) AS sentiment
FROM (SELECT pair, bar_date, coalesce(lag(bar_date) OVER w, bar_date - 1) AS before FROM ({VALID_BARS})
    WINDOW {BY_DATE})
LEFT JOIN ({LOGGED_SCORES}) ON news_date > before AND news_date <= bar_date GROUP BY pair, bar_date"""
