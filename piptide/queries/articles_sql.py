"""DuckDB SQL equivalents of the `articles` queries. Only common HTML character references are decoded."""

from piptide.queries.shared_sql import (
    HOST,
    NEWS_DATE,
    parse_date_strict,
    trim_whitespace,
)

# Code points of common HTML entities. The ampersand comes last to avoid double decoding.
_HTML_ENTITIES = {
    "lt": 60,
    "gt": 62,
    "quot": 34,
    "nbsp": 160,
    "euro": 8364,
    "copy": 169,
    "#39": 39,
    "#x2013": 8211,
    "amp": 38,
}


def citations(records: str = "news_records") -> str:
    return f"""
    SELECT * FROM (
        SELECT * EXCLUDE (parts), unnest(parts) AS url, (generate_subscripts(parts, 1) - 1)::INT AS link_position
        FROM (SELECT *, {NEWS_DATE} AS news_date, string_split(sourceurls, ';') AS parts FROM {records})
    ) WHERE {trim_whitespace("url")} != ''"""


def _first_citations(records: str = "news_records") -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY url) AS citations FROM ({citations(records)}) WHERE news_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY record_id, link_position) = 1"""


UNIQUE_LINKS = f"""
SELECT url, record_id, news_date, link_position, citations, starts_with(url, 'http') AS is_valid
FROM ({_first_citations()})"""

LINK_SAMPLE = f"""
SELECT url, record_id, (row_number() OVER (ORDER BY record_id, link_position))::INT AS sample_rank
FROM ({_first_citations()}) QUALIFY sample_rank <= 500"""

PENDING_LINKS = f"""
WITH tries AS (
    SELECT url, html IS NOT NULL AS worked FROM stored_pages
    UNION ALL
    SELECT unnest(list_distinct([{trim_whitespace("u")} FOR u IN string_split(url, chr(10))])), coalesce(success, false)
    FROM raw_articles
), cited AS (
    SELECT url, min(file_date) AS first_file_date FROM ({citations()}) WHERE starts_with(url, 'http') GROUP BY url
)
SELECT url, first_file_date, count(worked) AS attempts, if(attempts = 0, 'new', 'retry') AS status
FROM cited LEFT JOIN tries USING (url) GROUP BY url, first_file_date HAVING NOT coalesce(bool_or(worked), false)"""


def _extract_text(markup: str) -> str:
    text_expr = f"regexp_replace({markup}, '<[^>]*(>|$)', '', 'g')"
    for entity, code_point in _HTML_ENTITIES.items():
        text_expr = f"replace({text_expr}, '&{entity};', chr({code_point}))"
    return trim_whitespace(text_expr)


def _extract_tag_content(markup: str, tag: str) -> str:
    return rf"regexp_extract({markup}, '(?is)<{tag}(?:\s[^>]*)?>(.*?)(?:</{tag}\s*>|$)', 1)"


def _extract_paragraphs(markup: str) -> str:
    paragraph_expr = r"regexp_replace(piece, '(?is)</p\s*>.*', '')"
    return rf"[{_extract_text(paragraph_expr)} FOR piece IN regexp_split_to_array({markup}, '(?i)<p(?:\s[^>]*)?>')[2:]]"


_VISIBLE_MARKUP = r"""
SELECT fetch_id, regexp_replace(
    coalesce(html, ''), '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)', '', 'g'
) AS markup FROM stored_pages"""

LEAD_TEXTS = f"""
SELECT fetch_id, {_extract_text(_extract_tag_content("markup", "title"))} AS title,
    left(coalesce(list_aggregate(texts[:5], 'string_agg', ' '), ''), 1000) AS text, len(texts)::INT AS paragraphs
FROM (SELECT *, {_extract_paragraphs("markup")} AS texts FROM ({_VISIBLE_MARKUP}))"""

MAIN_ARTICLES = f"""
SELECT fetch_id, headline != '' OR body != '' AS found,
    if(headline = '' AND found, left(body, 100) || '...', headline) AS title, if(body = '', headline, body) AS text
FROM (
    SELECT fetch_id, {_extract_text(_extract_tag_content("block", "h1"))} AS headline,
        coalesce(array_to_string([t FOR t IN {_extract_paragraphs("block")} IF t != ''], chr(10) || chr(10)), '') AS body
    FROM (SELECT fetch_id, {_extract_tag_content("markup", "article")} AS block FROM ({_VISIBLE_MARKUP}))
)"""

PAGE_CONTENTS = f"""
SELECT fetch_id, url, if(found, 'main', 'lead') AS method, if(found, m.title, l.title) AS title,
    if(found, m.text, l.text) AS text
FROM stored_pages JOIN ({MAIN_ARTICLES}) m USING (fetch_id) JOIN ({LEAD_TEXTS}) l USING (fetch_id)
WHERE html IS NOT NULL AND starts_with(url, 'http')"""


def article_content(records: str = "news_records") -> str:
    return f"""
    SELECT url, record_id, news_date, coalesce(p.title, '') AS title, coalesce(p.text, '') AS text,
        coalesce(p.title || p.text != '', false) AS success,
        CASE WHEN NOT starts_with(url, 'http') THEN 'Invalid URL'
            WHEN NOT success THEN 'Both extraction methods failed' END
            AS error,
        raw_date, numarts, themes, locations, tone
    FROM ({_first_citations(records)}) LEFT JOIN (
        SELECT * FROM ({PAGE_CONTENTS}) QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)
    ) p USING (url)"""


ARTICLE_CONTENT = article_content()

EXTRACTION_STATS = f"""
SELECT if(grouping(site) = 1, 'all', 'host') AS scope, coalesce(site, '') AS host, count(*) AS articles,
    count(*) FILTER (success) AS successes, count(*) FILTER (error = 'Invalid URL') AS invalid_urls,
    100 * successes / nullif(articles, 0) AS success_pct, min(news_date) AS first_date, max(news_date) AS last_date
FROM (SELECT *, {HOST} AS site FROM ({ARTICLE_CONTENT})) GROUP BY ROLLUP (site)"""

_DATE_FORMATS = ("%Y%m%d", "%Y-%m-%d", "%Y/%m/%d", "%Y-%m-%d %H:%M:%S")
ARCHIVE_DATE = f"coalesce({', '.join(parse_date_strict(trim_whitespace('raw_date'), fmt) for fmt in _DATE_FORMATS)})"


def cleaned(archive: str = "raw_articles") -> str:
    column_exprs = (
        trim_whitespace(f"coalesce(split_part({name}, chr(10), n), '')") + f" AS {name}"
        for name in ("url", "title", "text")
    )
    return f"""
    SELECT article_id, (n - 1)::INT AS piece, strftime(day, '%Y-%m-%d') AS news_date, {", ".join(column_exprs)}
    FROM (SELECT *, {ARCHIVE_DATE} AS day, generate_subscripts(string_split(url, chr(10)), 1) AS n FROM {archive})
    WHERE day IS NOT NULL"""


CLEANED_ARTICLES = cleaned()

CLEANING_LOSS = f"""
WITH classified AS (
    SELECT article_id, text, len(string_split(url, chr(10))) AS k,
        [{trim_whitespace("t")} != '' FOR t IN string_split(coalesce(text, ''), chr(10))] AS filled,
        CASE WHEN {ARCHIVE_DATE} IS NULL THEN 'bad_date' WHEN url IS NULL THEN 'no_url'
            WHEN NOT list_contains(filled[:k], true) THEN 'no_text'
            WHEN list_contains(filled[k + 1:], true) THEN 'shortened' ELSE 'complete' END AS outcome
    FROM raw_articles
)
SELECT outcome, count(article_id) AS articles, coalesce(sum(length(text)), 0)::BIGINT AS text_chars
FROM (SELECT unnest(['bad_date', 'no_url', 'no_text', 'shortened', 'complete']) AS outcome)
LEFT JOIN classified USING (outcome) GROUP BY outcome"""

ARCHIVE_WITHOUT_EMPTY_TEXT = """
SELECT * REPLACE (
    nullif(raw_date, '') AS raw_date, nullif(url, '') AS url, nullif(title, '') AS title, nullif(text, '') AS text,
    nullif(tone, '') AS tone
) FROM raw_articles"""
