"""DuckDB SQL equivalents of the `news` queries."""

from piptide.operators.news import COUNTRIES, KEYWORDS
from piptide.queries.shared_sql import NEWS_DATE, TONE_VALUE, trim_whitespace

_MATCHED_COUNTRIES = (
    f"list_sort([c FOR c IN {list(COUNTRIES)} IF contains(locations, c)])"
)
_MATCHED_KEYWORDS = (
    f"list_sort([k FOR k IN {list(KEYWORDS)} IF contains(lower(themes), k)])"
)
NAMES_COUNTRY = f"len({_MATCHED_COUNTRIES}) > 0"
NAMES_KEYWORD = f"len({_MATCHED_KEYWORDS}) > 0"


def top_five_by_tone(candidates: str, partition_by: str = "file_date") -> str:
    """Build SQL that applies the daily limit to business-day candidates. Requires a `tone_value` column; adds `day_records`."""
    return f"""
    SELECT *, count(*) OVER g AS day_records FROM ({candidates}) WHERE isodow(file_date) < 6
    WINDOW g AS (PARTITION BY {partition_by})
    QUALIFY CASE
        WHEN day_records <= 5 THEN true
        WHEN count(tone_value) OVER g = 0 THEN row_number() OVER (g ORDER BY record_id) <= 5
        ELSE tone_value IS NOT NULL AND row_number() OVER (g ORDER BY abs(tone_value) DESC NULLS LAST, record_id) <= 5
    END"""


RELEVANT_RECORDS = f"SELECT *, {TONE_VALUE} AS tone_value FROM news_records WHERE {NAMES_COUNTRY} AND {NAMES_KEYWORD}"

DAILY_NEWS = f"""
SELECT record_id, file_date, {NEWS_DATE} AS news_date, numarts, themes, locations, tone, tone_value, sourceurls
FROM ({top_five_by_tone(RELEVANT_RECORDS)})"""

RELEVANT_NEWS = f"""
SELECT record_id, file_date, {_MATCHED_COUNTRIES} AS countries, {_MATCHED_KEYWORDS} AS keywords, tone_value
FROM ({RELEVANT_RECORDS})"""

DAY_COVERAGE = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date FROM news_records
)
SELECT file_date, strftime(file_date, '%Y %b %-d') AS request_key, count(record_id) AS records,
    count(*) FILTER ({NAMES_COUNTRY}) AS country_records,
    count(*) FILTER ({NAMES_COUNTRY} AND {NAMES_KEYWORD}) AS relevant_records,
    count(*) FILTER (record_id IN (SELECT record_id FROM ({DAILY_NEWS}))) AS selected_records,
    CASE WHEN records = 0 THEN 'no_data' WHEN relevant_records = 0 THEN 'none_relevant' ELSE 'ok' END AS status
FROM calendar LEFT JOIN news_records USING (file_date) WHERE isodow(file_date) < 6 GROUP BY file_date"""

COUNTRY_AUDIT = f"""
SELECT country, count(*) FILTER (contains(locations, country)) AS substring_records,
    count(*) FILTER (list_contains(codes, country)) AS exact_records, substring_records - exact_records AS false_hits,
    count(*) FILTER (NOT contains(locations, country) AND list_contains([upper(c) FOR c IN codes], country))
        AS missed_records
FROM (SELECT unnest({list(COUNTRIES)}) AS country) LEFT JOIN (
    SELECT locations, [split_part(b, '#', 3) FOR b IN string_split(locations, ';')] AS codes FROM news_records
) ON true GROUP BY country"""

_EXACT_COUNTRY_RECORDS = f"""{RELEVANT_RECORDS}
AND list_has_any([split_part(b, '#', 3) FOR b IN string_split(locations, ';')], {list(COUNTRIES)})"""


def diff_selections(candidates_before: str, candidates_after: str) -> str:
    return f"""
    WITH a AS ({top_five_by_tone(candidates_before)}), b AS ({top_five_by_tone(candidates_after)})
    SELECT record_id, file_date,
        CASE WHEN a.record_id IS NULL THEN 'added' WHEN b.record_id IS NULL THEN 'removed' ELSE 'kept' END AS change
    FROM a FULL JOIN b USING (record_id, file_date)"""


EXACT_COUNTRY_CHANGES = diff_selections(RELEVANT_RECORDS, _EXACT_COUNTRY_RECORDS)

KEYWORD_HITS = f"""
SELECT keyword, date_trunc('month', file_date)::DATE AS month_start,
    count(*) FILTER (contains(lower(themes), keyword)) AS hits,
    count(*) FILTER (contains(replace(lower(themes), '_', ' '), keyword)) AS loose_hits,
    avg({TONE_VALUE}) FILTER (contains(lower(themes), keyword)) AS mean_tone
FROM (SELECT *, unnest({list(KEYWORDS)}) AS keyword FROM news_records) GROUP BY ALL"""

_PAIR_CANDIDATES = f"""
SELECT pair, record_id, file_date, tone_value FROM pair_watchlist
JOIN (SELECT *, {TONE_VALUE} AS tone_value FROM news_records)
    ON len([c FOR c IN countries IF c != '' AND contains(locations, c)]) > 0
    AND len([k FOR k IN keywords IF k != '' AND contains(lower(themes), lower(k))]) > 0"""
PAIR_SELECTION = f"SELECT * EXCLUDE (day_records) FROM ({top_five_by_tone(_PAIR_CANDIDATES, 'pair, file_date')})"

FREQUENT_THEMES = f"""
SELECT lower({trim_whitespace("part")}) AS theme, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total_occurrences
FROM (SELECT unnest(string_split(themes, ';')) AS part FROM news_records)
WHERE theme != '' GROUP BY theme QUALIFY occurrences * 100 >= total_occurrences"""
