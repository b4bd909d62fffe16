"""DuckDB SQL expressions shared by the reference queries that compute expected results."""

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def number(text: str) -> str:
    is_numeric = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def parse_date_strict(text: str, date_format: str) -> str:
    """Build SQL that parses a date, returning NULL unless it round-trips to the original text."""
    parsed = f"try_strptime({text}, '{date_format}')"
    return f"CASE WHEN strftime({parsed}, '{date_format}') = {text} AND year({parsed}) > 0 THEN {parsed}::DATE END"


def correlation(a: str, b: str) -> str:
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    has_variance = f"min({a}) {non_null_filter} < max({a}) {non_null_filter} AND min({b}) {non_null_filter} < max({b}) {non_null_filter}"
    return f"CASE WHEN count(*) {non_null_filter} >= 3 AND {has_variance} THEN corr({a}, {b}) END"


def share(logit: str, logits: str) -> str:
    """Build SQL for the softmax probability of one logit in a list."""
    return f"exp({logit} - list_max({logits})) / list_sum([exp(x - list_max({logits})) FOR x IN {logits}])"


TONE_VALUE = number(trim_whitespace("split_part(tone, ',', 1)"))
NEWS_DATE = parse_date_strict("raw_date", "%Y%m%d")
HOST = "lower(regexp_extract(url, '://([^/?#]*)', 1))"
