"""Expressions for trimming, splitting and matching plain text and URLs."""

import re
from collections.abc import Iterable

from piptide.functions.sql import any_of, array, literal

# All characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
LINE_FEED = literal("\n")


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character; null for null input."""
    return f"(trim(LEADING {literal(WHITESPACE)} FROM {text}) != '')"


def null_to_empty(text: str) -> str:
    return f"coalesce({text}, '')"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"regexp_like({text}, {anchored_pattern})"


def lines(text: str) -> str:
    """Split on line feeds, keeping empty lines. Null is treated as an empty string."""
    return f"split({null_to_empty(text)}, {LINE_FEED})"


def first_line(text: str) -> str:
    return f"substring_index({text}, {LINE_FEED}, 1)"


def is_single_line(text: str) -> str:
    return f"(NOT contains({text}, {LINE_FEED}))"


def split_literal(text: str, delimiter: str) -> str:
    """Split on a literal delimiter, keeping empty parts."""
    return f"split({text}, {literal(re.escape(delimiter))})"


def split_non_blank(text: str, delimiter: str = ";") -> str:
    """Split on a delimiter and return the non-blank parts, untrimmed and in order. Null gives an empty array."""
    return f"filter({split_literal(null_to_empty(text), delimiter)}, part -> {is_not_blank('part')})"


def contains_any(text: str, terms: Iterable[str]) -> str:
    """Check whether the text contains any of the terms as a literal substring."""
    return any_of(f"contains({text}, {literal(term)})" for term in terms)


def matched_terms(text: str, terms: Iterable[str]) -> str:
    """Return the terms that occur in the text as literal substrings, sorted and deduplicated."""
    matched = array(
        f"if(contains({text}, {term}), {term}, NULL)"
        for term in map(literal, sorted(set(terms)))
    )
    return f"array_compact(CAST({matched} AS ARRAY<STRING>))"


def words(text: str) -> str:
    """Extract words as maximal runs of Unicode letters, preserving case."""
    return rf"regexp_extract_all({text}, r'\p{{L}}+', 0)"


def is_http_url(url: str) -> str:
    return f"startswith({url}, 'http')"


def host(url: str) -> str:
    """Extract the lowercased text between the first '://' and the path, query or fragment; empty without '://'."""
    return f"lower(regexp_extract({url}, '://([^/?#]*)', 1))"
