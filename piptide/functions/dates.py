"""Strict date parsing and business-day (Monday to Friday) arithmetic, independent of the session time zone."""

from piptide.functions.text import matches, strip

_COMPACT_DATE_PATTERN = "[0-9]{8}"
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SLASH_DATE_PATTERN = "[0-9]{4}/[0-9]{2}/[0-9]{2}"
_DATETIME_PATTERN = _ISO_DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_REFERENCE_MONDAY = "DATE '1970-01-05'"


def _matches_date_format(text: str, *patterns: str) -> str:
    return matches(text, f"(?!0000)(?:{'|'.join(patterns)})")


def _date_from_digits(digits: str) -> str:
    return f"try_cast(concat_ws('-', left({digits}, 4), substr({digits}, 5, 2), substr({digits}, 7, 2)) AS DATE)"


def parse_compact_date(text: str) -> str:
    """Parse a date in strict yyyyMMdd format; null if invalid."""
    return f"if({_matches_date_format(text, _COMPACT_DATE_PATTERN)}, {_date_from_digits(text)}, NULL)"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format; null if invalid."""
    return f"if({_matches_date_format(text, _ISO_DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def parse_archive_date(text: str) -> str:
    """Trim and parse a date in yyyyMMdd, yyyy-MM-dd, yyyy/MM/dd or yyyy-MM-dd HH:mm:ss format; null if invalid."""
    is_known_format = _matches_date_format(
        strip(text),
        _COMPACT_DATE_PATTERN,
        _ISO_DATE_PATTERN,
        _SLASH_DATE_PATTERN,
        _DATETIME_PATTERN,
    )
    digits = f"replace(replace({strip(text)}, '-'), '/')"
    return f"if({is_known_format}, {_date_from_digits(digits)}, NULL)"


def is_business_day(day: str) -> str:
    return f"(weekday({day}) < 5)"


def _business_days_before(day: str) -> str:
    return f"(floor(datediff({day}, {_REFERENCE_MONDAY}) / 7) * 5 + least(weekday({day}), 5))"


def business_days_between(start: str, end: str) -> str:
    """Count the business days between two dates, excluding both endpoints."""
    return f"int({_business_days_before(end)} - {_business_days_before(f'date_add({start}, 1)')})"


def date_sequence(first: str, last: str) -> str:
    """Return the dates from `first` to `last` inclusive; null if the range is empty or either bound is null."""
    days = f"transform(sequence(0, datediff({last}, {first})), offset -> date_add({first}, offset))"
    return f"if({first} <= {last}, {days}, NULL)"


def quarter_sequence(first: str, last: str) -> str:
    """Return the start date of every quarter from the one containing `first` to the one containing `last`."""
    quarter_indices = (f"year({day}) * 4 + quarter({day}) - 1" for day in (first, last))
    return f"transform(sequence({', '.join(quarter_indices)}), n -> make_date(int(floor(n / 4)), pmod(n, 4) * 3 + 1, 1))"


def business_day_sequence(first: str, last: str) -> str:
    return (
        f"filter({date_sequence(first, last)}, listed -> {is_business_day('listed')})"
    )


def request_key(day: str) -> str:
    """Format a date as the news service expects it, such as '2024 Jan 5'."""
    return f"concat_ws(' ', year({day}), monthname({day}), dayofmonth({day}))"
