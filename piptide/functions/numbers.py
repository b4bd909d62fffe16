"""Numeric parsing and statistics. Undefined results are null, never NaN or an error."""

from piptide.functions.text import matches, strip

_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Spark orders NaN above infinity, so a `< INFINITY` check also excludes NaN.
INFINITY = "double('infinity')"


def is_finite(value: str) -> str:
    return f"(abs({value}) < {INFINITY})"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal number with an optional exponent. A plain cast would also accept '1f', 'NaN' and hex."""
    number = f"try_cast({text} AS DOUBLE)"
    return (
        f"if({matches(text, _DECIMAL_PATTERN)} AND {is_finite(number)}, {number}, NULL)"
    )


def mean_tone(tone: str) -> str:
    """Parse the first value of the news feed's comma-separated tone list."""
    return parse_decimal(strip(f"substring_index({tone}, ',', 1)"))


def log_ratio(numerator: str, denominator: str) -> str:
    return f"ln(try_divide({numerator}, {denominator}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def clamp(value: str, low: int, high: int) -> str:
    return f"greatest({low}D, least({high}D, {value}))"


def correlation_from_moments(
    covariance: str, variance_a: str, variance_b: str, count: str
) -> str:
    """Compute Pearson correlation from moments; null with fewer than three observations or a constant variable."""
    correlation = f"try_divide({covariance}, sqrt({variance_a}) * sqrt({variance_b}))"
    return f"if({count} >= 3 AND {is_finite(correlation)}, {clamp(correlation, -1, 1)}, NULL)"


def pearson_corr(a: str, b: str) -> str:
    """Compute Pearson correlation as an aggregate over the rows where both values are non-null.

    The built-in `corr` raises in ANSI mode when either column is constant.
    """
    variance_a = f"var_pop(if({b} IS NULL, NULL, {a}))"
    variance_b = f"var_pop(if({a} IS NULL, NULL, {b}))"
    return correlation_from_moments(
        f"covar_pop({a}, {b})", variance_a, variance_b, f"count({a}, {b})"
    )
