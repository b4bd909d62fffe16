"""Data profiling of the news feed, for tuning its filters and sizing the crawl.

Every profile uses map-side partial aggregation, so a high-volume day or theme doesn't cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from piptide.functions.dates import business_day_sequence, request_key
from piptide.functions.numbers import mean_tone
from piptide.functions.sql import (
    aggregate,
    array,
    with_columns_no_pushdown,
    extend,
    literal,
    project,
    struct,
)
from piptide.functions.text import is_not_blank, strip
from piptide.operators.news import (
    COUNTRIES,
    DAILY_LIMIT,
    KEYWORDS,
    RelevanceFilter,
    extract_country_codes,
)

_MONTH = "trunc(file_date, 'month') AS month_start"


def compute_day_coverage(
    records: DataFrame,
    limit: int = DAILY_LIMIT,
    interests: RelevanceFilter = RelevanceFilter(),
) -> DataFrame:
    """Count the records received and those passing each filter, for every business day in the feed's date range."""
    has_country = interests.names_country("locations")
    has_keyword = interests.names_keyword("themes")
    per_day = aggregate(
        extend(records, country=has_country, relevant=f"country AND {has_keyword}"),
        "file_date",
        records="count(*)",
        country_records="count_if(country)",
        relevant_records="count_if(relevant)",
        toned=f"count(if(relevant, {mean_tone('tone')}, NULL))",
    )
    date_range = aggregate(
        records, first_day="min(file_date)", final_day="max(file_date)"
    )
    calendar = project(
        date_range,
        file_date=f"explode({business_day_sequence('first_day', 'final_day')})",
    )
    return project(
        calendar.join(per_day, "file_date", "left").fillna(0),
        "file_date",
        f"{request_key('file_date')} AS request_key",
        "records",
        "country_records",
        "relevant_records",
        selected_records=f"least({limit}, if(relevant_records > {limit} AND toned > 0, toned, relevant_records))",
        status="CASE WHEN records = 0 THEN 'no_data' WHEN relevant_records = 0 THEN 'none_relevant' ELSE 'ok' END",
    )


def audit_country_filter(
    records: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Compare the substring filter with exact matching on the locations' country codes, per country."""

    def build_counts(country: str) -> str:
        substring_match, delimited_code = (
            f"contains(locations, {literal(country)})",
            literal(f"#{country}#"),
        )
        return struct(
            country=literal(country),
            substring_records=f"count_if({substring_match})",
            exact_records=f"count_if(contains(codes, {delimited_code}))",
            false_hits=f"count_if({substring_match}) - count_if(contains(codes, {delimited_code}))",
            missed_records=f"count_if(contains(upper_codes, {delimited_code}) AND NOT {substring_match})",
        )

    codes_df = extend(
        records,
        codes=f"concat_ws('#', '', {extract_country_codes('locations')}, '')",
        upper_codes="upper(codes)",
    )
    return project(
        aggregate(codes_df, countries=array(map(build_counts, countries))),
        "inline(countries)",
    )


def count_keyword_hits(
    records: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count matching records per keyword and month, with their mean tone. `loose_hits` treats underscores as spaces."""

    def build_metrics(keyword: str) -> str:
        term = literal(keyword.lower())
        return struct(
            keyword=literal(keyword),
            hits=f"count_if(contains(lowered, {term}))",
            loose_hits=f"count_if(contains(spaced, {term}))",
            mean_tone=f"avg(if(contains(lowered, {term}), tone_value, NULL))",
        )

    df = extend(
        records,
        lowered="lower(themes)",
        spaced="replace(lowered, '_', ' ')",
        tone_value=mean_tone("tone"),
    )
    per_month = aggregate(df, _MONTH, keywords=array(map(build_metrics, keywords)))
    hits_df = project(per_month, "month_start", "inline(keywords)")
    return project(hits_df, "keyword", "month_start", "hits", "loose_hits", "mean_tone")


def estimate_distinct_links(records: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count URL citations per month, with HyperLogLog estimates of the monthly and cumulative distinct URLs.

    The feed is scanned once: the cumulative estimate is a union of the monthly sketches, one small row per month.
    The standard error is 1.04 / sqrt(2 ** sketch_bits), by default 0.8%.
    """
    exploded_df = project(records, _MONTH, part="explode_outer(split(sourceurls, ';'))")
    urls_df = extend(exploded_df, url=f"if({is_not_blank('part')}, part, NULL)")
    per_month = aggregate(
        urls_df,
        "month_start",
        citations="count(url)",
        sketch=f"hll_sketch_agg(url, {sketch_bits})",
    )
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (ORDER BY month_start ROWS UNBOUNDED PRECEDING)"
    )
    return project(
        per_month,
        "month_start",
        "citations",
        distinct_urls="hll_sketch_estimate(sketch)",
        cumulative_urls=f"hll_sketch_estimate({cumulative_sketch})",
    )


def estimate_tone_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate monthly percentiles of the absolute tone, with a relative rank error of at most 1 / accuracy."""
    probabilities = literal([percentile / 100 for percentile in percentiles])
    per_month = aggregate(
        extend(records, strength=f"abs({mean_tone('tone')})"),
        _MONTH,
        records="count(strength)",
        quantiles=f"percentile_approx(strength, {probabilities}, {accuracy})",
    )
    exploded_df = project(per_month, "*", "posexplode(quantiles) AS (n, abs_tone)")
    return project(
        exploded_df,
        "month_start",
        f"{literal(percentiles)}[n] AS percentile",
        "records",
        "abs_tone",
    )


def find_frequent_themes(
    records: DataFrame, support_denominator: int = 100
) -> DataFrame:
    """Return the themes that account for at least 1 / `support_denominator` of all theme occurrences.

    Pre-aggregating the raw theme strings map-side leaves so little to normalise and shuffle that exact counts cost no
    more than a sketch would.
    """
    raw_counts = aggregate(
        project(records, spelling="explode(split(themes, ';'))"),
        "spelling",
        uses="count(*)",
    )
    themes_df = with_columns_no_pushdown(
        raw_counts, theme=f"lower({strip('spelling')})"
    ).filter("theme != ''")
    total = aggregate(themes_df, total="sum(uses)").scalar()
    theme_counts = aggregate(themes_df, "theme", occurrences="sum(uses)").withColumn(
        "total_occurrences", total
    )
    return theme_counts.filter(
        f"occurrences * {support_denominator} >= total_occurrences"
    )
