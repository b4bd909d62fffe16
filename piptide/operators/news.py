"""Filter news records by relevance and select each day's top records by absolute tone."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from piptide.functions.dates import parse_compact_date, is_business_day
from piptide.functions.numbers import mean_tone
from piptide.functions.sql import (
    aggregate,
    with_columns_no_pushdown,
    extend,
    literal,
    project,
)
from piptide.functions.text import matched_terms, contains_any, split_non_blank

# The feed's codes for the United States, Germany, France, Italy, Spain and the European Union.
COUNTRIES = ("US", "GM", "FR", "IT", "SP", "EU")
# Topics that affect the EUR/USD exchange rate.
KEYWORDS = (
    "eur usd",
    "eurusd",
    "euro dollar",
    "european central bank",
    "ecb",
    "federal reserve",
    "interest rates",
    "monetary policy",
    "inflation",
    "unemployment",
    "gdp",
    "economic growth",
)
DAILY_LIMIT = 5
# Spark pushes a window group limit below the shuffle only up to this size. For larger limits, groups are salted.
_LARGEST_PUSHED_LIMIT, _SALTS = 1000, 256

# True for late-arriving records, which landed after their file date.
IS_LATE = "(date(landed_at) > file_date)"
SELECTION_COLUMNS = (
    "record_id",
    "file_date",
    "news_date",
    "numarts",
    "themes",
    "locations",
    "tone",
    "tone_value",
    "sourceurls",
)


def extract_country_codes(locations: str) -> str:
    """Extract the country code from every 'kind#name#country#...' entry in a location list."""
    return f"regexp_extract_all(concat(';', {locations}), ';[^;#]*+#[^;#]*+#([^;#]*+)[^;]*+', 1)"


@dataclass(frozen=True)
class RelevanceFilter:
    """Matches records with a country in their locations (case-sensitive) and a keyword in their themes (insensitive).

    Both are substring matches, so 'US' also matches 'BRUSSELS'; `exact_countries` matches only the country codes.
    """

    countries: Sequence[str] = COUNTRIES
    keywords: Sequence[str] = KEYWORDS
    exact_countries: bool = False

    @property
    def lower_keywords(self) -> list[str]:
        return [keyword.lower() for keyword in self.keywords]

    def names_country(self, locations: str) -> str:
        if self.exact_countries:
            return f"arrays_overlap({extract_country_codes(locations)}, {literal(self.countries)})"
        return contains_any(locations, self.countries)

    def names_keyword(self, themes: str) -> str:
        return contains_any(f"lower({themes})", self.lower_keywords)


def relevant_records(
    records: DataFrame, interests: RelevanceFilter = RelevanceFilter()
) -> DataFrame:
    """Return the relevant records with their `tone_value`. A filter is skipped if its column is missing."""
    input_columns = records.columns
    if "locations" in input_columns:
        records = records.filter(interests.names_country("locations"))
    if "themes" in input_columns:
        records = with_columns_no_pushdown(records, lowered="lower(themes)")
        records = records.filter(
            contains_any("lowered", interests.lower_keywords)
        ).drop("lowered")
    return extend(
        records,
        tone_value=mean_tone("tone") if "tone" in input_columns else "double(NULL)",
    )


def filter_daily_candidates(
    records: DataFrame, interests: RelevanceFilter = RelevanceFilter()
) -> DataFrame:
    """Return the relevant records whose file date is a business day."""
    return relevant_records(records.filter(is_business_day("file_date")), interests)


def rank_by_tone_strength(
    candidates: DataFrame, group_keys: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` records per group with their rank (`place`): by absolute tone, nulls last, then lowest id.

    Rows of the same record share a rank. Spark applies the limit map-side, so even a high-volume day shuffles only
    `n` records per task.
    """

    def keep_top_n(df: DataFrame, *keys: str) -> DataFrame:
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY abs(tone_value) DESC NULLS LAST, record_id"
        return extend(df, place=f"dense_rank() OVER ({window_spec})").filter(
            f"place <= {n}"
        )

    if n > _LARGEST_PUSHED_LIMIT:
        candidates = keep_top_n(
            candidates, *group_keys, f"pmod(xxhash64(record_id), {_SALTS})"
        )
    return keep_top_n(candidates, *group_keys)


def apply_group_limit(
    ranked_df: DataFrame,
    group_keys: Sequence[str],
    limit: int,
    group_size: str | None = None,
) -> DataFrame:
    """Keep the top `limit` records per group. Groups over the limit also drop null tones, unless all tones are null.

    `group_size` is a SQL expression that defaults to the number of ranked rows in the group.
    """
    over_group = f"OVER (PARTITION BY {', '.join(group_keys)})"
    within_limit = f"{group_size or 'count(*) ' + over_group} <= {limit}"
    keep_expr = f"place <= {limit} AND ({within_limit} OR tone_value IS NOT NULL OR count(tone_value) {over_group} = 0)"
    return extend(ranked_df, kept=keep_expr).filter("kept").drop("kept", "place")


def apply_daily_limit(candidates: DataFrame, limit: int) -> DataFrame:
    """Apply the limit to each day. Ranking `limit + 1` records is enough to detect that a day exceeds it."""
    return apply_group_limit(
        rank_by_tone_strength(candidates, ["file_date"], limit + 1),
        ["file_date"],
        limit,
    )


def select_daily_news(
    records: DataFrame,
    limit: int = DAILY_LIMIT,
    interests: RelevanceFilter = RelevanceFilter(),
) -> DataFrame:
    """Select each business day's top relevant records by absolute tone."""
    selected_df = apply_daily_limit(filter_daily_candidates(records, interests), limit)
    return project(
        extend(selected_df, news_date=parse_compact_date("raw_date")),
        *SELECTION_COLUMNS,
        "raw_date",
    )


def select_daily_news_from_exports(
    exports: Iterable[DataFrame],
    limit: int = DAILY_LIMIT,
    interests: RelevanceFilter = RelevanceFilter(),
) -> DataFrame:
    """Select the daily news from exports with different schemas, filtering each on the columns that it has."""
    candidate_dfs = [filter_daily_candidates(export, interests) for export in exports]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        candidate_dfs,
    )
    return apply_daily_limit(combined_df, limit)


def explain_relevance(
    records: DataFrame, interests: RelevanceFilter = RelevanceFilter()
) -> DataFrame:
    """Return all relevant records with the countries and keywords that they match."""
    return project(
        extend(relevant_records(records, interests), lowered="lower(themes)"),
        "record_id",
        "file_date",
        countries=matched_terms("locations", interests.countries),
        keywords=matched_terms("lowered", interests.lower_keywords),
        tone_value="tone_value",
    )


def diff_selections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mark every record in either selection as 'kept', 'added' or 'removed'."""
    keys = ("record_id", "file_date")
    combined_df = project(before, *keys, change="'removed'").unionByName(
        project(after, *keys, change="'added'")
    )
    return aggregate(combined_df, *keys, change="if(count(*) = 2, 'kept', max(change))")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the date and tone, split delimited lists into arrays, and flag the first invalid field in `status`."""
    return project(
        records,
        "record_id",
        "file_date",
        news_date=parse_compact_date("raw_date"),
        numarts="numarts",
        tone_value=mean_tone("tone"),
        theme_list=split_non_blank("themes"),
        location_list=split_non_blank("locations"),
        url_list=split_non_blank("sourceurls"),
        status="CASE WHEN news_date IS NULL THEN 'bad_date' WHEN tone_value IS NULL THEN 'bad_tone' ELSE 'ok' END",
    )
