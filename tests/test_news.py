import random

import pytest

from piptide.operators import feed_profile, news, watchlist
from piptide.sources.schemas import NEWS_RECORDS, PAIR_WATCHLIST
from tests.builders import collect_sorted, day, make_news_record


def _ids(df) -> list[int]:
    return [record_id for (record_id,) in collect_sorted(df, "record_id")]


def test_daily_limit(tables):
    tones_by_day = [
        ["1", None, "x", "2", "3"],
        ["1", "-9", "2", "-2", "2", "2", "0"],
        [None, "x", "", None, None, None],
        [None, None, "0", None, None, "-1"],
        [],
        ["9"],
    ]
    rows = [
        make_news_record(10 * offset + n, offset, tone)
        for offset, tones in enumerate(tones_by_day)
        for n, tone in enumerate(tones)
    ]
    records_df = tables.frame(NEWS_RECORDS, rows)
    assert _ids(news.select_daily_news(records_df)) == [
        0,
        1,
        2,
        3,
        4,
        11,
        12,
        13,
        14,
        15,
        20,
        21,
        22,
        23,
        24,
        32,
        35,
    ]
    coverage = collect_sorted(
        feed_profile.compute_day_coverage(records_df),
        "file_date",
        "selected_records",
        "status",
    )
    assert [row[1:] for row in coverage] == [
        (5, "ok"),
        (5, "ok"),
        (5, "ok"),
        (2, "ok"),
        (0, "no_data"),
    ]


def test_large_daily_limit_on_high_volume_day(tables):
    records_df = tables.frame(
        NEWS_RECORDS, [make_news_record(n, 0, str(n // 2)) for n in range(3000)]
    )
    assert _ids(news.select_daily_news(records_df, limit=1200)) == list(
        range(1800, 3000)
    )


def test_country_filter_matches_substrings_unless_exact_match_is_enabled(tables):
    locations = [
        "1#Town#US#",
        "1#BRUSSELS#BE#",
        "1#Town#us#",
        None,
        "US;1#x#BE",
        "1#x#BE;2#y#US",
    ]
    rows = [make_news_record(n, locations=value) for n, value in enumerate(locations)]
    rows += [
        make_news_record(6, themes="INTEREST_RATES"),
        make_news_record(7, themes="x;Interest Rates"),
        make_news_record(8, themes=None),
    ]
    records_df = tables.frame(NEWS_RECORDS, rows)
    assert _ids(news.relevant_records(records_df)) == [0, 1, 4, 5, 7]
    assert _ids(
        news.relevant_records(records_df, news.RelevanceFilter(exact_countries=True))
    ) == [0, 5, 7]
    assert collect_sorted(
        feed_profile.audit_country_filter(records_df, ["US", "FR"])
    ) == [("FR", 0, 0, 0, 0), ("US", 7, 5, 2, 1)]


def _reference_selection(rows: list[dict], watchlist_rows: list[tuple]) -> list[tuple]:
    selected = []
    for pair, countries, keywords in watchlist_rows:
        for offset in range(5):
            relevant = [
                row
                for row in rows
                if row["file_date"] == day(offset)
                and any(
                    country and country in (row["locations"] or "")
                    for country in countries or []
                )
                and any(
                    keyword and keyword.lower() in (row["themes"] or "").lower()
                    for keyword in keywords or []
                )
            ]
            ranked_by_tone = sorted(
                (row for row in relevant if row["tone"]),
                key=lambda row: -abs(float(row["tone"])),
            )
            selected += [
                (pair, row["record_id"])
                for row in (
                    relevant if len(relevant) <= 5 else (ranked_by_tone or relevant)[:5]
                )
            ]
    return sorted(selected)


@pytest.mark.parametrize(
    "term_bytes", [watchlist.TERM_BYTES, 3000], ids=["one pass", "several passes"]
)
def test_selection_per_pair_matches_brute_force_reference(tables, term_bytes):
    rng = random.Random(5)
    countries = ["US", "FR", "us", "X", "", None]
    keywords = [
        "GDP",
        "g.p",
        "[a]",
        " rate",
        "it's ${x}",
        "É\n",
        "",
        None,
    ]

    def sample_terms(terms):
        return rng.choice([None, *[";".join(filter(None, rng.sample(terms, 3)))] * 9])

    tones_by_day = [
        ["1", "-1", "2.5", None],
        [None],
        [None] * 15 + ["3"],
        ["1", None],
        ["4"],
        ["4"],
    ]
    offsets = rng.choices(range(6), [20, 10, 10, 3, 1, 2], k=400)
    rows = [
        make_news_record(
            n,
            offset,
            rng.choice(tones_by_day[offset]),
            locations=sample_terms(countries),
            themes=sample_terms(keywords),
        )
        for n, offset in enumerate(offsets)
    ]
    watchlist_rows = [
        (f"P{n}", rng.choices(countries, k=n % 4), rng.choices(keywords, k=n % 5))
        for n in range(40)
    ]
    watchlist_rows += [("NO COUNTRIES", None, ["gdp"]), ("NO KEYWORDS", ["US"], None)]
    watchlist_rows += [
        ("MANY", ["X", "S;F"], ["p;", "x" * 300, *(f"gdp{n}" for n in range(1200))])
    ]
    input_dfs = tables.frame(NEWS_RECORDS, rows), tables.frame(
        PAIR_WATCHLIST, watchlist_rows
    )
    selected_df = watchlist.select_news_per_pair(*input_dfs, term_bytes=term_bytes)
    assert collect_sorted(selected_df, "pair", "record_id") == _reference_selection(
        rows, watchlist_rows
    )
