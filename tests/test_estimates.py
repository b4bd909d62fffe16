"""Check that sketches and approximate quantiles stay within their documented error bounds."""

import numpy as np

from piptide.operators import diagnostics, feed_profile, indicators
from piptide.sources.schemas import BARS, NEWS_RECORDS
from tests.builders import make_bars, collect_sorted, random_walk, make_news_record


def _rank_error(values: np.ndarray, estimate: float, quantile: float) -> float:
    ranks = (
        np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=0, atol=1e-15)) + 1
    )
    return np.abs(ranks - quantile * len(values)).min()


def test_distinct_link_estimates(tables):
    links_by_month = [range(0, 40_000), range(30_000, 60_000), range(0), range(3)]
    rows = [
        make_news_record(
            n, 32 * n, sourceurls=" ;" + "".join(f"http://{x};" * 2 for x in links)
        )
        for n, links in enumerate(links_by_month)
    ]
    actual = collect_sorted(
        feed_profile.estimate_distinct_links(
            tables.frame(NEWS_RECORDS, [*rows, make_news_record(9)])
        )
    )
    assert [row[1] for row in actual] == [2 * len(links) for links in links_by_month]
    exact_counts = [(40_000, 40_000), (30_000, 60_000), (0, 60_000), (3, 60_000)]
    np.testing.assert_allclose([row[2:] for row in actual], exact_counts, rtol=0.03)


def test_tone_quantiles(tables):
    tones = np.random.default_rng(0).standard_cauchy(20_000).round(2)
    rows = [make_news_record(n, 0, f"{tone},1") for n, tone in enumerate(tones)] + [
        make_news_record(-1, 0, "NaN"),
        make_news_record(-2, 40, None),
    ]
    actual = collect_sorted(
        feed_profile.estimate_tone_quantiles(
            tables.frame(NEWS_RECORDS, rows).repartition(5)
        )
    )
    assert [row[1:3] for row in actual] == [(50, 20_000), (90, 20_000), (99, 20_000)]
    assert (
        max(
            _rank_error(np.abs(tones), value, percentile / 100)
            for _, percentile, _, value in actual
        )
        <= 21
    )


def test_frequent_themes_ignore_case_and_padding(tables):
    rare_themes = ";".join(f"rare{n}" for n in range(195))
    rows = [
        make_news_record(1, themes=f"Tax; tax ;TAX;;GDP;{rare_themes}"),
        make_news_record(2, themes="gdp; ;"),
        make_news_record(3, themes=None),
    ]
    assert collect_sorted(
        feed_profile.find_frequent_themes(tables.frame(NEWS_RECORDS, rows))
    ) == [
        ("gdp", 2, 200),
        ("tax", 3, 200),
    ]


def test_balanced_thresholds(tables):
    closes = {"LONG": random_walk(3000), "TWO": random_walk(2), "ONE": random_walk(1)}
    bars_df = tables.frame(
        BARS, [bar for pair in closes for bar in make_bars(pair, closes[pair])]
    )
    actual = collect_sorted(
        diagnostics.estimate_balanced_thresholds(indicators.with_labels(bars_df))
    )
    assert [row[:2] for row in actual] == [("LONG", 2999), ("TWO", 1)]
    for pair, _, sell_below, buy_above in actual:
        returns = np.log(closes[pair][1:] / closes[pair][:-1])
        assert (
            _rank_error(returns, sell_below, 1 / 3) <= 2
            and _rank_error(returns, buy_above, 2 / 3) <= 2
        )
