import datetime as dt
import math
import sys

import numpy as np
import pytest

from piptide.functions import classes, dates, numbers, text
from piptide.functions.sql import aggregate, literal
from tests.builders import day


def test_sql_literals_round_trip_through_spark(spark):
    values = [
        "it's",
        "a\\b",
        "${env:HOME}",
        "\\u0041",
        "100%_",
        "\x00\n\t",
        "\N{GRINNING FACE}",
        "",
        0.1,
        -1e-300,
        -7,
        day(0),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_whitespace_matches_unicode_definition(tables):
    separators = "\x1c\x1d\x1e\x1f"
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(text.WHITESPACE) == python_whitespace - set(separators)
    padded = [
        text.WHITESPACE + "a b" + text.WHITESPACE,
        text.WHITESPACE,
        "\N{ZERO WIDTH SPACE}",
        "",
        None,
    ]
    assert tables.evaluate(text.strip("x"), padded) == [
        "a b",
        "",
        "\N{ZERO WIDTH SPACE}",
        "",
        None,
    ]
    assert tables.evaluate(text.is_not_blank("x"), padded) == [
        True,
        False,
        True,
        False,
        None,
    ]


def test_split_drops_blanks_and_preserves_padding_and_duplicates(tables):
    assert tables.evaluate(text.split_non_blank("x"), ["a; b;;\t;a;", "", None]) == [
        ["a", " b", "a"],
        [],
        [],
    ]
    assert tables.evaluate(text.split_non_blank("x", "|."), ["a|.b|c"]) == [
        ["a", "b|c"]
    ]


def test_extracts_host_from_url(tables):
    cases = {
        "https://A.example:80/x": "a.example:80",
        "ftp://b?c://d": "b",
        "http://#x": "",
        "c.example/x": "",
    }
    assert tables.evaluate(text.host("x"), list(cases)) == list(cases.values())


def test_mean_tone_parses_only_finite_decimals(tables):
    valid = {
        "-3.2,1,2": -3.2,
        " +1.5e+1 ,0": 15.0,
        ".5": 0.5,
        "5.": 5.0,
        "\N{NO-BREAK SPACE}2": 2.0,
    }
    invalid = [
        None,
        "",
        ",1",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1f",
        "1d",
        "0x1p3",
        "1 2",
        "1_0",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    assert tables.evaluate(numbers.mean_tone("x"), [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_date_parsing_requires_valid_date_and_exact_format(tables):
    leap_day = dt.date(2024, 2, 29)
    invalid = [
        None,
        "",
        "20230229",
        "20241301",
        "2024029",
        "202402290",
        "20240229.0",
        "00000101",
        "2024-2-29",
        "2024-02/29",
    ]
    padded = ["20240229\n", " 20240229"]
    assert (
        tables.evaluate(dates.parse_compact_date("x"), ["20240229", *padded, *invalid])
        == [leap_day] + [None] * 12
    )
    valid = [" 20240229\r", "2024-02-29", "2024/02/29", "2024-02-29 23:59:59"]
    invalid += ["2024-02-29 24:00:00", "2024-02-29T10:00:00", "2024/02/29 10:00:00"]
    assert tables.evaluate(dates.parse_archive_date("x"), valid + invalid) == [
        leap_day
    ] * len(valid) + [None] * len(invalid)


def test_business_days_match_numpy(tables):
    spans = [
        (day(start), day(start + length))
        for start in (*range(7), -20_000)
        for length in (*range(1, 16), 400)
    ]
    expected = [np.busday_count(start + dt.timedelta(1), end) for start, end in spans]
    assert (
        tables.evaluate(
            dates.business_days_between("x[0]", "x[1]"), spans, "ARRAY<DATE>"
        )
        == expected
    )
    ranges = [(day(4), day(7)), (day(5), day(6)), (day(1), day(0)), (None, day(0))]
    assert tables.evaluate(
        dates.business_day_sequence("x[0]", "x[1]"), ranges, "ARRAY<DATE>"
    ) == [
        [day(4), day(7)],
        [],
        None,
        None,
    ]
    assert tables.evaluate(dates.request_key("x"), [day(4)], "DATE") == ["2024 Jan 5"]


def test_polarity_requires_three_finite_logits_and_does_not_overflow(tables):
    valid = [
        [1000, 0, 0],
        [-1000, 1000, 0],
        [3, 3, -1],
        [1.7e308, -1.7e308, 0],
        [math.log(3) - 900, -900, -900],
    ]
    invalid = [
        None,
        [],
        [1, 2],
        [1, 2, 3, 4],
        [1, None, 3],
        [1, math.nan, 3],
        [-math.inf, 0, 0],
    ]
    scores = tables.evaluate(
        classes.polarity_score("x"), valid + invalid, "ARRAY<DOUBLE>"
    )
    assert scores == [1, -1, 0, 1, pytest.approx(0.4)] + [None] * len(invalid)


def test_return_at_threshold_is_labeled_hold(tables):
    returns = [
        0.002,
        -0.002,
        math.nextafter(0.002, 1),
        math.nextafter(-0.002, -1),
        None,
    ]
    assert tables.evaluate(classes.direction_label("x"), returns, "DOUBLE") == [
        0,
        0,
        1,
        -1,
        0,
    ]


def test_ties_prefer_sell_then_hold(tables):
    df = tables.frame(
        "p_sell DOUBLE, p_hold DOUBLE, p_buy DOUBLE",
        [(0, 0, 0), (0.4, 0.2, 0.4), (0.2, 0.4, 0.4), (0, 0, 1)],
    )
    assert [
        row[0] for row in df.selectExpr(classes.PREDICTED_CLASS_EXPR).collect()
    ] == [0, 0, 1, 2]


def test_correlation_is_null_for_constants_and_short_series(tables):
    rows = [
        ("line", 1, 6),
        ("line", 2, 4),
        ("line", 3, 2),
        ("line", 9, None),
        ("short", 1, 1),
        ("short", 2, 2),
    ]
    rows += [("flat", 0.1, value) for value in range(7)]
    df = tables.frame("name STRING, a DOUBLE, b DOUBLE", rows)
    actual = dict(aggregate(df, "name", r=numbers.pearson_corr("a", "b")).collect())
    assert actual == {"line": pytest.approx(-1), "short": None, "flat": None}
