import math
import random
from pathlib import Path

import pytest

from piptide.errors import InputError
from piptide.sources.csv_files import read_csv, write_csv
from piptide.sources.price_files import read_price_files
from piptide.sources.schemas import BARS, NEWS_RECORDS, RAW_ARTICLES
from piptide.sources.tables import read_table
from tests.builders import make_bars, collect_sorted, day

_CSV_SPECIAL_TOKENS = [
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "\t",
    "\n",
    "\r",
    "\r\n",
    " ",
    "#",
    "NA",
    "null",
    "\x00",
    "市",
    "\N{BYTE ORDER MARK}",
]


def _generate_fuzz_texts(count: int) -> list[str]:
    """Generate strings from tokens that CSV readers and writers commonly mishandle."""
    rng = random.Random(1)
    return _CSV_SPECIAL_TOKENS + [
        "".join(rng.choices([*_CSV_SPECIAL_TOKENS, "a"], k=rng.randint(2, 6)))
        for _ in range(count)
    ]


def _write(path: str, content: str) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes(content.encode())
    return path


def test_csv_round_trip_is_lossless_except_empty_strings_become_null(spark, tables):
    rows = [
        (n, "0020240105.0", text, text, text, n % 2 == 0, None, text)
        for n, text in enumerate(_generate_fuzz_texts(3000))
    ]
    write_csv(
        tables.frame(RAW_ARTICLES, [*rows, (-1, "", "", None, "", None, 7, "")]),
        tables.path("out"),
    )
    assert collect_sorted(read_csv(spark, tables.path("out"), RAW_ARTICLES)) == [
        (-1, *[None] * 5, 7, None),
        *rows,
    ]


def test_csv_columns_are_resolved_by_name(spark, tables):
    path = _write(tables.path("in.csv"), 'url,other,article_id\r\n"a,b",x,1\r\n')
    assert collect_sorted(
        read_table(spark, path, RAW_ARTICLES, ["url"]), "article_id", "url", "text"
    ) == [(1, "a,b", None)]
    with pytest.raises(InputError, match="raw_date"):
        read_table(spark, path, RAW_ARTICLES, ["url", "raw_date"])


def test_missing_inputs_and_columns_raise_descriptive_errors(spark, tables):
    with pytest.raises(InputError, match="not found"):
        read_table(spark, tables.path("absent"), BARS)
    with pytest.raises(InputError, match="no Parquet files"):
        read_table(spark, tables.path(""), BARS)
    with pytest.raises(InputError, match="bar_date"):
        read_table(spark, tables.land("narrow", "pair STRING", []), BARS)


def test_each_price_file_is_parsed_with_its_own_header(spark, tables):
    _write(
        tables.path("in/EUR_USD_daily.csv"),
        ",open,high,low,close\r\n2024-01-01 00:00:00+00:00,1,2,,1e-3\r\n\r\n",
    )
    _write(
        tables.path("in/old/gbpjpy.csv"),
        'day,"note, long",close,"low"\n2024-01-02,"a ""b"", c",NaN,"3"',
    )
    edge_case_pairs = ["A+B/C D", "50%/x_y", "é=:", ""]
    bars_df = tables.frame(
        BARS, [bar for pair in edge_case_pairs for bar in make_bars(pair, [1.0])]
    )
    bars_df.write.partitionBy("pair").csv(tables.path("in/spark"), header=True)

    loaded = {
        row[0]: row[1:]
        for row in collect_sorted(read_price_files(spark, tables.path("in")))
    }
    assert loaded.keys() == {"EUR/USD", "GBP/JPY", *edge_case_pairs}
    assert loaded["EUR/USD"] == (day(0), 1, 2, None, 0.001)
    assert loaded["GBP/JPY"][:4] == (day(1), None, None, 3) and math.isnan(
        loaded["GBP/JPY"][4]
    )


def test_invalid_price_files_raise_descriptive_errors(spark, tables):
    with pytest.raises(InputError, match="not found"):
        read_price_files(spark, tables.path("absent"))
    _write(tables.path("empty/EUR_USD.csv"), "date,close\n")
    with pytest.raises(InputError, match="no rows"):
        read_price_files(spark, tables.path("empty"))
    _write(tables.path("bad/EUR_USD.csv"), "date,close\n2024-01-01,high\n")
    with pytest.raises(Exception, match="Unreadable close price in .*EUR_USD.csv"):
        read_price_files(spark, tables.path("bad")).collect()
