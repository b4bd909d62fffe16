"""Read per-pair price CSV files whose schemas vary between files."""

from pyspark.sql import DataFrame, SparkSession

from piptide.errors import InputError
from piptide.functions.dates import parse_iso_date
from piptide.functions.sql import extend, literal, project
from piptide.functions.text import is_not_blank, lines, matches
from piptide.sources.checks import require_path
from piptide.sources.schemas import BARS, PRICE_COLUMNS
from piptide.sources.tables import limit_listing_parallelism

_CSV_FIELD_PATTERN = literal(r',(?:"(?:[^"]++|"")*+"|[^,]*+)')
_FIELD_TRIM_CHARS = literal('," \r')
_PAIR_FILENAME_PATTERN = r".*/([A-Za-z]{3})_?([A-Za-z]{3})(?:_[^/]*)?\.csv[^/]*"
# Spark's placeholder for a null or empty value in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _split_fields(line: str) -> str:
    """Build SQL that splits a CSV line into fields, each retaining its leading comma and quotes."""
    return f"regexp_extract_all(concat(',', {line}), {_CSV_FIELD_PATTERN}, 0)"


def _trim_field(field: str) -> str:
    return f"btrim({field}, {_FIELD_TRIM_CHARS})"


def _url_decode(text: str) -> str:
    return f"url_decode(replace({text}, '+', '%2B'))"


def _coalesce_or_raise(value: str, error_prefix: str) -> str:
    return f"coalesce({value}, raise_error(concat({literal(error_prefix)}, path)))"


def _extract_pair(path: str) -> str:
    """Build SQL that extracts the currency pair from a file path.

    Supports partition directories like 'pair=EUR%2FUSD' and file names like 'EUR_USD_daily.csv' or 'eurusd.csv'.
    """
    partition_value = _url_decode(
        _url_decode(f"regexp_extract({path}, '.*/pair=([^/]+)/', 1)")
    )
    return f"""CASE
        WHEN {partition_value} = '{_HIVE_DEFAULT_PARTITION}' THEN ''
        WHEN {partition_value} != '' THEN {partition_value}
        WHEN {matches(path, _PAIR_FILENAME_PATTERN)} THEN upper(regexp_replace({path}, {literal(_PAIR_FILENAME_PATTERN)}, '$1/$2'))
    END"""


def _parse_price(name: str) -> str:
    raw_price = _trim_field(f"get(cells, {name}_column)")
    parsed_price = f"try_cast({raw_price} AS {BARS[name].dataType.simpleString()})"
    return f"if({raw_price} != '', {_coalesce_or_raise(parsed_price, f'Unreadable {name} price in ')}, NULL)"


def read_price_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read daily bars from all CSV files under a directory.

    The first column is parsed as the date regardless of its name and may include a time. Price columns are matched
    by name and are null if missing; other columns are ignored. Spark's CSV reader applies one schema to all files,
    so each file (at most one line per day) is read whole and parsed using its own header. No shuffle is required.
    """
    require_path(spark, directory)
    with limit_listing_parallelism(spark):
        raw_df = spark.read.text(
            directory, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv*"
        )
    files_df = project(
        raw_df,
        path="_metadata.file_path",
        file_lines=lines("value"),
        pair=_extract_pair("path"),
        header=f"transform({_split_fields('file_lines[0]')}, cell -> {_trim_field('cell')})",
        **{
            f"{name}_column": f"int(array_position(header, '{name}')) - 1"
            for name in PRICE_COLUMNS
        },
    )
    lines_df = project(files_df, "*", "posexplode(file_lines) AS (n, line)").filter(
        f"n > 0 AND {is_not_blank('line')}"
    )
    if lines_df.isEmpty():
        raise InputError(f"The price files under {directory} hold no rows")
    return project(
        extend(
            lines_df,
            cells=_split_fields("line"),
            written_date=f"left({_trim_field('cells[0]')}, 10)",
        ),
        pair=_coalesce_or_raise("pair", "No currency pair in the path "),
        bar_date=_coalesce_or_raise(
            parse_iso_date("written_date"), "Unreadable date in "
        ),
        **{name: _parse_price(name) for name in PRICE_COLUMNS},
    )
