"""Read and write UTF-8 CSV with a header. Values may contain newlines, delimiters, quotes and surrounding whitespace."""

import csv
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from piptide.errors import InputError
from piptide.sources.checks import (
    claim_output_path,
    get_feed_column_renames,
    require_columns,
    require_path,
    with_missing_columns,
)

# Escape quotes by doubling them, as in RFC 4180, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # With the default value, the parser drops NUL characters.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Keep files small: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 250_000


def write_csv(
    df: DataFrame, path: str, delimiter: str = ",", partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame as CSV, overwriting any existing table. Nulls and empty strings become indistinguishable."""
    claim_output_path(df.sparkSession, path)
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    writer.options(
        **CSV_OPTIONS, sep=delimiter, quoteAll="true", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    delimiter: str = ",",
    check_headers: bool = True,
    **extra_options: str,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on malformed rows and, by default, on header mismatches."""
    options = {
        **CSV_OPTIONS,
        "sep": delimiter,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": not check_headers,
    }
    return spark.read.schema(schema).options(**options, **extra_options).csv(path)


def read_header(spark: SparkSession, path: str, delimiter: str = ",") -> list[str]:
    """Return the column names of a CSV file, or of a directory of files that share a header."""
    require_path(spark, path)
    first_row = spark.read.text(path).head()
    if first_row is None:
        raise InputError(f"{path} holds no header line")
    return next(csv.reader([first_row.value], delimiter=delimiter))


def read_columns(
    spark: SparkSession,
    path: str,
    header: Sequence[str],
    target_fields: Mapping[str, StructField],
    delimiter: str = ",",
) -> DataFrame:
    """Read the header columns listed in `target_fields`, using each mapped field's name and data type."""
    # Spark can't resolve column names that are blank or differ only in case, so read such headers by position.
    read_by_name = all(header) and len({name.lower() for name in header}) == len(header)
    positional_names = [f"_c{index}" for index in range(len(header))]
    data_types = [
        target_fields[name].dataType if name in target_fields else StringType()
        for name in header
    ]
    file_schema = StructType(
        [
            StructField(*column)
            for column in zip(header if read_by_name else positional_names, data_types)
        ]
    )
    df = scan_csv(spark, path, file_schema, delimiter, check_headers=read_by_name)
    return df.select(
        *(
            df[header.index(name)].alias(field.name)
            for name, field in target_fields.items()
        )
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read columns by name with the schema's types. Missing optional columns are null; by default all are required."""
    header = read_header(spark, path)
    column_mapping = {
        name: name for name in schema.names if name in header
    } | get_feed_column_renames(header, schema)
    require_columns(
        [column_mapping.get(name, name) for name in header],
        schema.names if required_columns is None else required_columns,
        path,
    )
    df = read_columns(
        spark,
        path,
        header,
        {source_name: schema[name] for source_name, name in column_mapping.items()},
    )
    return with_missing_columns(df, schema).selectExpr(*schema.names)
