"""Helpers to assert that Spark and DuckDB results have the same columns, types and rows, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from piptide.sources.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def sort_by_keys(table: pa.Table) -> pa.Table:
    sort_keys = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} has other lengths"
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(expected.type):
        values = (column.drop_null().to_numpy() for column in (actual, expected))
        np.testing.assert_allclose(*values, rtol=0, atol=tolerance, err_msg=name)
    else:
        differences = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        assert (
            not differences
        ), f"{name} differs in {len(differences)} rows, such as {differences[:3]}"


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-12
) -> None:
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for name, *columns in zip(
        actual.column_names,
        sort_by_keys(actual).columns,
        sort_by_keys(expected).columns,
    ):
        _assert_same_values(
            *(column.combine_chunks() for column in columns), name, tolerance
        )
