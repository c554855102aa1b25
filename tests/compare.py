"""Helpers for comparing a DataFrame with a SQL definition run by DuckDB on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.definitions import load_definition


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str | Path, sql: str, **results: DataFrame) -> list[tuple]:
    """Run SQL on the tables in ``data_dir`` and the named Spark results, and return the rows."""
    with connect(data_dir) as connection:
        for name, result in results.items():
            connection.register(name, result.toArrow())
        return connection.execute(sql).fetchall()


def query_definition(data_dir: str | Path, name: str) -> pa.Table:
    """Run the named SQL definition and return its result as an Arrow table."""
    return _query_arrow_table(data_dir, load_definition(name))


def assert_matches_definition(
    result: DataFrame, data_dir: str | Path, name: str
) -> None:
    """Assert that the result has the named definition's schema and rows, ignoring row order."""
    assert_matches_sql(result, data_dir, load_definition(name))


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the result has the SQL query's schema and rows, ignoring row order."""
    assert_same_table(result.toArrow(), _query_arrow_table(data_dir, sql))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal, ignoring row order and floating-point error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name} differs: {_first_difference(actual_col, expected_col)}"


def _query_arrow_table(data_dir: str | Path, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _first_difference(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> tuple:
    return next(
        pair
        for pair in zip(actual.to_pylist(), expected.to_pylist())
        if pair[0] != pair[1]
    )
