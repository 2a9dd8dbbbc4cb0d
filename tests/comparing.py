"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scholarweave.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
        return pa.table(connection.sql(sql).arrow())


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return str(data_type).removeprefix("large_")


def _sort_table(table: pa.Table) -> pa.Table:
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sortable.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sortable])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, with a tolerance for floating-point summation error."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=2e-12,
                err_msg=field.name,
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], field.name


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with floats rounded to six decimal places."""
    rows = (df.select(*columns) if columns else df).collect()
    rounded = [
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows
    ]
    return sorted(
        rounded, key=lambda row: [(value is not None, value) for value in row]
    )


def sorted_column(df: DataFrame, column: str) -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in sorted_rows(df, column)]


def column_by_position(df: DataFrame, column: str = "id") -> list:
    """Return the values of one column, ordered by ``position``."""
    return [value for _, value in sorted_rows(df, "position", column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
