"""Helpers for collecting results and comparing them with each other or against DuckDB."""

from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from feedlens.sources.schemas import SCHEMAS
from feedlens.sources.warehouse import Table


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(
                str(file_pattern), hive_partitioning=False
            ).create_view(name)
    return connection


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and sort the rows, ordering by non-float columns first."""
    naive_schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_fields = sorted(
        naive_schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(naive_schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{field.name} is null in other rows"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-7, atol=1e-7, err_msg=field.name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=field.name
            )


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Compare two DataFrames using ``assert_same_tables``."""
    assert_same_tables(actual_df.toArrow(), expected_df.toArrow())


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual_df`` matches a DuckDB query over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        assert_same_tables(actual_df.toArrow(), connection.sql(query).to_arrow_table())


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, with nulls last and UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def approx_rows(*expected: tuple) -> list[tuple]:
    """Wrap the floats in each row in ``pytest.approx`` for comparison with ``collect_rows``."""
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


def query_duckdb(query: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query over the tables in ``data_dir`` and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).df()


def list_data_files(table: Table) -> set[str]:
    """Return data file paths relative to the table directory; rewritten files get new names."""
    table_dir = Path(urlparse(table.location).path)
    return {
        str(file.relative_to(table_dir)) for file in table_dir.rglob("part-*.parquet")
    }
