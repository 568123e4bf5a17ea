"""Helpers for comparing job output with its reference SQL definition."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from meritflow.definitions import build_definition_query
from meritflow.schemas import TABLES

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
}


def connect(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def get_reference_rows(folder, name: str) -> list[dict]:
    """Run the SQL definition ``name`` on the exam in ``folder`` and return its rows as dicts."""
    result = connect(folder).sql(build_definition_query(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_reference(actual_df: DataFrame, folder, name: str) -> None:
    """Assert that the columns, types and rows match those of the SQL definition ``name``."""
    expected = connect(folder).sql(build_definition_query(name))
    types = [SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
    assert actual_df.dtypes == list(zip(expected.columns, types)), (
        actual_df.dtypes,
        expected.types,
    )
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def _row_sort_key(row) -> list:
    values = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is None, value) for value in values]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
