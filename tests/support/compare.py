"""Helpers to compare a DataFrame with expected rows, ignoring order and floating-point error."""

from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.sql import DataFrame

from shelfstar.schemas import TABLES


def query(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def assert_same_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates."""
    actual_rows = _sort_rows(collect_rows(actual))
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert row == expected_row or row == {
            name: _approx_if_float(value) for name, value in expected_row.items()
        }


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple[list[str], list[float]]:
        values = [value for _, value in sorted(row.items())]
        non_float_reprs = [
            repr(value.astimezone(UTC) if isinstance(value, datetime) else value)
            for value in values
            if not isinstance(value, float)
        ]
        return non_float_reprs, [value for value in values if isinstance(value, float)]

    return sorted(rows, key=sort_key)
