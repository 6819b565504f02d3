"""Helpers for order-independent row comparison and for reading a data directory without Spark."""

import math
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


def parametrize_queries(*queries):
    """Parametrize a test over ``queries``, passing each as ``query`` to the test or its ``result`` fixture."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def to_records(data) -> list[dict]:
    """Convert a DataFrame, an Arrow table or an iterable of dicts to a list of dicts."""
    data = data.toArrow() if isinstance(data, DataFrame) else data
    return data.to_pylist() if isinstance(data, pa.Table) else list(data)


def values(data: DataFrame | pa.Table, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    return sorted(
        map(itemgetter(*columns), to_records(data.select(list(columns)))), key=_sort_key
    )


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.7g}")
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def sort_records(data) -> list[dict]:
        return sorted(
            to_records(data),
            key=lambda row: _sort_key([row[name] for name in sorted(row)]),
        )

    actual = sort_records(actual)
    expected = sort_records(expected)
    for row, expected_row in zip(actual, expected):
        if row.keys() != expected_row.keys() or not all(
            _values_match(row[name], expected_row[name]) for name in row
        ):
            assert row == expected_row
    assert len(actual) == len(expected)
