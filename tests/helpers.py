"""Helpers for building test inputs and comparing results regardless of row order."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from carelake import sql_specs
from carelake.sources.schemas import LANDED_SCHEMAS


def write_table(path, name, rows):
    """Write dict rows to Parquet with the landing table's schema; omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(LANDED_SCHEMAS[name])), path
    )


def write_landing(folder, **tables):
    """Write all landing tables to a folder; omitted tables are empty."""
    assert set(tables) <= set(LANDED_SCHEMAS)
    for name in LANDED_SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return float(value) if isinstance(value, Decimal) else value


def records(df):
    """Collect a DataFrame as a list of dicts, with timestamps as naive UTC datetimes."""
    return _normalize_value(df.toArrow().to_pylist())


def collect_by_key(df, key_col, value_col=None):
    """Collect rows, or just ``value_col``, into a dict keyed by a column that must be unique."""
    rows = records(df)
    by_key = {
        row[key_col]: row if value_col is None else row[value_col] for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def run_sql_spec(name, folder):
    """Run a SQL specification against a landing folder and return its rows."""
    return run_duckdb_query(sql_specs.build_statement(name), folder)


def run_duckdb_query(statement, folder):
    """Run a DuckDB statement against a landing folder and return its rows."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in LANDED_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(statement)
        return _normalize_value(
            [dict(zip(result.columns, row)) for row in result.fetchall()]
        )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right and type(left) is type(right)


def _sort_key(row):
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [value for value in row.values() if isinstance(value, float)]


def assert_same_rows(actual, expected):
    """Assert that both results have the same rows and column order, ignoring row order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan as text, or the final executed plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
