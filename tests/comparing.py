"""Collect results from Spark and DuckDB and compare them, ignoring row order."""

import math
from pathlib import Path

import duckdb

from tillbook.sql_definitions import build_standalone_sql


def records(df):
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns of a DataFrame (all by default) as sorted tuples."""
    return sorted(
        map(tuple, df.select(*columns or df.columns).collect()), key=_row_sort_key
    )


def column(df, name):
    return [value for (value,) in collect_tuples(df, name)]


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        result = connection.execute(sql)
        column_names = [name for name, *_ in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_reference_sql(data_dir, name):
    """Run the reference SQL definition of `name` against a data directory."""
    return run_sql(data_dir, build_standalone_sql(name))


def assert_same_rows(actual, expected):
    """Assert that two lists of records match on the expected columns (doubles to within 1e-9)."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    actual_rows, expected_rows = (
        sorted(
            (tuple(row[name] for name in columns) for row in rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"


def _values_match(found, wanted):
    if found is not None and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _row_sort_key(row):
    """Return a sort key that puts nulls first and rounds doubles to 12 significant digits."""
    return [
        (
            value is not None,
            float(f"{value:.12g}") if isinstance(value, float) else value,
        )
        for value in row
    ]
