"""Helpers for running the reference SQL and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockcurves.plans.definitions import load_query_sql
from stockcurves.sources.tables import TABLE_SCHEMAS

# Sums rounded to nine decimals may round in either direction near a tie.
TIE_TOLERANCE = 1.5e-9
ROUNDED_COLUMNS = {"missed_demand", "score_loss", "lowest_ratio/demand"}

# Copied or interpolated values get no absolute tolerance, however small they are. Sums may differ
# by floating-point cancellation error.
UNSUMMED_COLUMNS = {"y", "x/demand"}
CANCELLATION = 1e-13


def run_sql(data_dir: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    return run_sql(data_dir, load_query_sql(query_name))


def run_sql_with_fragments(data_dir: str, select_sql: str, **extra_tables: pa.Table):
    """Run a query with the shared scoring and sales CTEs in scope and return a pandas DataFrame."""
    with_clause = f"WITH {load_query_sql('scoring')}, {load_query_sql('sales')}"
    return run_sql(
        data_dir, f"{with_clause} SELECT * FROM ({select_sql})", **extra_tables
    ).to_pandas()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    names = actual.column_names
    for prev_name, name, *values in zip(
        ["", *names], names, _sort_rows(actual), _sort_rows(expected)
    ):
        _assert_same_values(
            *values, name, _get_tolerance({name, f"{prev_name}/{name}"})
        )


def _get_tolerance(column_keys: set[str]) -> float:
    """Return a column's absolute tolerance. Names used by several tables are keyed as ``previous/name``."""
    if column_keys & ROUNDED_COLUMNS:
        return TIE_TOLERANCE
    return 0 if column_keys & UNSUMMED_COLUMNS else CANCELLATION


def _column_types(table: pa.Table) -> dict[str, str]:
    return {
        name: f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype)
        for name, dtype in zip(table.column_names, table.schema.types)
    }


def _sort_rows(table: pa.Table) -> list[pa.ChunkedArray]:
    sort_columns = sorted(
        table.column_names, key=lambda name: "double" in _column_types(table)[name]
    )
    with duckdb.connect() as connection:
        rows = connection.from_arrow(table).order(
            ", ".join(f'"{name}"' for name in sort_columns)
        )
        return rows.to_arrow_table().columns


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str, tolerance: float = 0
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"the nulls of {name} differ"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            pc.list_value_length(actual), pc.list_value_length(expected), name
        )
        _assert_same_values(
            pc.list_flatten(actual), pc.list_flatten(expected), name, tolerance
        )
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=tolerance, err_msg=name
        )
    elif not actual.equals(expected):
        assert actual.to_pylist() == expected.to_pylist(), name
