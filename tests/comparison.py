"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_duckdb(query: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Float tolerance is 1e-9."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            left, right = (table[name].to_numpy() for table in (actual, expected))
            matches = np.isclose(left, right, rtol=1e-9, atol=1e-9, equal_nan=True)
            assert (
                actual[name].null_count == expected[name].null_count
                or not matches.all()
            ), name
        elif actual[name].equals(expected[name]):
            continue
        else:
            matches = np.array([a == b for a, b in zip(actual[name], expected[name])])
        row_index = int(matches.argmin()) if len(matches) else 0
        assert matches.all(), (
            f"{name} differs in {(~matches).sum()} rows:"
            f" {actual.slice(row_index, 1).to_pylist()} is not {expected.slice(row_index, 1).to_pylist()}"
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
