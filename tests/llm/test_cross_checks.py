"""Compare queries with deterministic output against their DuckDB reference SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from obsforge.llm import queries
from obsforge.queries.cross_check import build_duckdb_sql
from tests.comparison import assert_same_table, run_duckdb


@pytest.mark.parametrize(
    "name", sorted(file.stem for file in queries.SQL_FOLDER.glob("*.sql"))
)
def test_query_matches_duckdb(spark, tables, name):
    smallest_dataset_dir = str(Path(tables).with_name("sf0.001"))
    expected = run_duckdb(
        build_duckdb_sql(name, queries.SQL_FOLDER), smallest_dataset_dir
    )
    assert_same_table(getattr(queries, name)(spark, smallest_dataset_dir), expected)
