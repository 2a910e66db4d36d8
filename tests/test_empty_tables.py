"""Tests that reports with a fixed set of rows return them with zero counts on empty input."""

from __future__ import annotations

import pytest

from obsforge.cli import QUERIES
from obsforge.schema import TABLE_COLUMNS
from tests.builders import collect_sorted_rows, write_warehouse


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_warehouse(spark, folder, {name: [] for name in TABLE_COLUMNS})
    return str(folder)


@pytest.mark.parametrize(
    ("name", "count", "rows"),
    [
        ("key_integrity_report", "row_count", 9),
        ("model_constraint_report", "checked", 12),
        ("enrichment_join_audit", "after_rows", 5),
        ("publish_analysis_reports", "observations", 1),
    ],
)
def test_report_returns_zero_counts_for_empty_tables(
    spark, empty_tables, name, count, rows
):
    assert (
        collect_sorted_rows(QUERIES[name](spark, empty_tables), count) == [(0,)] * rows
    )
