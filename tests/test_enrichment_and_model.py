from __future__ import annotations

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from obsforge.errors import DataQualityError
from obsforge.operators.lookups import validate_lookups
from obsforge.plans import model
from obsforge.runtime import stage
from obsforge.sources.layouts import LAYOUTS
from tests.builders import fact, make_lookup_tables, make_star_tables, write_warehouse

FACTS = [
    fact(1, 0, temperature_c=15.0),
    fact(1, 1, temperature_c=18.0),
    fact(1, 23, temperature_c=21.0),
    fact(1, 24, humidity_pct=104.0),
    fact(1, 48),
    fact(2, 0, temperature_c=71.5),
    fact(2, 24),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Build a warehouse with lookups through 2 January, when the second city's sunshine is null."""
    lookups = make_lookup_tables()
    lookups["solar_lookup"][-1]["sunshine_seconds"] = None
    return write_warehouse(
        spark, tmp_path_factory.mktemp("tables"), make_star_tables(FACTS) | lookups
    )


@pytest.fixture(scope="module")
def base(warehouse):
    return warehouse.star().observations()


@pytest.fixture(scope="module")
def model_target(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


def with_cell_value(df, column: str, value_expr: str, source_row: int = 1):
    return df.withColumn(
        column, expr(f"if(source_row = {source_row}, {value_expr}, {column})")
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_rejects_lookup_with_duplicate_primary_key(warehouse, name):
    lookup = warehouse.lookup(name)
    with pytest.raises(
        DataQualityError, match=f"{lookup.table} has rows that break: primary_key"
    ):
        validate_lookups(
            [replace(lookup, rows=lookup.rows.union(lookup.rows.limit(1)))]
        )
