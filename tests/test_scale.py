"""Scalability tests: efficient physical plans and correct results on large-data code paths."""

from __future__ import annotations

import re

import pytest

from obsforge.cli import QUERIES
from obsforge.queries.cross_check import build_duckdb_sql
from obsforge.runtime import spread
from obsforge.session import RUNTIME_DEFAULTS, apply_runtime_defaults
from tests.comparison import assert_same_table, get_physical_plan, run_duckdb


def test_manifest_check_rejects_same_files_without_broadcast(
    spark, tables, no_broadcast
):
    query_name = "reconcile_replay_with_store"
    assert_same_table(
        QUERIES[query_name](spark, tables),
        run_duckdb(build_duckdb_sql(query_name), tables),
    )


def test_reports_shuffle_only_partial_aggregates(spark, tables):
    plan = get_physical_plan(QUERIES["city_month_summary"](spark, tables))
    (exchange_child,) = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert "partial_sum" in exchange_child and "humidity_pct" not in plan


def test_unused_feed_columns_are_pruned(spark, tables):
    plan = get_physical_plan(QUERIES["approx_outlier_fences"](spark, tables))
    assert "energy_kwh" in plan
    assert not re.search("observation_time|latitude|time_id|synthetic_energy", plan)


def test_response_source_filter_is_pushed_down(spark, tables):
    plan = get_physical_plan(QUERIES["flatten_weather_responses"](spark, tables))
    assert "EqualTo(source_name,weather)" in plan


@pytest.mark.parametrize(
    ("rows", "is_shuffled"), [(10, False), (100_000, True), (10**12, False)]
)
def test_spread_repartitions_small_but_not_tiny_or_large_tables(
    spark, rows, is_shuffled
):
    source_df = spark.range(rows)
    assert (
        "Exchange" in get_physical_plan(spread(source_df, source_df, "id"))
    ) == is_shuffled


def test_runtime_defaults_preserve_session_overrides(spark):
    session = spark.newSession()
    overrides = {"spark.sql.codegen.hugeMethodLimit": "65535"}
    session.conf.set(*next(iter(overrides.items())))
    actual = {
        key: apply_runtime_defaults(session).conf.get(key) for key in RUNTIME_DEFAULTS
    }
    assert actual == RUNTIME_DEFAULTS | overrides
