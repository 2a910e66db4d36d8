from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, desc, spark_partition_id

from obsforge.errors import DataQualityError
from obsforge.operators import constraints, reconcile
from obsforge.operators.joins import join_many_to_one
from obsforge.operators.merge import merge_rows
from obsforge.operators.ordering import number_rows, top_per_group
from obsforge.operators.series import missing_runs
from obsforge.runtime import observe_metrics, stage
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return 90,000 rows: a third with key 0, a third with a null key, the rest with keys 1-500."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 + 1 END AS key"
    return spark.range(90_000).selectExpr("id", key_expr)


def test_broadcasts_small_table(spark, skewed):
    plan = get_physical_plan(
        join_many_to_one(skewed, make_df(spark, key=[0], label=["a"]), ["key"], "id")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS label")
    salted_df = join_many_to_one(skewed, lookup_df, ["key"], "id", how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, no_broadcast
):
    lookup_df = spark.range(300).selectExpr("id AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined_df = join_many_to_one(skewed, lookup_df, ["key"], "id")
        partitions_per_key = Counter(
            key
            for key, _ in set(joined_df.select("key", spark_partition_id()).collect())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        partitions_per_key[0] > 1
        and partitions_per_key[None] > 1
        and partitions_per_key[3] == 1
    )


def test_row_numbers_are_consecutive_across_partitions(spark, skewed):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        actual = collect_sorted_rows(
            number_rows(skewed, [asc_nulls_last("key"), "id"], "n"), "n", "key", "id"
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [n for n, _, _ in actual] == list(range(1, 90_001))
    assert actual == sorted(
        actual, key=lambda row: (row[1] is None, row[1] or 0, row[2])
    )


def test_number_rows_handles_empty_input(skewed):
    assert number_rows(skewed.filter("id < 0"), ["id"], "n").collect() == []


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_rows_per_group(skewed, limit):
    top_df = top_per_group(skewed, ["key"], [desc("id")], limit, "rank", "id").filter(
        "key = 0"
    )
    assert collect_sorted_rows(top_df, "rank", "id") == [
        (r, 90_000 - 3 * r) for r in range(1, limit + 1)
    ]


def test_missing_runs_matches_brute_force_scan(spark):
    rng, length = random.Random(5), 200
    positions_by_series = {
        "complete": set(range(1, length + 1)),
        "empty": set(),
        "mask edges": {63, 64, 127, 129, 200},
        "patchy": {position for position in range(1, length + 1) if rng.random() < 0.6},
    }
    expected = []
    for name, positions in positions_by_series.items():
        for is_present, run in groupby(range(1, length + 1), positions.__contains__):
            if not is_present:
                first, *rest = run
                expected.append((name, first, max([first, *rest])))
    pairs = [
        (name, p) for name in positions_by_series for p in positions_by_series[name]
    ]
    pairs += [("unlisted", 9), ("complete", 9)]
    df = make_df(
        spark, name=[name for name, _ in pairs], position=[p for _, p in pairs]
    )
    gaps_df = missing_runs(
        df, make_df(spark, name=list(positions_by_series)), "position", length
    )
    assert collect_sorted_rows(gaps_df) == expected


def test_violations_are_counted_per_rule(spark):
    df = make_df(spark, id=[1, 1, None, None, 3], code=["05", "5", None, "05\n", "٠٥"])
    rules = [
        *constraints.primary_key("id"),
        constraints.value_range("id", 1, 2),
        constraints.digits("code", 2),
        constraints.ForeignKey(("id",), "parent"),
    ]
    parent_tables = {"parent": make_df(spark, id=[3, 3, 4])}
    report_df = constraints.violation_report(df, rules, parent_tables)
    assert collect_sorted_rows(report_df, "rule_kind", "checked", "violations") == [
        ("digits", 5, 3),
        ("foreign_key", 5, 2),
        ("not_null", 5, 2),
        ("primary_key", 5, 2),
        ("range", 5, 1),
    ]
    with pytest.raises(
        DataQualityError, match=r"things has rows that break: .*foreign_key id \(2\)"
    ):
        constraints.require_rules(df, rules, "things", parent_tables)
    assert constraints.require_rules(df.limit(0), rules, "things", parent_tables) == 0


def test_null_rule_result_passes_without_masking_other_violations(spark):
    df = make_df(spark, id=[1, 2, 3], a=[None, 1, 1], b=[1, None, 9])
    rules = [constraints.value_range("a", 0, 5), constraints.value_range("b", 2, 9)]
    assert constraints.require_rules(df.filter("id > 1"), rules, "things") == 2
    assert constraints.require_rules(df, [constraints.Unique(("id",))], "things") == 3
    with pytest.raises(
        DataQualityError, match=r"things has rows that break: range b \(1\)$"
    ):
        constraints.require_rules(df, [*rules, constraints.Unique(("id",))], "things")


def test_key_counts_distinguishes_nulls_from_duplicates(spark):
    df = make_df(spark, a=[1, 1, 1, 2, None], b=["x", "x", "y", None, None])
    assert collect_sorted_rows(constraints.key_counts(df, [["b"], ["a", "b"]])) == [
        ("a|b", 5, 2, 2, 1, 2),
        ("b", 5, 2, 2, 1, 2),
    ]
    assert collect_sorted_rows(constraints.key_counts(df.limit(0), [["a"]])) == [
        ("a", 0, 0, 0, 0, 0)
    ]


def test_missing_columns_are_reported_in_sorted_order(spark):
    with pytest.raises(DataQualityError, match="things lacks required columns: a, z"):
        constraints.require_columns(spark.range(1), ["z", "id", "a"], "things")


@pytest.mark.parametrize(
    ("a", "b", "message"),
    [
        ([1.0, 1.0, 2.0], [None, None, None], "1 rows are missing and 1 unexpected"),
        ([1.0, None], [None, 2.0], "1 rows are missing and 0 unexpected"),
        (
            [1.0, 1.0 + 2**-52, None],
            [None, None, 2.0],
            "1 rows are missing and 1 unexpected",
        ),
    ],
)
def test_reconciliation_detects_swapped_null_missing_duplicate_or_one_ulp_change(
    spark, a, b, message
):
    expected_df = make_df(spark, a=[1.0, 1.0, None], b=[None, None, 2.0])
    reordered_df = expected_df.orderBy("a").select("b", "a")
    assert reconcile.require_same_rows(expected_df, reordered_df, "same") == 3
    actual_df = make_df(spark, a=[*a, 0.0], b=[*b, 0.0]).filter("NOT a <=> 0")
    with pytest.raises(DataQualityError, match=message):
        reconcile.require_same_rows(expected_df, actual_df, "changed")


def test_checksum_observed_during_write_avoids_second_scan(spark):
    df = make_df(spark, id=[1, 2, 3], x=["a", None, "c"])
    observed_df, checksum = observe_metrics(
        df, **reconcile.checksum_aggregates(df.columns, "id < 3")
    )
    expected_df = stage(observed_df, "rows").filter("id < 3")
    unreadable_df = expected_df.filter("raise_error('read again') IS NULL")
    assert (
        reconcile.require_same_rows(unreadable_df, expected_df, "same", checksum.get)
        == 2
    )
    with pytest.raises(DataQualityError, match="1 rows are missing and 1 unexpected"):
        reconcile.require_same_rows(
            expected_df, expected_df.fillna("b"), "changed", checksum.get
        )


@pytest.mark.parametrize(
    "part", [{"id": [1, 1], "x": ["a", "a"]}, {"id": [2], "x": ["b"]}]
)
def test_subset_check_rejects_duplicate_or_modified_rows(spark, part):
    full_df = make_df(spark, id=[1, 2], x=["a", None])
    reconcile.require_subset(full_df, full_df, "id", "sample")
    with pytest.raises(DataQualityError, match="sample"):
        reconcile.require_subset(make_df(spark, **part), full_df, "id", "sample")


def test_merge_overwrites_target_values_even_with_nulls(spark):
    target_df = make_df(spark, id=[1, 2, 3], x=[1.0, None, 3.0], own=["a", "b", "c"])
    source_df = make_df(spark, id=[1, 2, 4], x=[None, None, 4.0])
    assert collect_sorted_rows(merge_rows(target_df, source_df, ["id"], ["x"])) == [
        (1, None, "a", "UPDATED"),
        (2, None, "b", "UNCHANGED"),
        (3, 3.0, "c", "UNCHANGED"),
        (4, 4.0, None, "INSERTED"),
    ]
