"""Integrity reports on the stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from obsforge.operators.constraints import (
    ForeignKey,
    Rule,
    Tables,
    Unique,
    key_counts,
    require_no_rows,
    violation_report,
)
from obsforge.operators.joins import join_many_to_one, union_all
from obsforge.operators.ordering import number_rows
from obsforge.operators.series import missing_runs
from obsforge.plans.model import MEASURE_RULES
from obsforge.schema import IDS
from obsforge.sources.stored_star import StoredStarSchema

# Current and candidate join keys for each table.
JOIN_KEYS = {
    "cities": (("city_id",), ("city",), ("municipality_code",)),
    "time_slots": (("time_id",), ("observation_time",)),
    "hourly_facts": (("source_row",), IDS),
    "raw_observations": (IDS,),
    "file_manifest": (("file_path",),),
}

# The model's constraints, applied to its source tables.
MODEL_RULES = {
    "hourly_facts": (
        ForeignKey(("city_id",), "cities"),
        ForeignKey(("time_id",), "time_slots"),
        *MEASURE_RULES,
    ),
    "municipality_lookup": (Unique(("municipality_code",)),),
}


def key_report(
    tables: Tables, keys: Mapping[str, Sequence[Sequence[str]]] = JOIN_KEYS
) -> DataFrame:
    """Count nulls and duplicates per table and key; a key `is_valid` if unique and non-null."""
    return union_all(
        key_counts(tables[name], table_keys).select(lit(name).alias("table_name"), "*")
        for name, table_keys in keys.items()
    ).withColumn("is_valid", expr("distinct_keys = row_count"))


def constraint_report(
    tables: Tables, rules: Mapping[str, Sequence[Rule]] = MODEL_RULES
) -> DataFrame:
    """Run `violation_report` for each table's rules and union the results."""
    return union_all(
        violation_report(tables[name], table_rules, tables)
        for name, table_rules in rules.items()
    )


def require_constraints(
    tables: Tables, rules: Mapping[str, Sequence[Rule]] = MODEL_RULES
) -> None:
    """Fail if any row violates a constraint."""
    require_no_rows(
        constraint_report(tables, rules).filter("NOT passed"), "Rules are broken"
    )


def find_series_gaps(star: StoredStarSchema) -> DataFrame:
    """Return each registered city's gaps: maximal runs of time slots with no fact row."""
    slots_df = number_rows(star.time_slots, ["observation_time"], "slot")
    observed_df = join_many_to_one(
        star.facts, slots_df, ["time_id"], "source_row", "inner"
    )
    gaps_df = missing_runs(
        observed_df, star.cities.select("city_id"), "slot", slots_df.count()
    )
    for slot_col, time_col in (
        ("first_missing", "gap_start"),
        ("last_missing", "gap_end"),
    ):
        times_df = slots_df.selectExpr(
            f"slot AS {slot_col}", f"observation_time AS {time_col}"
        )
        gaps_df = join_many_to_one(gaps_df, times_df, [slot_col], "city_id")
    return gaps_df.join(star.city_attributes(), "city_id").selectExpr(
        "city",
        "gap_start",
        "gap_end",
        "last_missing - first_missing + 1 AS missing_hours",
    )
