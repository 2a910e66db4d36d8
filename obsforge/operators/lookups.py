"""Validated many-to-one lookup joins and join coverage audits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, sort_array, struct

from obsforge.errors import DataQualityError
from obsforge.functions.numeric import all_not_null
from obsforge.operators.constraints import primary_key, require_columns, require_rules
from obsforge.operators.joins import join_many_to_one, union_all
from obsforge.operators.ordering import top_per_group
from obsforge.operators.reshape import fan_out, sql_string_literal
from obsforge.runtime import run_concurrently, fits_broadcast, stage


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with one row per key, whose `payload` columns enrich another table."""

    name: str
    table: str
    rows: DataFrame
    keys: tuple[str, ...]
    payload: tuple[str, ...]

    @property
    def matched(self) -> str:
        """Name of the column that flags a join key match, even if the payload is null."""
        return f"matched_{self.name}"


def validate_lookups(lookups: Sequence[Lookup]) -> dict[str, int]:
    """Return row counts per lookup table, raising on missing columns or null or duplicate keys."""
    for lookup in lookups:
        require_columns(lookup.rows, (*lookup.keys, *lookup.payload), lookup.table)
    row_counts = run_concurrently(
        lookups[0].rows.sparkSession,
        *(
            partial(require_rules, x.rows, primary_key(*x.keys), x.table)
            for x in lookups
        ),
    )
    return {lookup.table: count for lookup, count in zip(lookups, row_counts)}


def _prepare_for_join(lookup: Lookup) -> DataFrame:
    return lookup.rows.selectExpr(
        *lookup.keys, *lookup.payload, f"true AS {lookup.matched}"
    )


def _join_large_lookups(
    df: DataFrame, lookups: Sequence[Lookup], spread_by: str, keys_df: DataFrame
) -> DataFrame:
    """Join several large lookups while shuffling `df` only once.

    The lookups are first joined to the distinct key combinations, whose counts identify hot keys.
    """
    # Struct equality is null-safe, so a null in one join key does not affect the other lookups.
    key_cols = dict.fromkeys(name for lookup in lookups for name in lookup.keys)
    keyed_df = df.withColumn("_keys", struct(*key_cols))
    lookup_df = keys_df.groupBy(*key_cols).agg(F.count("*").alias("_rows"))
    for lookup in sorted(lookups, key=lambda lookup: lookup.keys):
        lookup_df = lookup_df.join(_prepare_for_join(lookup), list(lookup.keys), "left")
    lookup_df = stage(
        lookup_df.withColumn("_keys", struct(*key_cols)).drop(*key_cols), "context"
    )
    counts_df = lookup_df.selectExpr("_keys", "_rows AS count")
    return join_many_to_one(
        keyed_df,
        lookup_df.drop("_rows"),
        ["_keys"],
        spread_by,
        key_counts=counts_df,
        unsorted=True,
    )


def join_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    spread_by: str | None = None,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join each lookup's payload and `matched_` flag to `df`, raising on column collisions.

    If the join keys may be skewed, set `spread_by` to an ID column; see `join_many_to_one`. Keys
    are then counted from `keys_df` if given, a cheaper source of the keys of every row in `df`.
    """
    keys_df = df if keys_df is None else keys_df
    columns = list(df.columns)
    for lookup in lookups:
        new_cols = (*lookup.payload, lookup.matched)
        if overlap := sorted(set(new_cols) & set(columns)):
            raise DataQualityError(
                f"{lookup.table} would overwrite columns: {', '.join(overlap)}"
            )
        columns += new_cols
    large = [
        lookup
        for lookup in lookups
        if spread_by and not fits_broadcast(_prepare_for_join(lookup))
    ]
    small = [lookup for lookup in lookups if lookup not in large]
    if len(large) > 1:
        df, large = _join_large_lookups(df, large, spread_by, keys_df), []
    for lookup in (*large, *small):
        counts_df = keys_df.groupBy(*lookup.keys).count() if lookup in large else None
        df = join_many_to_one(
            df,
            _prepare_for_join(lookup),
            lookup.keys,
            spread_by,
            key_counts=counts_df,
            unsorted=True,
        )
    flag_cols = {lookup.matched for lookup in lookups}
    return df.selectExpr(
        *(
            f"{name} IS NOT NULL AS {name}" if name in flag_cols else f"`{name}`"
            for name in columns
        )
    )


def is_complete(lookups: Sequence[Lookup]) -> Column:
    """Return whether all payload columns are non-null, which implies that every lookup matched."""
    return all_not_null(name for lookup in lookups for name in lookup.payload)


def key_coverage(
    counts_df: DataFrame, lookups: Sequence[Lookup], weight: str
) -> DataFrame:
    """Return one row per lookup and key present in the lookup, the input data or both.

    `counts_df` summarizes the input data: its key columns and a `weight` column of row counts.
    Output columns: lookup_name, key_text, rows, lookup_rows and null_cells (null payload values).
    """
    dfs = []
    for lookup in lookups:
        key = (
            f"{sql_string_literal(lookup.table)} AS lookup_name",
            f"concat_ws('|', {', '.join(f'string({k})' for k in lookup.keys)}) AS key_text",
        )
        nulls = " + ".join(f"int({name} IS NULL)" for name in lookup.payload)
        dfs += [
            counts_df.selectExpr(
                *key, f"{weight} AS rows", "0 AS lookup_rows", "0 AS null_cells"
            ),
            lookup.rows.selectExpr(
                *key, "0 AS rows", "1 AS lookup_rows", f"{nulls} AS null_cells"
            ),
        ]
    return (
        union_all(dfs)
        .groupBy("lookup_name", "key_text")
        .agg(
            *(F.sum(name).alias(name) for name in ("rows", "lookup_rows", "null_cells"))
        )
    )


def join_audit(coverage_df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Summarize `key_coverage` per lookup as row, match and null counts for a left join."""

    def build_audit_exprs(lookup: Lookup) -> dict[str, str]:
        name_literal = sql_string_literal(lookup.table)
        per_key_metrics = {
            "source_rows": "lookup_rows",
            "before_rows": "rows",
            "after_rows": "rows * greatest(lookup_rows, 1)",
            "matched_rows": "if(lookup_rows > 0, rows, 0)",
            "unmatched_rows": "if(lookup_rows = 0, rows, 0)",
            "unused_source_keys": "if(rows = 0, lookup_rows, 0)",
            "payload_null_cells": f"rows * if(lookup_rows = 0, {len(lookup.payload)}, null_cells)",
        }
        return {"lookup_name": name_literal} | {
            metric: f"coalesce(sum(if(lookup_name = {name_literal}, {expr}, 0)), 0)"
            for metric, expr in per_key_metrics.items()
        }

    return fan_out(coverage_df, [build_audit_exprs(lookup) for lookup in lookups])


def key_mismatches(coverage_df: DataFrame) -> DataFrame:
    """Filter `key_coverage` to keys only in the input (UNMATCHED) or only the lookup (UNUSED)."""
    return coverage_df.filter("rows = 0 OR lookup_rows = 0").selectExpr(
        "lookup_name", "key_text", "if(rows = 0, 'UNUSED', 'UNMATCHED') AS side", "rows"
    )


def with_unmatched_examples(
    audit_df: DataFrame, coverage_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Add the first `limit` `unmatched_keys`, sorted as strings, to each `join_audit` row."""
    unmatched_df = coverage_df.filter("lookup_rows = 0").select(
        "lookup_name", "key_text"
    )
    examples_df = (
        top_per_group(
            unmatched_df, ["lookup_name"], ["key_text"], limit, "rank", "key_text"
        )
        .groupBy("lookup_name")
        .agg(sort_array(collect_list("key_text")).alias("unmatched_keys"))
    )
    return audit_df.join(examples_df, "lookup_name", "left").withColumn(
        "unmatched_keys", coalesce("unmatched_keys", array())
    )
