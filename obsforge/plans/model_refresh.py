"""Refresh a published model with corrected lookups and record a row-level change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from obsforge.functions.derived import reference_degrees
from obsforge.functions.text import first_matching_name, concat_matching_names
from obsforge.operators.joins import union_all
from obsforge.operators.lookups import Lookup, validate_lookups
from obsforge.operators.reconcile import compare_by_key
from obsforge.operators.star import StarTable
from obsforge.plans.enrichment import enrich, without_context
from obsforge.plans.model import MODEL, run_model, build_wide_view
from obsforge.runtime import stage
from obsforge.sources.releases import Release, Target, publishing


def diff_table(
    table: StarTable, before_df: DataFrame, after_df: DataFrame, compare_cols: set[str]
) -> DataFrame:
    """Return the keys of rows that were INSERTED, DELETED, or UPDATED in any of `compare_cols`."""
    value_cols = sorted(compare_cols.intersection(after_df.columns))
    changed_fields = concat_matching_names(
        {name: col(f"{name}_differs") for name in value_cols}
    )
    change_kind = first_matching_name(
        {
            "INSERTED": ~col("in_left"),
            "DELETED": ~col("in_right"),
            "UPDATED": changed_fields != "",
        }
    )
    return (
        compare_by_key(before_df, after_df, table.key, value_cols or table.key)
        .select(
            lit(table.name).alias("table_name"),
            concat_ws("|", *(col(name).cast("string") for name in table.key)).alias(
                "key_text"
            ),
            change_kind.alias("change_kind"),
            changed_fields.alias("changed_fields"),
        )
        .filter("change_kind IS NOT NULL")
    )


def recover_observations(model: Release, lookups: Sequence[Lookup]) -> DataFrame:
    """Return published and quarantined rows, skipping enrichment columns and the joins for them."""
    rejected_df = without_context(model["unpublishable"].drop("obstacle"), lookups)
    return build_wide_view(model, rejected_df.columns).unionByName(rejected_df)


def run_model_refresh(
    model: Release, lookups: Sequence[Lookup], target: Target = None
) -> Release:
    """Rebuild and publish the model with `lookups`, recording the differences in `changes`.

    Both published and quarantined observations are re-enriched, so rows can enter or leave the
    model as their enrichment status changes. The new model must pass every check in `run_model`.
    """
    validate_lookups(lookups)
    with publishing(model.spark, target) as release:
        run_model(
            enrich(stage(recover_observations(model, lookups), "base"), lookups),
            release,
        )
        compare_cols = {
            *reference_degrees(),
            *(name for lookup in lookups for name in lookup.payload),
        }
        diffs = (
            diff_table(t, model[t.name], release[t.name], compare_cols)
            for t in MODEL.tables
        )
        release.write("changes", union_all(diffs))
    return release
