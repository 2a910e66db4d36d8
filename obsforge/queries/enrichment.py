"""Enrich stored observations and report on lookup coverage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from obsforge.operators.lookups import key_mismatches
from obsforge.operators.sampling import DEFAULT_QUOTA, DEFAULT_SEED
from obsforge.plans import enrichment
from obsforge.sources.custody import publishing_from
from obsforge.sources.layouts import LOOKUP_TABLES, STORED_LOOKUPS
from obsforge.sources.releases import publish_table
from obsforge.sources.warehouse import FEED_TABLES, STAR_TABLES, Warehouse


def enrich_observations(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    quota: int = DEFAULT_QUOTA,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish and return every observation enriched with all six lookups."""
    warehouse = Warehouse(spark, tables).require(*STAR_TABLES, *LOOKUP_TABLES)
    inputs = warehouse.as_input("star", STAR_TABLES), warehouse.as_input(
        "lookups", LOOKUP_TABLES
    )
    with publishing_from(spark, output, *inputs) as release:
        base_df = warehouse.star().base()
        enrichment.run_enrichment(base_df, warehouse.lookups(), release, quota, seed)
    return release["enriched"]


def enrich_clean_feed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Clean and enrich the raw feed, then publish and return it with all 63 columns."""
    warehouse = Warehouse(spark, tables).require(*FEED_TABLES, *LOOKUP_TABLES)
    build_enriched = partial(
        enrichment.clean_and_enrich, *warehouse.feed(), warehouse.lookups()
    )
    return publish_table(spark, output, "enriched", build_enriched)


def enrichment_join_audit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish as JSON and return retained, matched and unmatched counts per stored lookup join."""
    warehouse = Warehouse(spark, tables)
    audit = enrichment.run_join_audit(
        warehouse.star(), warehouse.lookups(STORED_LOOKUPS), output
    )
    return audit["join_audit"].drop("unmatched_keys")


def lookup_key_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Return the missing and unused join keys of each stored lookup."""
    warehouse = Warehouse(spark, tables)
    days_df = enrichment.observed_days(warehouse.star())
    coverage = enrichment.lookup_coverage(days_df, warehouse.lookups(STORED_LOOKUPS))
    return key_mismatches(coverage).withColumnRenamed("rows", "observations")


def enrichment_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Report fully enriched rows and the lookups missing for the rest, per city and month."""
    warehouse = Warehouse(spark, tables)
    days_df = enrichment.observed_days(warehouse.star())
    return enrichment.completeness(days_df, warehouse.lookups(STORED_LOOKUPS))
