"""Integrity checks, exports and maintenance for the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsforge.functions.times import calendar_fields
from obsforge.plans import maintenance, star_checks
from obsforge.plans.base import run_export, with_time_columns
from obsforge.plans.fetching import find_gap_periods
from obsforge.plans.ingestion import run_extraction
from obsforge.schema import IDS, MEASURES, READING_COLUMNS
from obsforge.sources.custody import publishing_from
from obsforge.sources.warehouse import STAR_TABLES, Warehouse

EXPORT_COLUMNS = (
    "source_row",
    "city",
    "municipality_code",
    "observation_time",
    "observation_time_utc",
    "local_date",
    "timezone",
    *MEASURES,
    "synthetic_energy",
)


def extract_observation_star(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish and return the stored star schema as denormalized rows, numbered by city and time."""
    warehouse = Warehouse(spark, tables).require(*STAR_TABLES)
    with publishing_from(
        spark, output, warehouse.as_input("star", STAR_TABLES)
    ) as release:
        observations_df = run_extraction(warehouse.star(), release, strict)[
            "observations"
        ]
    return observations_df.select("source_row", "row_position", *READING_COLUMNS)


def export_observations_csv(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish all observations in the CSV exchange format and return the exported rows."""
    observations_df = Warehouse(spark, tables).star().observations("municipality_code")
    export_df = with_time_columns(observations_df).withColumns(
        calendar_fields("local_date")
    )
    return run_export(export_df.select(*EXPORT_COLUMNS), output)["export"]


def key_integrity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report null and duplicate keys in the star schema, the feed and the manifest."""
    return star_checks.key_report(Warehouse(spark, tables))


def orphan_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Return facts whose city or time foreign key has no matching dimension row."""
    orphans_df = Warehouse(spark, tables).star().orphans()
    return orphans_df.select("source_row", *IDS, "lacks_city", "lacks_time")


def model_constraint_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the stored rows that violate each data model constraint."""
    return star_checks.constraint_report(Warehouse(spark, tables))


def hourly_series_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ranges of consecutive missing hours in each city's stored time series."""
    return star_checks.find_series_gaps(Warehouse(spark, tables).star())


def backfill_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Return the periods to fetch to backfill the gaps in each city's stored time series."""
    return find_gap_periods(Warehouse(spark, tables).star())


def upsert_hourly_facts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert newly archived weather into a copy of the hourly facts; return it with the changes."""
    warehouse = Warehouse(spark, tables)
    table = maintenance.open_bucketed_table(spark, output)
    return maintenance.merge_weather(table, warehouse.star(), warehouse.archive())


def refresh_solar_lookup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert newly archived solar days into a copy of the lookup; return it with the changes."""
    warehouse = Warehouse(spark, tables)
    table = maintenance.open_bucketed_table(spark, output)
    return maintenance.merge_solar(
        table, warehouse.lookup("solar"), warehouse.archive()
    )
