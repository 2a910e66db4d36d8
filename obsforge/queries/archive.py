"""Validate and ingest archived API responses, and build lookup tables from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsforge.plans import archive_checks
from obsforge.plans.fetching import find_missing_snapshots, plan_requests
from obsforge.plans.ingestion import ENERGY_COLUMNS, load_ingested_star, run_ingestion
from obsforge.plans.lookup_preparation import run_lookup_preparation
from obsforge.plans.tracing import run_trace
from obsforge.schema import IDS, READING_KEY, WEATHER_VALUES
from obsforge.sources.custody import publishing_from
from obsforge.sources.files import manifest_status
from obsforge.sources.layouts import LOOKUP_TABLES, STORED_LOOKUPS
from obsforge.sources.responses import READERS
from obsforge.sources.warehouse import ARCHIVE_TABLES, Warehouse
from obsforge.storage import Location


def ingest_weather_archive(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    strict: bool = False,
    expected_rows: int | None = None,
) -> DataFrame:
    """Load archived weather and synthetic energy into a star schema and return the hourly facts."""
    warehouse = Warehouse(spark, tables).require(*ARCHIVE_TABLES)
    with publishing_from(
        spark, output, warehouse.as_input("archive", ARCHIVE_TABLES)
    ) as release:
        star = load_ingested_star(
            run_ingestion(warehouse.archive(), release, strict, expected_rows)
        )
    return star.located_facts().select(
        *READING_KEY, *IDS, *WEATHER_VALUES, *ENERGY_COLUMNS
    )


def verify_file_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Verify the checksums of archived and delivered files, and flag unlisted or missing files."""
    warehouse = Warehouse(spark, tables)
    archived_df, delivered_df = (
        warehouse[name].select("file_path", "file_text")
        for name in ("api_responses", "lookup_files")
    )
    return manifest_status(
        archived_df.unionByName(delivered_df), warehouse["file_manifest"]
    )


def source_provenance_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the volume, origin, freshness and integrity of archived responses per source."""
    warehouse = Warehouse(spark, tables)
    return archive_checks.provenance_summary(
        warehouse["api_responses"], warehouse["file_manifest"]
    )


def missing_source_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cities and services that have no valid response and need to be fetched."""
    return find_missing_snapshots(Warehouse(spark, tables).archive())


def planned_source_requests(
    spark: SparkSession, tables: str, endpoints: str | None = None
) -> DataFrame:
    """Plan the requests to refresh the archive for the stored date range, without sending them.

    If the `endpoints` JSON file is omitted, each service's name is used as its base URL.
    """
    warehouse = Warehouse(spark, tables).require("cities", "time_slots")
    date_range_df = warehouse["time_slots"].selectExpr(
        "date(min(observation_time))", "date(max(observation_time))"
    )
    base_urls = (
        Location(spark, endpoints).read_json() if endpoints else {s: s for s in READERS}
    )
    return plan_requests(warehouse["cities"], base_urls, *date_range_df.first())


def trace_archived_hours(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish and return a trace of which rule, if any, rejects each archived hourly record."""
    warehouse = Warehouse(spark, tables).require(*ARCHIVE_TABLES, *LOOKUP_TABLES)
    return run_trace(warehouse.archive(), warehouse.lookups(STORED_LOOKUPS), output)[
        "trace"
    ]


def check_weather_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each weather response's syntax, time zone and schema, and report extra fields."""
    return archive_checks.validate_weather_responses(
        Warehouse(spark, tables).archive(verified=False)
    )


def flatten_weather_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Explode well-formed weather responses into hourly rows with file path and array position."""
    return archive_checks.extract_raw_weather(
        Warehouse(spark, tables).archive(verified=False)
    )


def check_solar_series(spark: SparkSession, tables: str) -> DataFrame:
    """Check each solar response's time zone and that it has exactly the requested days in order."""
    return archive_checks.solar_series_report(Warehouse(spark, tables)["api_responses"])


def solar_grid_metadata(spark: SparkSession, tables: str) -> DataFrame:
    """Return the requested coordinates, resolved grid point and units of each solar response."""
    return archive_checks.solar_grid_points(
        Warehouse(spark, tables).archive(verified=False)
    )


def reconcile_replay_with_store(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile hourly records replayed from the archive against the stored facts, per city."""
    warehouse = Warehouse(spark, tables)
    return archive_checks.replay_differences(warehouse.archive(), warehouse.star())


def prepare_lookup_sources(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write all six lookups in their delivery formats and return their manifest."""
    archive = Warehouse(spark, tables).require(*ARCHIVE_TABLES).archive()
    release = run_lookup_preparation(archive, output, strict=strict)
    return release["manifest"].drop("keys", "columns")


def _prepare(
    spark: SparkSession, tables: str, output: str | None, name: str
) -> DataFrame:
    archive = Warehouse(spark, tables).archive()
    return run_lookup_preparation(archive, output, [name])[f"{name}_findings"]


def prepare_city_geography(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the geography lookup; return each city's nearest name match, or why none was found."""
    return _prepare(spark, tables, output, "geography")


def prepare_holiday_calendar(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write and return a full calendar for the years that have a holiday list."""
    return _prepare(spark, tables, output, "calendar")


def prepare_solar_days(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the solar lookup; return one row per city and date with its source response."""
    return _prepare(spark, tables, output, "solar")


def prepare_municipalities(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the municipality lookup; return each city's registry record, if one is found."""
    return _prepare(spark, tables, output, "municipalities")
