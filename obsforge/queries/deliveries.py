"""Parse, validate and merge delivered lookup files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsforge.functions.derived import is_business_day
from obsforge.plans.deliveries import count_changes, validate_files, run_delivery_merge
from obsforge.sources.layouts import LAYOUTS, STORED_LOOKUPS
from obsforge.sources.lookup_files import read_records
from obsforge.sources.warehouse import Warehouse


def _read_lookup_records(
    spark: SparkSession, tables: str, name: str, *extra: str
) -> DataFrame:
    return read_records(Warehouse(spark, tables)["lookup_files"], LAYOUTS[name], *extra)


def read_geography_json(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the delivered geography JSON files into typed rows with a city key."""
    return _read_lookup_records(spark, tables, "geography")


def read_solar_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the delivered solar CSV files into typed rows, each with its malformed cell count."""
    return _read_lookup_records(spark, tables, "solar", "bad_cells")


def read_calendar_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the delivered calendar CSV files with strict booleans and add a business-day flag."""
    return _read_lookup_records(spark, tables, "calendar").withColumn(
        "is_business_day", is_business_day()
    )


def read_municipality_html(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the municipality table in each delivered HTML page, keeping codes as strings."""
    return _read_lookup_records(spark, tables, "municipalities")


def read_thermal_xml(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the delivered thermal parameter XML files into typed rows with a city key."""
    return _read_lookup_records(spark, tables, "thermal")


def read_hour_bands_tsv(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the delivered hour-band TSV files, skipping comments."""
    return _read_lookup_records(spark, tables, "hours")


def validate_lookup_files(spark: SparkSession, tables: str) -> DataFrame:
    """Accept or reject each delivered file based on its checksum, columns, keys and values."""
    warehouse = Warehouse(spark, tables)
    return validate_files(warehouse["lookup_files"], warehouse["file_manifest"])


def merge_lookup_deliveries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the stored lookups with all accepted deliveries merged in; return change counts."""
    warehouse = Warehouse(spark, tables)
    files_df = warehouse["lookup_files"]
    manifest_df = warehouse["file_manifest"]
    merged = run_delivery_merge(
        files_df, manifest_df, warehouse.lookups(STORED_LOOKUPS), output
    )
    return count_changes(merged)
