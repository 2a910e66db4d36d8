"""Entry points for jobs that read files or upstream job output, and for data quality gates."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from obsforge.operators.lookups import Lookup
from obsforge.operators.reconcile import content_hash
from obsforge.operators.sampling import DEFAULT_QUOTA, DEFAULT_SEED
from obsforge.plans import archive_checks, feed_checks, maintenance, star_checks
from obsforge.plans.base import run_base_load, run_export
from obsforge.plans.cleaning import run_cleaning
from obsforge.plans.deliveries import load_delivered_lookups, load_merged_lookups
from obsforge.plans.end_to_end import COMPARED_TABLES
from obsforge.plans.enrichment import run_enrichment
from obsforge.plans.fetching import plan_backfill, plan_requests, run_fetch
from obsforge.plans.ingestion import star_to_feed, load_ingested_star, run_ingestion
from obsforge.plans.lookup_preparation import (
    load_prepared_lookups,
    run_lookup_preparation,
)
from obsforge.plans.model import MODEL, register_view, run_model
from obsforge.plans.package import run_package
from obsforge.plans.release_chain import audit_chain, require_trusted
from obsforge.plans.run_audit import run_audit
from obsforge.plans.verification import require_passed, run_verification
from obsforge.sources.archive import (
    Archive,
    load_archive_from_fetches,
    load_archive_from_files,
)
from obsforge.sources.custody import Input, publishing_from, release_input
from obsforge.sources.files import (
    manifest_status,
    read_folder,
    read_manifest,
    read_text_folder,
    require_intact,
)
from obsforge.sources.layouts import LAYOUTS, LOOKUP_TABLES
from obsforge.sources.lookup_files import read_record_folder
from obsforge.sources.releases import Release, find_release, open_release
from obsforge.sources.warehouse import (
    ARCHIVE_TABLES,
    FEED_TABLES,
    STAR_TABLES,
    Warehouse,
)
from obsforge.storage import Location


def fetch_sources(
    spark: SparkSession,
    tables: str,
    endpoints: str,
    first_day: str,
    last_day: str,
    output: str,
    connections: int = 3,
    strict: bool = False,
) -> Release:
    """Fetch source data for a date range, using the base URLs in the `endpoints` JSON file."""
    date_range = map(date.fromisoformat, (first_day, last_day))
    cities = Warehouse(spark, tables).require("cities")["cities"]
    requests = plan_requests(
        cities, Location(spark, endpoints).read_json(), *date_range
    )
    return run_fetch(requests, output, connections, strict)


def fetch_gaps(
    spark: SparkSession, tables: str, endpoints: str, output: str, connections: int = 3
) -> Release:
    """Fetch weather data only for days with missing hours in the stored star schema."""
    star = Warehouse(spark, tables).require(*STAR_TABLES).star()
    requests = plan_backfill(star, Location(spark, endpoints).read_json()["weather"])
    return run_fetch(requests, output, connections)


def _load_archive(
    spark: SparkSession, tables: str, archive: str, index: str | None
) -> Archive:
    cities = Warehouse(spark, tables).require("cities")["cities"]
    if index:
        return load_archive_from_files(archive, index, cities)
    return load_archive_from_fetches(archive, cities)


def _archive_hash(archive: Archive) -> str:
    tables = (archive.responses, archive.manifest, archive.cities)
    return content_hash(dict(zip(ARCHIVE_TABLES, tables)))


def ingest_archive(
    spark: SparkSession,
    tables: str,
    archive: str,
    output: str,
    index: str | None = None,
    strict: bool = False,
    expected_rows: int | None = None,
) -> Release:
    """Ingest weather data from `archive`: fetch_sources output, or JSON files if `index` is set."""
    load_archive = partial(_load_archive, spark, tables, archive, index)
    source = Input("archive", archive, lambda: _archive_hash(load_archive()))
    with publishing_from(spark, output, source) as release:
        run_ingestion(load_archive(), release, strict, expected_rows)
    return release


def merge_archive(
    spark: SparkSession,
    tables: str,
    archive: str,
    output: str,
    index: str | None = None,
) -> DataFrame:
    """Merge fetched weather data, or JSON files if `index` is set, into the stored hourly table."""
    star = Warehouse(spark, tables).require(*STAR_TABLES).star()
    table = maintenance.open_bucketed_table(spark, output)
    return maintenance.merge_weather(
        table, star, _load_archive(spark, tables, archive, index)
    )


def prepare_lookups(
    spark: SparkSession,
    tables: str,
    archive: str,
    output: str,
    index: str | None = None,
    strict: bool = False,
) -> Release:
    """Build lookup tables from `archive`: fetch_sources output, or raw files if `index` is set."""
    return run_lookup_preparation(
        _load_archive(spark, tables, archive, index), output, strict=strict
    )


def clean_ingested(
    spark: SparkSession,
    ingestion: str,
    output: str,
    quota: int = DEFAULT_QUOTA,
    seed: int = DEFAULT_SEED,
) -> Release:
    """Clean the star schema tables from an ingestion release."""
    ingestion_release = open_release(spark, ingestion)
    with publishing_from(
        spark, output, release_input("ingest", ingestion_release)
    ) as release:
        star = load_ingested_star(ingestion_release)
        run_cleaning(star_to_feed(star), star.cities, release, quota, seed)
    return release


def package_run(
    spark: SparkSession, cleaning: str, enrichment: str, output: str
) -> Release:
    """Export a cleaning release and its enrichment release as one validated CSV package."""
    stages = {
        "clean": open_release(spark, cleaning),
        "enrich": open_release(spark, enrichment),
    }
    inputs = (release_input(name, stage) for name, stage in stages.items())
    with publishing_from(spark, output, *inputs) as release:
        run_package(*stages.values(), release)
    return release


def export_csv(spark: SparkSession, source: str, table: str, output: str) -> Release:
    """Export a published table of observations, such as clean, enriched or sample, as CSV."""
    return run_export(open_release(spark, source)[table], output)


def load_base(
    spark: SparkSession,
    csv_folder: str,
    hashes: str,
    output: str,
    expected_rows: int | None = None,
    demand_synthetic: bool = False,
) -> Release:
    """Load and strictly validate a base export; `hashes` is JSON Lines of file_path and sha256."""
    return run_base_load(
        spark,
        csv_folder,
        read_manifest(spark, hashes),
        output,
        expected_rows=expected_rows,
        demand_synthetic=demand_synthetic,
    )


def _read_base(release: Release) -> DataFrame:
    """Read the base table published by the cleaning job or load_base."""
    return release["base" if "base" in release.tables else "clean"]


def _load_lookups(spark: SparkSession, source: str, hashes: str | None) -> list[Lookup]:
    if hashes:
        return load_delivered_lookups(
            read_text_folder(spark, source), read_manifest(spark, hashes)
        )
    release = find_release(spark, source)
    if release is None:
        return Warehouse(spark, source).require(*LOOKUP_TABLES).lookups()
    return (
        load_merged_lookups(release)
        if "verdicts" in release.tables
        else load_prepared_lookups(release)
    )


def enrich_base(
    spark: SparkSession,
    base: str,
    lookups: str,
    output: str,
    lookup_hashes: str | None = None,
    quota: int = DEFAULT_QUOTA,
    seed: int = DEFAULT_SEED,
) -> Release:
    """Enrich a published base table with lookup data.

    `lookups` is a folder of stored lookup tables, or the output of prepare_lookups or
    merge_lookup_deliveries. If `lookup_hashes` is set, it is a folder of delivered files.
    """
    base_release = open_release(spark, base)
    loaded_lookups = _load_lookups(spark, lookups, lookup_hashes)
    tables = {lookup.table: lookup.rows for lookup in loaded_lookups}
    lookup_input = Input("lookups", lookups, partial(content_hash, tables))
    with publishing_from(
        spark, output, release_input("clean", base_release), lookup_input
    ) as release:
        run_enrichment(_read_base(base_release), loaded_lookups, release, quota, seed)
    return release


def verify_enrichment(
    spark: SparkSession, enrichment: str, base: str, output: str
) -> Release:
    """Verify an enrichment release against its base, publish the result and fail on violations."""
    base_release = open_release(spark, base)
    base_release.require_unchanged()
    verification = run_verification(
        open_release(spark, enrichment), _read_base(base_release), output
    )
    require_passed(verification)
    return verification


def publish_model(
    spark: SparkSession, enrichment: str, output: str, strict: bool = False
) -> Release:
    """Build and publish the star schema model from an enrichment release."""
    enrichment_release = open_release(spark, enrichment)
    with publishing_from(
        spark, output, release_input("enrich", enrichment_release)
    ) as release:
        run_model(enrichment_release["enriched"], release, strict)
    return release


def query_output(spark: SparkSession, source: str, sql: str) -> DataFrame:
    """Run Spark SQL on a release's tables. Model releases also expose the enriched_data view."""
    release = open_release(spark, source)
    for name in release.tables:
        release[name].createOrReplaceTempView(name)
    if MODEL.fact.name in release.tables:
        register_view(release)
    return spark.sql(sql)


def audit_run(spark: SparkSession, run: str, output: str) -> Release:
    """Publish audit reports for the stage outputs that run_archive_to_model wrote under `run`."""
    return run_audit(
        {name: open_release(spark, f"{run}/{name}") for name in COMPARED_TABLES}, output
    )


def reload_months(
    spark: SparkSession, tables: str, output: str, first_month: str = "0001-01"
) -> DataFrame:
    """Write observations by month, overwriting partitions from `first_month` (yyyy-MM) onward."""
    start_date = datetime.strptime(first_month, "%Y-%m").date()
    observations = Warehouse(spark, tables).require(*STAR_TABLES).star().observations()
    table = maintenance.open_monthly_table(spark, output)
    maintenance.overwrite_months(
        table, observations.filter(f"date(observation_time) >= '{start_date}'")
    )
    return maintenance.month_summary(table)


def read_lookup_folder(
    spark: SparkSession, folder: str, lookup: str, workbooks: bool = False
) -> DataFrame:
    """Read typed records from a folder of files for a single lookup, such as solar or calendar."""
    layout = LAYOUTS[lookup]
    return read_record_folder(
        spark, folder, layout.as_workbook() if workbooks else layout
    )


def verify_folder(spark: SparkSession, folder: str, hashes: str) -> DataFrame:
    """Report each file in a folder or its `hashes` manifest as OK, CHANGED, UNLISTED or MISSING."""
    return manifest_status(read_folder(spark, folder), read_manifest(spark, hashes))


def gate_chain(spark: SparkSession, run: str, tables: str) -> None:
    """Fail unless each stage output under `run` is unmodified and derived from the previous one."""
    require_trusted(audit_chain(Warehouse(spark, tables), run))


def gate_files(spark: SparkSession, folder: str, hashes: str) -> None:
    """Fail unless the folder's files and checksums exactly match the `hashes` manifest."""
    require_intact(read_folder(spark, folder), read_manifest(spark, hashes))


def gate_feed(spark: SparkSession, tables: str) -> None:
    """Fail unless the feed passes strict base table validation and its ids are consistent."""
    warehouse = Warehouse(spark, tables).require(*FEED_TABLES, "time_slots")
    feed_checks.require_base_gate(*warehouse.feed(), warehouse["time_slots"])
    feed_checks.require_consistent_dimensions(*warehouse.feed())


def gate_store(spark: SparkSession, tables: str) -> None:
    """Fail if the stored star schema has invalid dimension keys, orphans or violated constraints."""
    warehouse = Warehouse(spark, tables).require(*STAR_TABLES, *star_checks.MODEL_RULES)
    warehouse.star().require_dimension_keys()
    warehouse.star().require_no_orphans()
    star_checks.require_constraints(warehouse)


def gate_replay(spark: SparkSession, tables: str) -> None:
    """Fail unless replaying the archive exactly reproduces the stored weather data."""
    warehouse = Warehouse(spark, tables).require(*ARCHIVE_TABLES, *STAR_TABLES)
    archive_checks.require_replay_matches(warehouse.archive(), warehouse.star())
