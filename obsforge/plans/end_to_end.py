"""Resumable end-to-end pipeline from archived responses to the published model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, try_divide

from obsforge import __version__
from obsforge.errors import DataQualityError
from obsforge.operators.constraints import require_no_rows
from obsforge.operators.joins import join_many_to_one, union_all
from obsforge.operators.reconcile import require_same_rows
from obsforge.operators.totals import compute_deterministic_totals
from obsforge.plans.cleaning import run_cleaning
from obsforge.plans.enrichment import run_enrichment
from obsforge.plans.ingestion import star_to_feed, load_ingested_star, run_ingestion
from obsforge.plans.model import MODEL, run_model
from obsforge.plans.package import run_package
from obsforge.plans.statistics import SCORED_MEASURES
from obsforge.runtime import run_concurrently, scratch_folder
from obsforge.sources.custody import (
    Input,
    collect_input_records,
    publishing_from,
    release_input,
)
from obsforge.sources.layouts import LOOKUP_TABLES
from obsforge.sources.releases import Release, find_release, open_release, publishing
from obsforge.sources.warehouse import ARCHIVE_TABLES, Warehouse

INPUT_TABLES = (*ARCHIVE_TABLES, *LOOKUP_TABLES)

# Tables in each stage that must match the approved baseline run.
COMPARED_TABLES = {
    "ingestion": ("dim_city", "dim_time", "fact_weather_energy"),
    "cleaning": ("clean", "rejected"),
    "enrichment": ("enriched",),
    "model": tuple(table.name for table in MODEL.tables),
}


@dataclass(frozen=True)
class _RunContext:
    """Configuration shared by all stages of a pipeline run."""

    warehouse: Warehouse
    output: str
    approved: str | None
    settings: dict

    def stage(
        self, name: str, job: Callable[[Release], object], *inputs: Input
    ) -> Release:
        """Run and publish a stage, or reuse an intact release with the same inputs and settings."""
        spark = self.warehouse.spark
        target = f"{self.output}/{name}"
        existing_release = find_release(spark, target)
        if existing_release and self._can_reuse(existing_release, inputs):
            self._compare_with_approved(name, existing_release)
            return existing_release
        with publishing_from(spark, target, *inputs) as release:
            job(release)
            self._compare_with_approved(name, release)
            release.notes["run"] = self.settings
        return release

    def _can_reuse(self, release: Release, inputs: tuple[Input, ...]) -> bool:
        if release.notes.get("run") != self.settings:
            return False
        try:
            release.require_unchanged()
        except DataQualityError:
            return False
        return release.notes["inputs"] == collect_input_records(release.spark, *inputs)

    def _compare_with_approved(self, name: str, release: Release) -> None:
        if self.approved is None or name not in COMPARED_TABLES:
            return
        baseline = open_release(release.spark, f"{self.approved}/{name}")
        # Exclude scores: they are derived from the compared measures, and their floating-point
        # rounding depends on summation order.
        score_cols = SCORED_MEASURES.values()
        comparisons = (
            partial(
                require_same_rows,
                baseline[table].drop(*score_cols),
                release[table].drop(*score_cols),
                f"{name}/{table} against the approved run",
            )
            for table in COMPARED_TABLES[name]
        )
        run_concurrently(release.spark, *comparisons)


def reconcile_city_counts(
    ingestion: Release, cleaning: Release, enrichment: Release, model: Release
) -> DataFrame:
    """Reconcile row counts per city across stages, taking each count from its own stage's table."""

    def read_fact_with_city(table: str, salt_col: str, *columns: str) -> DataFrame:
        cities = model["dim_city"].select("city_id", "city")
        facts = join_many_to_one(model[table], cities, ["city_id"], salt_col, "inner")
        return facts.selectExpr("city", *columns)

    stage_rows = union_all(
        [
            ingestion["staging_weather"].selectExpr("city", "true AS ingested_rows"),
            cleaning["rejected"].selectExpr("city", "true AS rejected_rows"),
            enrichment["enriched"].selectExpr(
                "city",
                "quality_status = 'IMPUTED' AS imputed_rows",
                "enrichment_status = 'INCOMPLETE' AS incomplete_rows",
            ),
            read_fact_with_city(
                "fact_hourly",
                "source_row",
                "true AS published_rows",
                "temperature_c",
                "energy_kwh",
            ),
            read_fact_with_city("fact_solar_day", "local_date", "true AS solar_days"),
        ]
    )
    counts = {
        name: count_if(name)
        for name, data_type in stage_rows.dtypes
        if data_type == "boolean"
    }
    sums = {"degrees": col("temperature_c"), "total_energy_kwh": col("energy_kwh")}
    avg_temperature = try_divide("degrees", "published_rows").alias("avg_temperature_c")
    totals = compute_deterministic_totals(stage_rows, ["city"], sums, counts)
    return totals.select("city", *counts, avg_temperature, "total_energy_kwh")


def run_end_to_end(
    warehouse: Warehouse,
    output: str | None = None,
    approved: str | None = None,
    strict: bool = False,
    package: bool = False,
) -> dict[str, Release]:
    """Publish ingestion, cleaning, enrichment, model and summary, each under `output/<stage>`.

    Each stage reads the previous stage's output. A stage is published only if it passes its own
    checks, matches the baseline in the `approved` folder (if given), and its inputs are unchanged.
    The model stage also requires every ingested row to be accounted for. A rerun with the same
    inputs resumes from the first unpublished stage. If `package` is set, an additional stage
    exports the run as a CSV package.
    """
    spark = warehouse.require(*INPUT_TABLES).spark
    output = output or str(scratch_folder(spark, "output"))
    context = _RunContext(
        warehouse, output, approved, {"strict": strict, "version": __version__}
    )
    archive = warehouse.as_input("archive", ARCHIVE_TABLES)
    lookups = warehouse.as_input("lookups", LOOKUP_TABLES)

    def clean(release: Release) -> None:
        star = load_ingested_star(ingestion)
        run_cleaning(star_to_feed(star), star.cities, release)

    ingest = partial(run_ingestion, warehouse.archive(), strict=strict)
    ingestion = context.stage("ingestion", ingest, archive)
    cleaning = context.stage("cleaning", clean, release_input("ingest", ingestion))
    enrich = partial(run_enrichment, cleaning["clean"], warehouse.lookups())
    enrichment = context.stage(
        "enrichment", enrich, release_input("clean", cleaning), lookups
    )
    input_records = [ingestion.notes["inputs"][0], enrichment.notes["inputs"][1]]

    def build_and_reconcile_model(release: Release) -> None:
        run_model(enrichment["enriched"], release, strict)
        city_counts = release.write(
            "city_ledger",
            reconcile_city_counts(ingestion, cleaning, enrichment, release),
        )
        has_count_mismatch = (
            "ingested_rows <> rejected_rows + incomplete_rows + published_rows"
        )
        require_no_rows(
            city_counts.filter(has_count_mismatch),
            "Ingested rows are not accounted for",
        )
        if collect_input_records(spark, archive, lookups) != input_records:
            raise DataQualityError("The input tables changed during the run")

    stages = {
        "ingestion": ingestion,
        "cleaning": cleaning,
        "enrichment": enrichment,
        "model": context.stage(
            "model", build_and_reconcile_model, release_input("enrich", enrichment)
        ),
    }
    if package:
        package_inputs = release_input("clean", cleaning), release_input(
            "enrich", enrichment
        )
        export_package = partial(run_package, cleaning, enrichment)
        stages["package"] = context.stage("package", export_package, *package_inputs)
    reports = {
        name: {
            "folder": str(release.folder),
            **release.notes,
            "report": release.report(),
        }
        for name, release in stages.items()
    }
    with publishing(spark, f"{output}/summary") as summary:
        run_metadata = {
            "status": "PASS",
            "inputs": input_records,
            **context.settings,
            "approved": approved,
        }
        summary.write_report({**run_metadata, "stages": reports})
    return stages | {"summary": summary}
