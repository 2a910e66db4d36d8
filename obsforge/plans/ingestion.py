"""Ingest archived weather responses into a star schema, and denormalise it back to wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from obsforge.functions.derived import expected_energy, noisy_energy
from obsforge.functions.times import calendar_fields, to_utc
from obsforge.operators.constraints import require_no_rows, require_row_count
from obsforge.operators.joins import join_many_to_one
from obsforge.operators.ordering import number_rows, surrogate_keys
from obsforge.operators.sampling import DEFAULT_SEED
from obsforge.runtime import run_concurrently, stage
from obsforge.schema import COORDINATES, IDS, READING_KEY, WEATHER_VALUES
from obsforge.sources.archive import (
    Archive,
    repartition_weather_hours,
    refused,
    extract_weather_hours,
)
from obsforge.sources.releases import Release, Target, publishing
from obsforge.sources.stored_star import StoredStarSchema

ENERGY_COLUMNS = ("expected_kwh", "energy_kwh", "synthetic_energy")
INGESTED_TABLES = ("staging_weather", "dim_city", "dim_time", "fact_weather_energy")


def build_time_dimension(times: DataFrame) -> DataFrame:
    """Return one row per observation_time, with a consecutive time_id and local calendar fields."""
    valid_times = times.filter("observation_time IS NOT NULL")
    return surrogate_keys(valid_times, ["observation_time"], "time_id").withColumns(
        {
            "observation_time_utc": to_utc("observation_time"),
            "observation_date": col("observation_time").cast("date"),
            **calendar_fields("year", "month", "day", "hour", "weekday"),
        }
    )


def deduplicate_weather_hours(files: DataFrame) -> DataFrame:
    """Deduplicate archived readings by city and time; `is_agreed` is false if values conflict."""
    values_match = " AND ".join(
        f"min({v}) <=> max({v}) AND count({v}) IN (0, count(*))" for v in WEATHER_VALUES
    )
    return (
        repartition_weather_hours(files)
        .groupBy(*READING_KEY, "local_date", *COORDINATES, "base_load_kwh")
        .agg(
            expr(values_match).alias("is_agreed"),
            *(F.min(v).alias(v) for v in WEATHER_VALUES),
        )
        .drop("local_date")
    )


def with_synthetic_energy(readings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Replace base_load_kwh with modelled energy columns, flagged as synthetic."""
    energy = noisy_energy(col("expected_kwh"), seed)
    return (
        readings.withColumn("expected_kwh", expected_energy())
        .withColumns({"energy_kwh": energy, "synthetic_energy": lit(True)})
        .drop("base_load_kwh")
    )


def _write_star(release: Release, readings: DataFrame) -> None:
    """Write the staging table, both dimension tables and the fact table."""
    staging, cities, times = run_concurrently(
        release.spark,
        lambda: release.write("staging_weather", readings),
        lambda: release.write(
            "dim_city", surrogate_keys(readings, ["city", *COORDINATES], "city_id")
        ),
        lambda: release.write("dim_time", build_time_dimension(readings)),
    )
    city_ids = cities["city", "city_id"]
    time_ids = times["observation_time", "time_id"]
    keyed = join_many_to_one(staging, city_ids, ["city"], "observation_time", "inner")
    keyed = join_many_to_one(keyed, time_ids, ["observation_time"], "city_id", "inner")
    # Derive a unique id from the dimension keys to avoid a separate row-numbering pass.
    source_row = f"(city_id - 1) * {times.count()} + time_id AS source_row"
    facts = keyed.selectExpr(source_row, *IDS, *WEATHER_VALUES, *ENERGY_COLUMNS)
    # Cluster rows by city so downstream medians and samples reduce map-side before the shuffle.
    release.write("fact_weather_energy", facts.orderBy("source_row"))


def run_ingestion(
    archive: Archive,
    target: Target = None,
    strict: bool = False,
    expected_rows: int | None = None,
    seed: int = DEFAULT_SEED,
) -> Release:
    """Publish the archive's weather as staging_weather, dim_city, dim_time and fact_weather_energy.

    Files that are corrupt, malformed or for an unregistered city go to `refused_files`. Hours
    with conflicting values go to `disagreeing_hours`. Strict mode raises in either case.
    """
    spark = archive.responses.sparkSession
    with publishing(spark, target) as release:
        files = stage(archive.screened("weather"), "weather-files")
        readings = extract_weather_hours(files)
        deduplicated, rejected_files, totals = run_concurrently(
            spark,
            lambda: stage(deduplicate_weather_hours(files), "hours"),
            lambda: release.write("refused_files", refused(files)),
            files.selectExpr(
                "count(*) AS files",
                "count(refusal) AS refused_files",
                "coalesce(sum(if(refusal IS NULL, array_size(entries.time), 0)), 0) AS raw_rows",
            ).first,
        )
        conflicting_keys = deduplicated.filter("NOT is_agreed").select(*READING_KEY)
        if strict:
            require_no_rows(rejected_files, "Weather responses were refused")
            require_no_rows(conflicting_keys, "Hours were served with different values")

        def write_conflicts() -> None:
            keys = stage(conflicting_keys, "disputed")
            conflicts = join_many_to_one(
                readings, keys, READING_KEY, "file_path", "left_semi"
            )
            output_cols = (*READING_KEY, "file_path", "entry_no", *WEATHER_VALUES)
            release.write("disagreeing_hours", conflicts.select(*output_cols))

        valid = with_synthetic_energy(
            deduplicated.filter("is_agreed").drop("is_agreed"), seed
        )
        run_concurrently(spark, lambda: _write_star(release, valid), write_conflicts)
        row_counts = release.row_counts(*INGESTED_TABLES, "disagreeing_hours")
        retained = row_counts["staging_weather"]
        require_row_count(retained, expected_rows, "staging_weather")
        require_row_count(
            row_counts["fact_weather_energy"], retained, "fact_weather_energy"
        )
        release.write_report(
            {
                **totals.asDict(),
                "retained_rows": retained,
                "tables": row_counts,
                "energy_seed": seed,
            }
        )
    return release


def load_ingested_star(ingestion: Release) -> StoredStarSchema:
    return StoredStarSchema(
        ingestion["fact_weather_energy"], ingestion["dim_city"], ingestion["dim_time"]
    )


def star_to_feed(star: StoredStarSchema) -> DataFrame:
    """Return the star schema's observations as cleaning input, preserving source_row as row_id."""
    return star.observations().withColumnRenamed("source_row", "row_id")


def run_extraction(
    star: StoredStarSchema, target: Target = None, strict: bool = False
) -> Release:
    """Publish the star schema's `observations`, numbered by city and time, and its `orphans`.

    Raises if a dimension key is invalid or the two row counts do not sum to the fact row count.
    Strict mode also raises if there are orphans.
    """
    spark = star.facts.sparkSession
    with publishing(spark, target) as release:
        counts, fact_count = run_concurrently(
            spark, star.require_dimension_keys, star.facts.count
        )
        if strict:
            star.require_no_orphans()
        observation_count, orphan_count = run_concurrently(
            spark,
            lambda: release.write(
                "observations",
                number_rows(star.observations(), READING_KEY, "row_position"),
            ).count(),
            lambda: release.write("orphans", star.orphans()).count(),
        )
        require_row_count(
            observation_count + orphan_count,
            fact_count,
            "The join of facts and dimensions",
        )
        counts["hourly_facts"] = fact_count
        release.write_report(
            {
                "observations": observation_count,
                "orphans": orphan_count,
                "tables": counts,
            }
        )
    return release
