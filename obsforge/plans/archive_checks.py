"""Validation, provenance and reconciliation reports for archived API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_sort,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    get_json_object,
    json_object_keys,
    lit,
    when,
)

from obsforge.functions.json_values import json_string
from obsforge.functions.times import to_utc
from obsforge.operators.constraints import require_no_rows
from obsforge.operators.joins import join_many_to_one
from obsforge.operators.reconcile import compare_by_key
from obsforge.runtime import stage
from obsforge.schema import COORDINATES, WEATHER_VALUES
from obsforge.sources.archive import (
    Archive,
    newest_weather_hours,
    filter_valid_responses,
    extract_weather_entries,
)
from obsforge.sources.files import with_integrity_flag
from obsforge.sources.responses import SOLAR_FIELDS, WEATHER_FIELDS, read_solar
from obsforge.sources.stored_star import StoredStarSchema


def validate_weather_responses(archive: Archive) -> DataFrame:
    """Return each weather response's status, hour count (if valid) and unexpected fields."""
    hourly_json = get_json_object("file_text", "$.hourly")
    actual_fields = when(
        col("document.hourly").isNotNull(), json_object_keys(hourly_json)
    )
    extra_fields = array_sort(
        array_except(actual_fields, lit(["time", *WEATHER_FIELDS]))
    )
    return archive.read("weather").select(
        "file_path",
        expr("coalesce(refusal, 'OK') AS status"),
        expr(
            "if(refusal IS NULL, bigint(array_size(document.hourly.time)), NULL) AS hour_count"
        ),
        concat_ws("|", extra_fields).alias("extra_fields"),
    )


def extract_raw_weather(archive: Archive) -> DataFrame:
    """Return hourly records with their file and position, without deduplication or range checks."""
    return extract_weather_entries(archive.screened("weather")).select(
        "file_path",
        "entry_no",
        "city",
        *COORDINATES,
        "observation_time",
        to_utc("observation_time").alias("observation_time_utc"),
        *WEATHER_VALUES,
    )


def solar_series_report(responses: DataFrame) -> DataFrame:
    """Compare each solar response's dates and UTC offset with those requested."""
    matched_days_expr = "array_size(array_intersect(expected_dates, listed_dates))"
    return read_solar(responses.filter("source_name = 'solar'")).selectExpr(
        "file_path",
        "bigint(array_size(expected_dates)) AS expected_days",
        "bigint(array_size(listed_dates)) AS listed_days",
        f"bigint(array_size(expected_dates) - {matched_days_expr}) AS missing_days",
        f"bigint(array_size(listed_dates) - {matched_days_expr}) AS surplus_entries",
        "listed_dates = expected_dates AS dates_match",
        "offset_matches",
    )


def solar_grid_points(archive: Archive) -> DataFrame:
    """Return the requested coordinates, resolved grid point and units per valid solar response."""
    unit_aliases = zip(
        SOLAR_FIELDS, ("radiation_unit", "daylight_unit", "sunshine_unit")
    )
    return filter_valid_responses(archive.read("solar")).select(
        "file_path",
        "city",
        *(col(name).alias(f"requested_{name}") for name in COORDINATES),
        *(col(f"document.{name}").alias(f"response_{name}") for name in COORDINATES),
        col("document.elevation").alias("response_elevation_m"),
        *(
            json_string(col(f"document.daily_units.{field}")).alias(name)
            for field, name in unit_aliases
        ),
    )


def hash_responses(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Verify checksums against the manifest, replacing file_text with size_bytes and is_intact."""
    hashed = responses.selectExpr(
        "* EXCEPT (file_text)",
        "octet_length(file_text) AS size_bytes",
        "sha2(file_text, 256) AS sha256",
    )
    return with_integrity_flag(hashed, manifest)


def list_source_urls(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the distinct source_url values in the manifest for each source_name."""
    manifest_urls = (
        manifest.filter("source_url IS NOT NULL")
        .select("file_path", "source_url")
        .distinct()
    )
    sources = responses.select("file_path", "source_name")
    source_urls = join_many_to_one(
        manifest_urls, sources, ["file_path"], "source_url", "inner"
    )
    return source_urls.select("source_name", "source_url").distinct()


def provenance_summary(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Summarise file, city and URL counts, size, integrity and retrieval times per source."""
    files = hash_responses(responses, manifest)
    source_urls = list_source_urls(responses, manifest)
    return (
        files.unionByName(source_urls, allowMissingColumns=True)
        .groupBy("source_name")
        .agg(
            count("file_path").alias("file_count"),
            count_if("is_intact").alias("intact_files"),
            F.sum("size_bytes").alias("size_bytes"),
            count_distinct("city_id").alias("city_count"),
            count("source_url").alias("url_count"),
            F.min("retrieved_at").alias("first_retrieved_at"),
            F.max("retrieved_at").alias("last_retrieved_at"),
        )
    )


def replay_differences(archive: Archive, star: StoredStarSchema) -> DataFrame:
    """Count row and value differences per city between the latest archived and stored weather."""
    replayed = newest_weather_hours(
        stage(archive.screened("weather"), "weather-files"), "city_id"
    )
    comparison = compare_by_key(
        replayed, star.timed_facts(), ["city_id", "observation_time"], WEATHER_VALUES
    )
    has_changes = " OR ".join(f"{name}_differs" for name in WEATHER_VALUES)
    count_conditions = {
        "only_replayed": "NOT in_right",
        "only_stored": "NOT in_left",
        "equal_hours": f"in_left AND in_right AND NOT ({has_changes})",
        "changed_hours": has_changes,
        **{
            f"{name.split('_')[0]}_changes": f"{name}_differs"
            for name in WEATHER_VALUES
        },
    }
    return (
        comparison.groupBy("city_id")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .join(star.city_attributes(), "city_id")
        .select("city", *count_conditions)
    )


def require_replay_matches(archive: Archive, star: StoredStarSchema) -> None:
    """Raise if replaying the archive does not exactly reproduce the stored weather data."""
    mismatches = replay_differences(archive, star).filter(
        "only_replayed + only_stored + changed_hours > 0"
    )
    require_no_rows(mismatches, "The archive and the stored facts differ")
