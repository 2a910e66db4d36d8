"""Row-level lineage: trace each archived weather hour to the model or the rule that rejects it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct, when

from obsforge.functions.derived import valid_measure
from obsforge.functions.numeric import all_of
from obsforge.functions.text import city_key, first_matching_name
from obsforge.functions.times import calendar_fields
from obsforge.operators.joins import join_many_to_one, union_all
from obsforge.operators.lookups import (
    Lookup,
    join_lookups,
    is_complete,
    validate_lookups,
)
from obsforge.plans.ingestion import deduplicate_weather_hours
from obsforge.runtime import run_concurrently, stage
from obsforge.schema import CITY_MONTH, READING_KEY, WEATHER_VALUES
from obsforge.sources.archive import Archive, refused, extract_weather_entries
from obsforge.sources.releases import Release, Target, publishing

_POSITION_COLUMNS = ("file_path", "entry_no")


def _classify_hours(hourly_df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Assign an `outcome` to each city and time, given one row each from `deduplicate_weather_hours`.

    If a city and month has no valid value of a measure to impute from, all its hours are rejected.
    """
    hourly_df = hourly_df.withColumns(calendar_fields("local_date", "year", "month"))
    has_valid_precipitation = valid_measure("precipitation_mm").isNotNull()
    donor_counts = (count(valid_measure(name)).alias(name) for name in WEATHER_VALUES)
    candidates_df = hourly_df.filter(col("is_agreed") & has_valid_precipitation)
    daily_df = candidates_df.groupBy(*CITY_MONTH, "local_date").agg(*donor_counts)
    month_window = f"OVER (PARTITION BY {', '.join(CITY_MONTH)})"
    has_donors = all_of(
        expr(f"sum({name}) {month_window} > 0") for name in WEATHER_VALUES
    )
    daily_df = daily_df.select("city", "local_date", has_donors.alias("has_donors"))
    daily_df = join_lookups(
        daily_df.withColumn("city_key", city_key(col("city"))), lookups
    ).select(*daily_df.columns, is_complete(lookups).alias("is_complete"))
    rejection_conditions = {
        "CONFLICT": ~col("is_agreed"),
        "BAD_PRECIPITATION": ~has_valid_precipitation,
        "NO_DONOR": ~col("has_donors"),
        "INCOMPLETE": ~col("is_complete"),
    }
    return hourly_df.join(daily_df, ["city", "local_date"], "left").select(
        *READING_KEY,
        first_matching_name(rejection_conditions, "PUBLISHED").alias("outcome"),
    )


def trace_hours(files_df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Return the `outcome` of every array entry in the staged, well-formed files in `files_df`.

    Duplicates (REPEAT) also have the kept_file_path and kept_entry_no of the retained record.
    """
    early_rejection = first_matching_name(
        {
            "NOT_INTACT": ~col("is_intact"),
            "EMPTY_HOUR": isnull("observation_time") | isnull("temperature_c"),
        }
    )
    entries_df = extract_weather_entries(files_df).withColumn(
        "outcome", early_rejection
    )
    hourly_df = entries_df.filter("outcome IS NULL").drop("outcome")
    # Use a struct for a null-safe join: its null fields compare as equal, unlike plain join keys.
    readings_df = hourly_df.select(
        *_POSITION_COLUMNS, struct(*READING_KEY, *WEATHER_VALUES).alias("version")
    )
    first_occurrences_df = readings_df.groupBy("version").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("kept"), count("*").alias("count")
    )
    versions_df, deduplicated_df = run_concurrently(
        files_df.sparkSession,
        lambda: stage(first_occurrences_df, "versions"),
        lambda: stage(
            deduplicate_weather_hours(files_df.filter("is_intact IS NOT FALSE")),
            "hours",
        ),
    )
    duplicate_keys_df = versions_df.filter("count > 1")
    duplicates_df = (
        join_many_to_one(
            readings_df,
            duplicate_keys_df,
            ["version"],
            "file_path",
            "inner",
            duplicate_keys_df,
        )
        .filter(struct(*_POSITION_COLUMNS) != col("kept"))
        .selectExpr(
            *_POSITION_COLUMNS,
            *(f"version.{name}" for name in READING_KEY),
            "'REPEAT' AS outcome",
            *(f"kept.{name} AS kept_{name}" for name in _POSITION_COLUMNS),
        )
    )
    retained_df = versions_df.selectExpr(
        "kept.*", *(f"version.{name}" for name in READING_KEY)
    )
    classified_df = join_many_to_one(
        retained_df, _classify_hours(deduplicated_df, lookups), READING_KEY, "file_path"
    )
    rejected_df = entries_df.filter("outcome IS NOT NULL").select(
        *_POSITION_COLUMNS, *READING_KEY, "outcome"
    )
    return union_all([duplicates_df, classified_df, rejected_df])


def run_trace(
    archive: Archive, lookups: Sequence[Lookup], target: Target = None
) -> Release:
    """Publish the `trace` of every archived hour, and list rejected files in `refused_files`."""
    spark = archive.responses.sparkSession
    # Files that fail only the integrity check still have their hours traced.
    rejection_reason = coalesce("defect", when(isnull("city"), "UNKNOWN_CITY"))
    responses_df = (
        archive.read("weather")
        .withColumn("refusal", rejection_reason)
        .drop("file_text", "document")
    )
    with publishing(spark, target) as release:
        files_df, _ = run_concurrently(
            spark,
            lambda: stage(responses_df, "weather-files"),
            lambda: validate_lookups(lookups),
        )
        trace_df, _ = run_concurrently(
            spark,
            lambda: release.write("trace", trace_hours(files_df, lookups)),
            lambda: release.write("refused_files", refused(files_df)),
        )
        release.write_report(
            dict(sorted(trace_df.groupBy("outcome").count().collect()))
        )
    return release
